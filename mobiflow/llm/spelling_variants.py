"""Spelling variants: words that are one letter away from a much more frequent word.

Every word has a vector of letter counts. One letter inserted, deleted or replaced changes at most two of
the counts by one, so the squared distance of the vectors is at most two. Matrix products of
blocks of vectors (Gram matrices) give all distances at once, and an exact comparison settles the few
pairs that remain.

Letters are dealt into groups, and a changed letter touches two groups at most. Words are therefore
compared only where they agree on all groups but two, once for each such choice, with words of the same length or
one letter more. A crowded block is divided, and each pair of its parts is a block of its own.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import combinations, combinations_with_replacement

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mobiflow.llm.text_arrays import mix
from mobiflow.session import checkpoint_root

CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Letters from the most frequent in European texts to the least. All other characters share the last counts.
LETTERS, COUNTS = "etaoinshrdlucmfwypvbgkjqxz", 32
#: Words of a block at most, on average. Blocks over that are divided.
CROWD = 1 << 15
#: Rows of a matrix product, and characters compared at a time.
TILE, COMPARED = 512, 1 << 22
#: How much more frequent a word's form has to be.
FACTOR = 10

PLACE = np.full(1 << 16, -1)
PLACE[[ord(c) for c in LETTERS]] = np.arange(len(LETTERS))


def letter_runs(documents: DataFrame, least: int = 7) -> DataFrame:
    """(doc_id, run): the words of ``documents`` (doc_id, text) that have ``least`` letters or more, with repeats.

    Letters are those of Latin-1. A-Z become a-z and all others stay. Null texts have no words.
    """
    runs = F.regexp_extract_all(F.translate("text", CAPITALS, SMALL), F.lit(f"[a-zÀ-ÿ]{{{least},}}"), F.lit(0))
    return documents.select("doc_id", F.explode(runs).alias("run"))


def count_words(runs: DataFrame, least: int = 7, times: int = 2) -> DataFrame:
    """(word, n) for each distinct ``run`` of ``least`` letters or more that occurs ``times`` times or more."""
    return (runs.where(F.length("run") >= least).groupBy(F.col("run").alias("word")).agg(F.count("*").alias("n"))
            .where(F.col("n") >= times))


class Words:
    """A column of words: characters, counts of letters, and for each group a hash of its letters' counts."""

    def __init__(self, words: pa.Array, groups: int):
        self.data = np.frombuffer("".join(words.to_pylist()).encode("utf-32-le"), np.uint32)
        self.sizes = pc.utf8_length(words).to_numpy(zero_copy_only=False).astype(np.int64)
        self.starts = np.cumsum(self.sizes) - self.sizes
        place = PLACE[np.minimum(self.data, len(PLACE) - 1)]
        place = np.where(place < 0, len(LETTERS) + self.data % (COUNTS - len(LETTERS)), place)
        row = np.repeat(np.arange(len(words)), self.sizes)
        self.counts = np.bincount(row * COUNTS + place, minlength=len(words) * COUNTS).reshape(-1, COUNTS)
        codes, turn = mix(np.arange(COUNTS)), np.arange(COUNTS) % (2 * groups)
        group = np.minimum(turn, 2 * groups - 1 - turn)  # there and back, so that no group gets all the frequent letters
        self.hashes = np.stack([self.counts[:, group == g].astype(np.uint64) @ codes[group == g] for g in range(groups)], 1)


def _blocks(groups: int, crowded: np.ndarray, parts: np.ndarray):
    """A row for each word and choice of two groups to leave out; more for blocks in ``crowded`` (sorted).

    A block's parts meet in pairs; ``side`` says which of the two a row is of, or 0 where a part meets itself.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = Words(batch.column("word"), groups)
            whole, own = words.hashes.sum(1), batch.column("own").to_numpy().view(np.uint64)
            for choice, (a, b) in enumerate(combinations(range(groups), 2)):
                key = mix(whole - words.hashes[:, a] - words.hashes[:, b] + np.uint64(choice))
                at = np.minimum(np.searchsorted(crowded, key), len(crowded) - 1) if len(crowded) else np.zeros(len(key), np.int64)
                many = np.where(crowded[at] == key, parts[at], 1) if len(crowded) else np.ones(len(key), np.int64)
                rows = [(np.flatnonzero(many == 1), 0, key[many == 1])]
                for n in np.unique(many[many > 1]).tolist():
                    part = np.where(many == n, own % np.uint64(n), n)
                    for i, j in combinations_with_replacement(range(n), 2):
                        for side, p in ((0, i),) if i == j else ((1, i), (2, j)):
                            here = np.flatnonzero(part == p)
                            rows.append((here, side, mix(key[here] + np.uint64(1 + i * n + j))))
                place = np.concatenate([r for r, _, _ in rows])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate([k for _, _, k in rows]).view(np.int64)), pa.array(np.full(len(place), choice, np.int32)),
                     pa.array(np.concatenate([np.full(len(r), s, np.int32) for r, s, _ in rows])), pa.array(words.sizes[place].astype(np.int32)),
                     batch.column("word").take(pa.array(place)), batch.column("n").take(pa.array(place))],
                    ["block", "choice", "side", "size", "word", "n"])
    return run


def one_edit(words: Words, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether exactly one character is replaced between words a and b, or inserted in b, which is as long or longer by one."""
    out = np.zeros(len(a), bool)
    ends = np.cumsum(words.sizes[a])
    at = 0
    while at < len(a):
        stop = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + COMPARED, "right")))
        sizes, longer = words.sizes[a[at:stop]], words.sizes[b[at:stop]] > words.sizes[a[at:stop]]
        first = np.cumsum(sizes) - sizes
        step = np.arange(sizes.sum()) - np.repeat(first, sizes)
        one, other = np.repeat(words.starts[a[at:stop]], sizes) + step, np.repeat(words.starts[b[at:stop]], sizes) + step
        differ = words.data[one] != words.data[other]
        shifted = words.data[one] != words.data[np.minimum(other + 1, len(words.data) - 1)]
        # what precedes the inserted character is equal in place, and what follows it is equal one place on
        begins = np.minimum.reduceat(np.where(differ, step, sizes.max()), first)
        stays = np.maximum.reduceat(np.where(shifted, step, -1), first)
        out[at:stop] = np.where(longer, stays < begins, np.add.reduceat(differ.astype(np.int64), first) == 1)
        at = stop
    return out


def near_pairs(words: Words, block: np.ndarray, choice: np.ndarray, side: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of rows of one block that are one edit apart. Rows are ordered by block and size."""
    groups, norms = words.hashes.shape[1], (words.counts ** 2).sum(1) / 2
    ones, exact = np.ones(len(norms)), np.float32 if norms.max(initial=0) < 1 << 22 else np.float64
    left = np.column_stack([words.counts, -norms, ones]).astype(exact)
    right = np.column_stack([words.counts, ones, -norms]).astype(exact)
    # a pair counts where the groups that differ are left out, in the first such choice
    turns = {1 << a | 1 << b: i for i, (a, b) in reversed(list(enumerate(combinations(range(groups), 2))))}
    turn = np.array([min((i for pair, i in turns.items() if pair & mask == mask), default=-1) for mask in range(1 << groups)])
    found = []
    for i in range(0, len(block), TILE):
        last = min(i + TILE, len(block)) - 1
        for j in range(i, len(block), TILE):
            if j > last and (block[j] != block[last] or words.sizes[j] > words.sizes[last] + 1):
                break
            close = left[i:i + TILE] @ right[j:j + TILE].T >= -1.25  # half the squared distance, negated
            a, b = np.nonzero(np.triu(close, 1) if i == j else close)
            a, b = a + i, b + j
            fits = (block[a] == block[b]) & (words.sizes[b] <= words.sizes[a] + 1) & ((side[a] == 0) | (side[a] != side[b]))
            a, b = a[fits], b[fits]
            mask = (words.hashes[a] != words.hashes[b]) @ (1 << np.arange(groups))
            fits = turn[mask] == choice[a]
            found.append((a[fits], b[fits]))
    a, b = (np.concatenate(x) for x in zip(*found)) if found else np.zeros((2, 0), np.int64)
    right_ones = one_edit(words, a, b)
    return a[right_ones], b[right_ones]


def _whole_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Batches cut where a new block begins."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        block = batch.column("block").to_numpy()
        new = block[0] != held[-1].column("block")[-1].as_py() if held else False
        cut = int(np.searchsorted(-(block != block[-1]).astype(int), 0))
        if held and (cut or new):
            yield pa.Table.from_batches(held + [batch.slice(0, cut)] * (cut > 0))
            held = []
        elif cut:
            yield pa.Table.from_batches([batch.slice(0, cut)])
        held.append(batch.slice(cut))
    if held:
        yield pa.Table.from_batches(held)


def _compare(groups: int):
    """For each word of a block that has near words there: how many, and the most frequent one."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _whole_blocks(batches):
            table = table.combine_chunks()
            word = table.column("word").combine_chunks()
            a, b = near_pairs(Words(word, groups), *(table.column(c).to_numpy() for c in ("block", "choice", "side")))
            if not len(a):
                continue
            order = pc.sort_indices(table, [("n", "descending"), ("word", "ascending")]).to_numpy()
            rank = np.empty(len(order), np.int64)
            rank[order] = np.arange(len(order))
            one, other = np.concatenate([a, b]), np.concatenate([b, a])
            by_word = np.lexsort((rank[other], one))
            one, other = one[by_word], other[by_word]
            first = np.flatnonzero(np.append(True, one[1:] != one[:-1]))
            best = pa.array(other[first])
            yield pa.RecordBatch.from_arrays(
                [word.take(pa.array(one[first])), pa.array(np.diff(np.append(first, len(one)))), word.take(best),
                 table.column("n").combine_chunks().take(best)], ["word", "n_near", "form", "form_n"])
    return run


def near_words(words: DataFrame, groups: int | None = None, crowd: int = CROWD) -> DataFrame:
    """(word, n, n_near, form, form_n) for each of ``words`` (word, n), which are distinct.

    ``form`` is the most frequent near word, the first in code-point order among equals. With more words, letters
    are dealt into more ``groups``, which keeps blocks small; the result doesn't depend on it. The driver
    gets the names of crowded blocks, one for ``crowd`` rows or more.
    """
    if groups is None:
        groups = min(10, 4 + max(0, round(math.log(max(1, words.count()) / 4e6, 4))))
    shape = "block long, choice int, side int, size int, word string, n long"
    none = np.zeros(0, np.uint64)
    named = words.select("word", "n", F.xxhash64("word").alias("own"))
    crowded = (named.mapInArrow(_blocks(groups, none, none), shape).groupBy("block").count()
               .where(F.col("count") > crowd).toArrow())
    names, sizes = crowded.column("block").to_numpy().view(np.uint64), crowded.column("count").to_numpy()
    order = np.argsort(names)
    dealt = named.mapInArrow(_blocks(groups, names[order], -(-sizes[order] // crowd)), shape)
    found = (dealt.repartition("block").sortWithinPartitions("block", "size")
             .mapInArrow(_compare(groups), "word string, n_near long, form string, form_n long"))
    best = F.min(F.when(F.col("form").isNotNull(), F.struct((-F.col("form_n")).alias("n"), "form")))
    alone = words.selectExpr("word", "n", "0L as n_near", "cast(null as string) as form", "cast(null as long) as form_n")
    return (found.selectExpr("word", "cast(null as long) as n", "n_near", "form", "form_n").unionByName(alone)
            .groupBy("word").agg(F.max("n").alias("n"), F.sum("n_near").alias("n_near"), best.alias("best"))
            .select("word", "n", "n_near", F.col("best.form").alias("form"), (-F.col("best.n")).alias("form_n")))


def group_variants(words: DataFrame, factor: int = FACTOR) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for each of ``words`` (word, n).

    A word's form is its most frequent near word, if that occurs ``factor`` times as often or more, else null. Its
    root is where its forms lead in the end, or the word itself. Null and empty words are left out; the
    counts of a repeated word are added up.
    """
    checkpoint_root(words.sparkSession)
    words = words.where("word > ''").groupBy("word").agg(F.sum("n").cast("long").alias("n")).checkpoint()
    much = F.col("form_n") >= factor * F.col("n")
    near = near_words(words).select("word", F.when(much, F.col("form")).alias("form"), "n", "n_near",
                                    F.when(much, F.col("form_n")).alias("form_n")).checkpoint()
    roots = near.where("form is not null").select("word", F.col("form").alias("root"))
    # each form is more frequent by the factor, which bounds a chain; each join doubles the steps taken
    most = words.agg(F.max("n")).first()[0] or 1
    for _ in range(math.ceil(math.log2(max(1, math.log(most, factor)))) + 1):
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        roots = roots.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root"))
    return near.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def document_variants(documents: DataFrame) -> DataFrame:
    """The variants among the longer words of ``documents`` (doc_id, text), as :func:`group_variants` gives them."""
    return group_variants(count_words(letter_runs(documents)))
