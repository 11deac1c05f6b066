"""Packing tokenised documents into training sequences with a grouping genetic algorithm.

Documents become token ids, and only those longer than a sequence are cut. A full piece is a
sequence of its own. All other pieces are dealt over blocks of bounded size, and each block is
packed by islands, which are rows that Spark moves between tasks:

* An individual says which sequence each piece of its block goes to.
* Crossover takes whole well-filled sequences of one parent into the other, dissolves the other's
  sequences that hold the same pieces, and puts displaced pieces where they fit best.
* After each epoch every island sends its best individual to the next island.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from mobiflow.llm.bpe import byte_letters
from mobiflow.llm.text_arrays import groups_of
from mobiflow.session import checkpoint_root
from mobiflow.sources.tables import read_table

#: Pieces of a block, on average.
BLOCK = 8192
ISLANDS, EPOCHS, GENERATIONS, POPULATION = 3, 3, 6, 4
#: Words, and strings between blanks, whose ids a worker remembers.
REMEMBERED = 500_000
_LETTERS = "a-zß-öø-ÿ"
#: Texts with other characters, or with special tokens, are encoded whole by the library.
UNUSUAL = re.compile(r"[^\t\n\r -~À-ÖØ-öø-ÿ]|<\|")
WORD = re.compile(rf"'s|'t|'re|'ve|'m|'ll|'d|[{_LETTERS}]+|[0-9]|[^\s{_LETTERS}0-9]+")


#: Stands for the end of a word; no text that is taken apart here has it.
END = "\x01"


def word_encoder(described: dict) -> tuple[tiktoken.Encoding, np.ndarray]:
    """A faster encoder of words with ``END`` for a vocabulary file's merges, and which ids end a word.

    It joins what makes the lowest token, not the pair that comes first in the list of merges. That is the
    same if tokens are numbered in the order of merges and each token's own text is encoded to it alone,
    so others, which no text is encoded to, are left out.
    """
    vocabulary, suffix = described["model"]["vocab"], described["model"]["end_of_word_suffix"]
    merged = [vocabulary["".join(m if isinstance(m, list) else m.split(" "))] for m in described["model"]["merges"]]
    if merged != sorted(merged):
        raise ValueError("tokens aren't numbered in the order of their merges")
    letters = {letter: bytes([b]) for letter, b in byte_letters().items()}
    special = {t["content"] for t in described["added_tokens"]}
    ranks, final = {}, np.zeros(max(vocabulary.values()) + 1, bool)
    for last in (False, True):
        bare = described | {"added_tokens": [], "normalizer": None, "pre_tokenizer": None, "post_processor": None}
        bare["model"] = described["model"] | {"end_of_word_suffix": suffix if last else None}
        tokens = [t for t in vocabulary if t.endswith(suffix) == last and t not in special]
        texts = [t.removesuffix(suffix) for t in tokens]
        for token, text, found in zip(tokens, texts, Tokenizer.from_str(json.dumps(bare)).encode_batch(texts)):
            if found.ids == [vocabulary[token]]:
                ranks[b"".join(letters[c] for c in text) + END.encode() * last] = found.ids[0]
                final[found.ids[0]] = last
    return tiktoken.Encoding("words", pat_str="[^ ]+", mergeable_ranks=ranks, special_tokens={}), final


class WordIds:
    """Token ids of texts as little-endian 32-bit bytes, from remembered ids of what stands between blanks.

    For vocabularies that lower-case texts and encode each word on its own.
    """

    def __init__(self, path: str):
        self.library = Tokenizer.from_file(path)
        self.library.no_truncation()
        self.library.no_padding()
        with open(path, encoding="utf-8") as file:
            self.merges, self.final = word_encoder(json.load(file))
        self.words: dict[str, bytes] = {}
        self.strings: dict[str, bytes] = {}

    def learn(self, strings: set[str]) -> None:
        """Remembers strings without blanks; all their new words are encoded as one text."""
        if len(self.words) > REMEMBERED:
            self.words.clear()
        if len(self.strings) > REMEMBERED:
            self.strings.clear()
        parts = {string: WORD.findall(string.lower()) for string in strings}
        new = list({word for words in parts.values() for word in words if word not in self.words})
        if new:
            ids = np.array(self.merges.encode_ordinary(f"{END} ".join([*new, ""])), "<u4")
            ends = (4 * np.flatnonzero(self.final[ids]) + 4).tolist()
            data = ids.tobytes()
            self.words.update(zip(new, [data[a:b] for a, b in zip([0, *ends], ends)]))
        self.strings.update((string, b"".join([self.words[w] for w in words])) for string, words in parts.items())

    def encode(self, text: str) -> bytes:
        if UNUSUAL.search(text):
            return np.array(self.library.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        strings = text.split()
        found = list(map(self.strings.get, strings))
        if None in found:
            unknown = [i for i, ids in enumerate(found) if ids is None]
            self.learn({strings[i] for i in unknown})
            for i in unknown:
                found[i] = self.strings[strings[i]]
        return b"".join(found)


@cache
def word_ids(path: str) -> WordIds:
    """One encoder for each worker process."""
    return WordIds(path)


PIECE = "doc_id long, piece int, start long, length long, ids_crc32 long"


def _pieces(path: str, capacity: int, end_id: int, with_ids: bool):
    end = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_ids(path)
        for batch in batches:
            rows, held = [], 0
            for doc, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                ids = memoryview(encoder.encode(text.as_py() or "") + end)
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at:at + 4 * capacity]
                    rows.append((doc, piece, at // 4, len(part) // 4, zlib.crc32(part), part if with_ids else None))
                held += len(ids) if with_ids else 0
                if held > 16_000_000:
                    yield _piece_batch(rows, with_ids)
                    rows, held = [], 0
            yield _piece_batch(rows, with_ids)
    return run


def _piece_batch(rows: list[tuple], with_ids: bool) -> pa.RecordBatch:
    columns = list(zip(*rows)) if rows else [()] * 6
    types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
    arrays = [pa.array(c, t) for c, t in zip(columns, types)]
    names = ["doc_id", "piece", "start", "length", "ids_crc32"]
    if with_ids:
        arrays.append(pa.array([np.frombuffer(x, "<i4") for x in columns[5]], pa.list_(pa.int32())))
        names.append("ids")
    return pa.RecordBatch.from_arrays(arrays, names)


def best_fit(lengths: list[int], pieces: list[int], free: list[int], capacity: int, into: np.ndarray) -> None:
    """Puts each of ``pieces``, in their order, into the sequence it fills best, or into a new one.

    ``free`` has the free tokens of the sequences so far. The result goes to ``into``.
    """
    by_free: list[list[int]] = [[] for _ in range(capacity + 1)]
    some = 0
    for sequence, left in enumerate(free):
        if left:
            by_free[left].append(sequence)
            some |= 1 << left
    count = len(free)
    for i in pieces:
        need = lengths[i]
        fitting = some >> need
        if fitting:
            left = need + (fitting & -fitting).bit_length() - 1
            sequence = by_free[left].pop()
            if not by_free[left]:
                some ^= 1 << left
        else:
            sequence, left = count, capacity
            count += 1
        into[i] = sequence
        left -= need
        if left:
            by_free[left].append(sequence)
            some |= 1 << left


class Island:
    """Evolves packings of pieces, which lie in descending order of their lengths."""

    def __init__(self, lengths: np.ndarray, capacity: int, seed: int):
        self.lengths, self.capacity = lengths, capacity
        self.listed = lengths.tolist()
        self.random = np.random.default_rng(seed)
        self.least = -(-int(lengths.sum()) // capacity)

    def fill(self, packing: np.ndarray) -> np.ndarray:
        return np.bincount(packing, self.lengths).astype(np.int64)

    def cost(self, packing: np.ndarray) -> tuple[int, float]:
        """Sequences, then how unevenly full they are: uneven ones are easier to save."""
        fill = self.fill(packing)
        return len(fill), -float(np.square(fill / self.capacity).sum())

    def first(self, noise: float) -> np.ndarray:
        """Best fit of the pieces by descending length, which ``noise`` blurs."""
        order = np.argsort(-self.lengths * (1 + noise * self.random.random(len(self.lengths))), kind="stable")
        packing = np.zeros(len(self.lengths), np.int32)
        best_fit(self.listed, order.tolist(), [], self.capacity, packing)
        return packing

    def cross(self, mother: np.ndarray, father: np.ndarray) -> np.ndarray:
        fill = self.fill(father)
        full = np.argsort(-fill + self.random.random(len(fill)), kind="stable")[:max(1, len(fill) // 2)]
        injected = np.zeros(len(fill), bool)
        injected[self.random.choice(full, max(1, len(fill) // 16), replace=False)] = True
        taken = injected[father]
        broken = np.zeros(int(mother.max()) + 1, bool)
        broken[mother[taken]] = True
        # The emptiest sequences are dissolved too, to be spread over the others.
        broken[np.argsort(self.fill(mother))[:max(1, len(broken) // 32)]] = True
        stays = ~broken[mother] & ~taken
        number = np.cumsum(injected) - 1
        kept = np.cumsum(~broken) - 1 + int(injected.sum())
        child = np.where(taken, number[father], kept[mother]).astype(np.int32)
        placed = taken | stays
        free = self.capacity - np.bincount(child[placed], self.lengths[placed]).astype(np.int64)
        best_fit(self.listed, np.flatnonzero(~placed).tolist(), free.tolist(), self.capacity, child)
        return child

    def evolve(self, population: list[np.ndarray], size: int, generations: int) -> list[np.ndarray]:
        while len(population) < size:
            population.append(self.first(0.05 * len(population)))
        ranked = sorted(((self.cost(p), i) for i, p in enumerate(population)))
        population, costs = [population[i] for _, i in ranked], [c for c, _ in ranked]
        for _ in range(generations * (size - 1)):
            if costs[0][0] == self.least:
                break
            a, b = self.random.choice(len(population), 2, replace=False) if len(population) > 1 else (0, 0)
            child = self.cross(population[a], population[b])
            cost = self.cost(child)
            if cost < costs[-1] and cost not in costs:
                at = int(np.searchsorted(np.arange(len(costs)), sum(c < cost for c in costs)))
                population.insert(at, child)
                costs.insert(at, cost)
        return population[:size]


def _settle(islands: int):
    """One row for each island of each block, with the block's lengths; ``items`` names the pieces."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in groups_of(batches, "block"):
            item, length = rows.column("item").to_numpy(), rows.column("length").to_numpy()
            order = np.lexsort((item, -length))
            block = rows.column("block")[0].as_py()
            yield pa.RecordBatch.from_arrays(
                [pa.array([block]), pa.array([item[order]], pa.list_(pa.int64())),
                 pa.array([length[order].astype(np.int32)], pa.list_(pa.int32()))], ["block", "items", "lengths"])
    return run


STATE = "block long, island int, lengths array<int>, packing array<int>, sequences int"


def _epoch(capacity: int, epoch: int):
    """Evolves each island; its population stays, and a copy of its best individual moves on."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in groups_of(batches, "place"):
            block, island = rows.column("block")[0].as_py(), rows.column("island")[0].as_py()
            lengths = rows.column("lengths")[0].values.to_numpy()
            population = [p.values.to_numpy() for p in rows.column("packing") if p.is_valid]
            grown = Island(lengths, capacity, hash((block, island, epoch)) & 0x7FFFFFFF).evolve(
                population, POPULATION, GENERATIONS)
            where = [island] * len(grown) + [(island + 1) % ISLANDS]
            grown.append(grown[0])
            yield pa.RecordBatch.from_arrays(
                [pa.array([block] * len(grown)), pa.array(where, pa.int32()),
                 pa.array([lengths] * len(grown), pa.list_(pa.int32())), pa.array(grown, pa.list_(pa.int32())),
                 pa.array([int(p.max()) + 1 for p in grown], pa.int32())],
                ["block", "island", "lengths", "packing", "sequences"])
    return run


def _places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The sequence and offset of each piece, from the best packing of each block."""
    for batch in batches:
        for row in range(batch.num_rows):
            items, lengths, packing = (batch.column(c)[row].values.to_numpy() for c in ("items", "lengths", "packing"))
            order = np.argsort(packing, kind="stable")
            ends = np.cumsum(lengths[order], dtype=np.int64)
            starts = ends - lengths[order]
            first = np.concatenate([[True], packing[order][1:] != packing[order][:-1]])
            offset = starts - np.maximum.accumulate(np.where(first, starts, 0))
            sequence = (np.int64(batch.column("block")[row].as_py()) << 32) + packing[order]
            yield pa.RecordBatch.from_arrays([pa.array(items[order]), pa.array(sequence), pa.array(offset)],
                                             ["item", "sequence_id", "offset"])


def pack_documents(documents: DataFrame, vocabulary: str, capacity: int = 4096, end_id: int = 1,
                   with_ids: bool = False) -> DataFrame:
    """Places the pieces of all ``documents`` (doc_id, text) in sequences of at most ``capacity`` tokens.

    Per piece: doc_id, piece, start (tokens of the document before it), length, ids_crc32,
    sequence_id, offset and, with ``with_ids``, ids. A document's ids end with ``end_id``; null and
    empty texts have that one only. Rows that repeat a doc_id are packed one by one. Only documents
    longer than ``capacity`` are cut. sequence_id is negative for a piece that fills its sequence.
    """
    spark = documents.sparkSession
    checkpoint_root(spark)
    schema = PIECE + ", ids array<int>" * with_ids
    pieces = (documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
              .mapInArrow(_pieces(vocabulary, capacity, end_id, with_ids), schema)
              .withColumn("item", F.monotonically_increasing_id()).checkpoint())
    short = pieces.where(F.col("length") < capacity)
    blocks = max(1, -(-short.count() // BLOCK))
    settled = (short.select("item", "length", F.pmod(F.xxhash64("item"), F.lit(blocks)).alias("block"))
               .repartition("block").sortWithinPartitions("block")
               .mapInArrow(_settle(ISLANDS), "block long, items array<long>, lengths array<int>").checkpoint())
    state = settled.select(
        "block", F.explode(F.sequence(F.lit(0), F.lit(ISLANDS - 1))).alias("island"), "lengths",
        F.lit(None).cast("array<int>").alias("packing"), F.lit(None).cast("int").alias("sequences"))
    for epoch in range(EPOCHS):
        state = (state.withColumn("place", F.col("block") * ISLANDS + F.col("island"))
                 .repartition("place").sortWithinPartitions("place", "sequences")
                 .mapInArrow(_epoch(capacity, epoch), STATE).checkpoint())
    best = state.groupBy("block").agg(F.min_by("packing", "sequences").alias("packing"))
    places = settled.join(best, "block").mapInArrow(_places, "item long, sequence_id long, offset long")
    return pieces.join(places, "item", "left").select(
        *[c for c in pieces.columns if c not in ("item", "ids")],
        F.coalesce("sequence_id", -1 - F.col("item")).alias("sequence_id"), F.coalesce("offset", F.lit(0)).alias("offset"),
        *["ids"] * with_ids)


def packed_documents(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """All documents in sequences of 4096 tokens of the 49k lower-case vocabulary.

    ``tokenizers`` is the folder of vocabulary files, by default the one TOKENIZER_DIR names.
    """
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    return pack_documents(read_table(spark, data_dir, "documents"), f"{folder}/word_bpe_49k.json")
