"""Ranked search for words: each item's best documents by a whole-number BM25, found without random access.

Each task indexes the documents it holds: for every term asked for, a list of documents from the
highest gain to the lowest. It then follows NRA: it reads an item's lists from the top, in step, and
keeps an interval for each document. The lower end is what the document has got so far. The upper end adds
the last gain read from each list in which it has not turned up yet. Reading goes on until every
document that can still reach the k-th score has a closed interval, so ranks, ties and scores are exact.

Null texts have no terms. Rows that share an item_id are one item with the terms of all of them, so a
repeated item is answered once. Each row of the documents is a document of its own; one without a
doc_id comes last among equal scores.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mobiflow.llm.text_arrays import FOLDED_CODES, Texts
from mobiflow.session import checkpoint_root
from mobiflow.sources.tables import read_table

#: Letters, digits and all beyond ASCII make terms.
DIVIDING = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
#: Terms of the items that are answered together, on average. Each block of items reads the documents once.
ITEM_TERMS = 1 << 20
#: Postings that one index holds, but for its last documents.
POSTINGS = 1 << 21
#: Postings read from each list at first; each further step reads as many as all steps before it, twice over.
FIRST_READ = 128
#: BM25: how far a document's length counts, in hundredths, and how soon further occurrences stop to, in tenths.
LENGTH_SHARE, SATURATION = 90, 8

List = tuple[np.ndarray, np.ndarray]


def item_terms(items: DataFrame) -> DataFrame:
    """(item_id, term) for each term of each item, once. Terms are hashes."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = Texts(batch.column("text"), DIVIDING)
            owner = pa.array(np.repeat(np.arange(len(words)), np.diff(words.first)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("item").take(owner), pa.array(words.word_hashes(FOLDED_CODES).view(np.int64))], ["item", "term"])
    return (items.select(F.col("item_id").cast("long").alias("item"), "text").mapInArrow(run, "item long, term long")
            .distinct().withColumnRenamed("item", "item_id"))


def _occurrences(terms: np.ndarray):
    """Each text's number of words, and how often it has which of ``terms`` (sorted)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = Texts(batch.column("text"), DIVIDING)
            hashes = words.word_hashes(FOLDED_CODES)
            place = np.minimum(np.searchsorted(terms, hashes), len(terms) - 1)
            hit = terms[place] == hashes
            sizes = np.diff(words.first)
            owner = np.repeat(np.arange(len(words)), sizes)[hit]
            pairs, counts = np.unique(owner * len(terms) + place[hit], return_counts=True)
            text, term = np.divmod(pairs, len(terms))
            cuts = pa.array(np.searchsorted(text, np.arange(len(words) + 1)).astype(np.int32))
            yield pa.RecordBatch.from_arrays(
                [batch.column("key"), pa.array(sizes.astype(np.int64)), pa.ListArray.from_arrays(cuts, pa.array(term.astype(np.int32))),
                 pa.ListArray.from_arrays(cuts, pa.array(counts.astype(np.int64)))], ["key", "words", "terms", "counts"])
    return run


def resolve(lists: list[List], documents: int, k: int, floor: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` best of ``documents`` and their scores, best first, equal ones by place.

    Each list holds places and gains, from the highest gain to the lowest. Documents below
    ``floor`` or without any gain are left out.
    """
    low = np.zeros(documents, np.int64)
    last = np.array([gains[0] for _, gains in lists], np.int64)
    depth, until = 0, FIRST_READ
    while True:
        for i, (places, gains) in enumerate(lists):
            if depth < len(gains):
                low[places[depth:until]] += gains[depth:until]
                last[i] = gains[until - 1] if until < len(gains) else 0
        depth, until = until, until * 3
        high = low + last.sum()
        for (places, _), gain in zip(lists, last):
            if gain:
                high[places[:depth]] -= gain
        cut = max(floor, 1, int(np.partition(low, -k)[-k]) if documents >= k else 0)
        if not ((high >= cut) & (high > low)).any():
            found = np.flatnonzero(low >= cut)
            found = found[np.argsort(-low[found], kind="stable")][:k]
            return found, low[found]


class Index:
    """The lists of a group of documents. Places of documents follow their doc_id."""

    def __init__(self, table: pa.Table, weights: np.ndarray, documents: int, words: int):
        table = table.combine_chunks()
        ids = table.column("key").combine_chunks()
        order = pc.sort_indices(ids, null_placement="at_end")
        self.ids = ids.take(order)
        place = np.empty(len(ids), np.int64)
        place[order.to_numpy()] = np.arange(len(ids))
        terms, counts = (table.column(c).combine_chunks() for c in ("terms", "counts"))
        owner = np.repeat(np.arange(len(ids)), terms.value_lengths().to_numpy())
        length = 100 - LENGTH_SHARE + LENGTH_SHARE * table.column("words").to_numpy() * documents // words
        term, count = terms.flatten().to_numpy(), counts.flatten().to_numpy()
        gain = weights[term] * (1_000_000_000 * count // (1000 * count + SATURATION * length[owner]))
        by_gain = np.lexsort((-gain, term))
        by_gain = by_gain[gain[by_gain] > 0]
        self.places, self.gains = place[owner[by_gain]], gain[by_gain]
        self.first = np.searchsorted(term[by_gain], np.arange(len(weights) + 1))

    def lists(self, terms: np.ndarray) -> list[List]:
        """The lists of ``terms``, without empty ones."""
        spans = [slice(*self.first[t:t + 2]) for t in terms]
        return [(self.places[s], self.gains[s]) for s in spans if s.stop > s.start]


def _indexed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Batches joined until they hold POSTINGS."""
    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += len(batch.column("terms").flatten())
        if size >= POSTINGS:
            yield pa.Table.from_batches(held)
            held, size = [], 0
    if held:
        yield pa.Table.from_batches(held)


def _search(ids: pa.Array, items: list[np.ndarray], weights: np.ndarray, documents: int, words: int, k: int):
    """A task's best documents for each of ``items``, the terms of ``ids``. Later indexes skip what earlier ones have beaten."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = np.zeros((len(items), k), np.int64)
        for table in _indexed(batches):
            index = Index(table, weights, documents, words)
            found = []
            for i, terms in enumerate(items):
                lists = index.lists(terms)
                if lists:
                    places, scores = resolve(lists, len(index.ids), k, int(best[i, 0]))
                    best[i] = np.sort(np.concatenate([best[i], scores]))[-k:]
                    found.append((np.full(len(places), i), places, scores))
            if found:
                item, places, scores = (pa.array(np.concatenate(x)) for x in zip(*found))
                yield pa.RecordBatch.from_arrays([ids.take(item), index.ids.take(places), scores], ["item", "key", "score"])
    return run


def search(documents: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """(item_id, rank, doc_id, score): the ``k`` best of ``documents`` (doc_id, text) for each of ``items`` (item_id, text).

    Items are answered in blocks of about ITEM_TERMS terms. The driver gets the terms of one
    block and how many documents have each; tasks get the same.
    """
    checkpoint_root(documents.sparkSession)
    asked = item_terms(items).checkpoint()
    rows = documents.select(F.col("doc_id").cast("long").alias("key"), "text")
    blocks = max(1, math.ceil(asked.count() / ITEM_TERMS))
    found = None
    for block in range(blocks):
        part = asked.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).orderBy("item_id", "term").toArrow()
        if not len(part):
            continue
        by_item = part.column("item_id").combine_chunks().dictionary_encode(null_encoding="encode")
        terms, place = np.unique(part.column("term").to_numpy().view(np.uint64), return_inverse=True)
        counted = rows.mapInArrow(_occurrences(terms), "key long, words long, terms array<int>, counts array<long>").checkpoint()
        all_of = counted.agg(F.count_if(F.col("words") > 0).alias("documents"), F.sum("words").alias("words")).first()
        holding = counted.select(F.explode("terms").alias("term")).groupBy("term").count().toArrow()
        having = np.zeros(len(terms), np.int64)
        having[holding.column("term").to_numpy()] = holding.column("count").to_numpy()
        weights = np.array([math.floor(1000 * math.log((2 * all_of.documents + 2) / (2 * n + 1))) for n in having.tolist()])
        of_item = np.split(place, np.flatnonzero(np.diff(by_item.indices.to_numpy())) + 1)
        best = counted.where(F.size("terms") > 0).mapInArrow(
            _search(by_item.dictionary, of_item, weights, all_of.documents, all_of.words, k), "item long, key long, score long")
        best = best.select(F.col("item").alias("item_id"), F.col("key").alias("doc_id"), "score")
        found = best if found is None else found.unionByName(best)
    if found is None:
        return documents.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("item_id", "rank", "doc_id", "score"))


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that resemble each benchmark item most, to find texts that give its answers away."""
    return search(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
