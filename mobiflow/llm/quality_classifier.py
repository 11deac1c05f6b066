"""Quality of documents, by a linear model over learnt vectors of words and of their parts.

Every word and every run of a few bytes inside a word is hashed to one of BUCKETS vectors. A document is the
average of its vectors, and a softmax over the classes scores it. Stochastic gradient descent
learns vectors and classes together from labelled documents. Parts of words let it judge words that it
has never seen. Upper and lower case, punctuation and a word that repeats the one before it count too.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mobiflow.llm.text_arrays import BASE, BYTE_CODES, Texts, mix
from mobiflow.session import checkpoint_root
from mobiflow.sources.tables import read_table

#: Labelled documents to learn from at most, and characters of them all together. All others are scored all the same.
SAMPLE, SAMPLE_LENGTH = 4000, 12_000_000
#: Vectors and their length.
BUCKETS, SIZE = 1 << 16, 12
#: Lengths in bytes of the parts of words.
PARTS = (2, 3, 4)
#: Text whose parts are looked up at a time, in bytes.
CHUNK = 1 << 20
PASSES, RATE, SEED = 12, 0.6, 7
GOOD = 0.3


def features(texts: Texts) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Text numbers and buckets of all words and parts of words."""
    owner = np.repeat(np.arange(len(texts)), np.diff(texts.first))
    words = texts.word_hashes()
    yield owner, _bucket(words)
    again = np.flatnonzero((words[1:] == words[:-1]) & (owner[1:] == owner[:-1])) + 1
    yield owner[again], np.zeros(len(again), np.int64)
    at = 0
    while at < len(owner):
        stop = max(at + 1, int(np.searchsorted(texts.ends, texts.starts[at] + CHUNK, "right")))
        starts, ends, origin = texts.starts[at:stop], texts.ends[at:stop], texts.starts[at]
        codes = BYTE_CODES[texts.data[origin:ends[-1]]]
        sizes, total, factor = ends - starts, codes, 1
        for n in range(2, max(PARTS) + 1):
            factor = factor * BASE % (1 << 64)
            total = total[:-1] + codes[n - 1:] * np.uint64(factor) if len(codes) >= n else codes[:0]
            if n in PARTS:
                many = np.maximum(sizes - n + 1, 0)
                place = np.arange(many.sum()) + np.repeat(starts - origin - (np.cumsum(many) - many), many)
                yield np.repeat(owner[at:stop], many), _bucket(total[place] ^ np.uint64(n))
        at = stop


def _bucket(hashes: np.ndarray) -> np.ndarray:
    """Buckets from 1 on; 0 is that of repeated words."""
    return (mix(hashes) % np.uint64(BUCKETS - 1)).astype(np.int64) + 1


@dataclass
class Model:
    """What each bucket adds to the good class's lead over the other one, and the lead of any text."""

    gains: np.ndarray
    base: float

    def scores(self, texts: Texts) -> np.ndarray:
        total, count = np.zeros(len(texts)), np.zeros(len(texts))
        for owner, bucket in features(texts):
            total += np.bincount(owner, self.gains[bucket], len(texts))
            count += np.bincount(owner, minlength=len(texts))
        return 1 / (1 + np.exp(-np.clip(self.base + total / np.maximum(count, 1), -500, 500)))


def fit(examples: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray) -> Model:
    """Learns from each text's buckets and how often it has each, and from its label, 0 or 1."""
    share = np.clip(labels.mean() if len(labels) else 1.0, 1e-6, 1 - 1e-6)
    base = np.array([0.0, np.log(share / (1 - share))])
    if not len(labels) or labels.all() or not labels.any():
        return Model(np.zeros(BUCKETS), float(base[1]))
    rng = np.random.default_rng(SEED)
    vectors = rng.uniform(-1 / SIZE, 1 / SIZE, (BUCKETS, SIZE))
    classes = rng.uniform(-1, 1, (2, SIZE))
    shares = [counts / counts.sum() if len(counts) else counts for _, counts in examples]
    steps = PASSES * len(labels)
    for step, i in enumerate(i for _ in range(PASSES) for i in rng.permutation(len(labels)).tolist()):
        rate, buckets, part = RATE * (1 - step / steps), examples[i][0], shares[i]
        text = part @ vectors[buckets]
        lead = classes @ text + base
        miss = np.exp(lead - lead.max())
        miss /= miss.sum()
        miss[labels[i]] -= 1
        # steps are as long for texts of many different words as for those of few
        vectors[buckets] -= np.outer(part / max(float(part @ part) ** 0.5, 1e-9), rate * (miss @ classes))
        classes -= rate * np.outer(miss, text)
        base -= 0.1 * rate * miss
    return Model(vectors @ (classes[1] - classes[0]), float(base[1] - base[0]))


def _examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text's buckets, once, and how often it has them."""
    for batch in batches:
        texts = Texts(batch.column("text"))
        seen = [np.unique(owner * BUCKETS + bucket, return_counts=True) for owner, bucket in features(texts)]
        pairs, at = np.unique(np.concatenate([p for p, _ in seen]), return_inverse=True)
        counts = np.bincount(at, np.concatenate([n for _, n in seen]), len(pairs)).astype(np.int32)
        cuts = pa.array(np.searchsorted(pairs, np.arange(len(texts) + 1) * BUCKETS).astype(np.int32))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("label"), pa.ListArray.from_arrays(cuts, pa.array((pairs % BUCKETS).astype(np.int32))),
             pa.ListArray.from_arrays(cuts, pa.array(counts))], ["doc_id", "label", "buckets", "counts"])


def train(documents: DataFrame, labels: DataFrame, sample: int = SAMPLE, length: int = SAMPLE_LENGTH) -> Model:
    """Learns from ``labels`` (doc_id, quality) of ``documents`` (doc_id, text).

    A hash of doc_id orders the labels; the first ``sample`` of them count, as long as their texts have
    ``length`` characters together at most. That bounds what the driver gets. Null labels and texts
    teach nothing, and a repeated doc_id counts once.
    """
    checkpoint_root(documents.sparkSession)
    chosen = (labels.where("quality is not null and doc_id is not null")
              .select(F.col("doc_id").cast("long").alias("doc_id"), F.col("quality").cast("int").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "label").limit(sample))
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where(F.length("text") <= length)
    rows = (texts.join(F.broadcast(chosen), "doc_id").groupBy("doc_id").agg(F.min_by(F.struct("label", "text"), "text").alias("r"))
            .select("doc_id", "r.label", "r.text").checkpoint())
    so_far = F.sum("length").over(Window.orderBy(F.xxhash64("doc_id")).rowsBetween(Window.unboundedPreceding, 0))
    short = rows.select("doc_id", F.length("text").alias("length")).withColumn("so_far", so_far).where(F.col("so_far") <= length)
    found = rows.join(short, "doc_id", "left_semi").mapInArrow(
        _examples, "doc_id long, label int, buckets array<int>, counts array<int>").toArrow().sort_by("doc_id").combine_chunks()
    buckets, counts = (found.column(c).combine_chunks() for c in ("buckets", "counts"))
    cuts = np.cumsum(buckets.value_lengths().to_numpy())[:-1] if len(found) else []
    examples = list(zip(np.split(buckets.flatten().to_numpy(), cuts), np.split(counts.flatten().to_numpy(), cuts)))
    return fit(examples[:len(found)], (found.column("label").to_numpy() > 0).astype(int))


def score_quality(documents: DataFrame, model: Model) -> DataFrame:
    """(doc_id, score) for each row of ``documents`` (doc_id, text), from 0 to 1 for good. Null texts count as empty."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column("key"), pa.array(model.scores(Texts(batch.column("text"))))], ["key", "score"])
    rows = documents.select(F.col("doc_id").cast("long").alias("key"), "text")
    return rows.mapInArrow(run, "key long, score double").withColumnRenamed("key", "doc_id")


def held_out(doc_id: Column) -> Column:
    """A fifth of all documents, which no model learns from."""
    return F.coalesce(F.pmod(F.crc32(doc_id.cast("string").cast("binary")), F.lit(5)) == 0, F.lit(False))


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, by a model that the labels of four fifths of them teach."""
    documents = read_table(spark, data_dir, "documents")
    model = train(documents, read_table(spark, data_dir, "labels").where(~held_out(F.col("doc_id"))))
    return score_quality(documents, model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= GOOD).cast("int").alias("predicted"))
