"""Toxicity of documents and the sentences that cause it, learnt from labels of whole documents.

Multiple-instance learning: each sentence has a probability of its own, from weights of its words,
and a document is toxic unless all its sentences are harmless: p = 1 - (1 - p1)(1 - p2)...
Fitting the noisy-or to document labels leaves a model that scores single sentences.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mobiflow.llm.text_arrays import FOLDED_CODES, Texts, small_batches
from mobiflow.session import checkpoint_root
from mobiflow.sources.tables import read_table

#: Labelled documents to learn from at most, and characters of one at most; all others are scored all the same.
SAMPLE, SAMPLE_LENGTH = 20_000, 200_000
#: A feature counts if so many documents of the sample have it, and if toxic ones have it more or less
#: often than others by so many standard errors. The strongest are kept.
LEAST_DOCUMENTS, LEAST_ERRORS, FEATURES = 8, 4.0, 20_000
#: Features are words and their first bytes, which inflected forms share.
BEGINNINGS = (4, 5, 6)
#: Letters, digits, apostrophes and all beyond ASCII make words.
DIVIDING = np.array([b < 128 and not chr(b).isalnum() and b != 39 for b in range(256)])
SENTENCE_END = np.zeros(256, bool)
SENTENCE_END[list(b".!?\n")] = True
STEPS, RATE, SHRINK = 200, 0.15, 1e-5
FLAGGED = 0.3


class Sentences:
    """The features of a column's texts as hashes, and the sentence and text of each word."""

    def __init__(self, column: pa.Array):
        self.texts = Texts(column, DIVIDING)
        counts = np.diff(self.texts.first)
        text = np.repeat(np.arange(len(counts)), counts)
        ends = np.flatnonzero(SENTENCE_END[self.texts.data])
        sentence = np.searchsorted(ends, self.texts.starts)
        new = np.ones(len(text), bool)
        new[1:] = (text[1:] != text[:-1]) | (sentence[1:] != sentence[:-1])
        self.first = np.flatnonzero(new)
        self.text = text[self.first]
        self.of_word = np.cumsum(new) - 1

    def features(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Words that have a feature, and their features: whole words, then beginnings of longer ones."""
        yield np.arange(len(self.of_word)), self.texts.word_hashes(FOLDED_CODES)
        size = self.texts.ends - self.texts.starts
        for most in BEGINNINGS:
            longer = np.flatnonzero(size > most)
            yield longer, self.texts.word_hashes(FOLDED_CODES, most)[longer] ^ np.uint64(1)

    def known(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sentences, and places in ``features`` (sorted), of the features that are listed there."""
        sentences, places = [], []
        if len(features):
            for word, feature in self.features():
                at = np.minimum(np.searchsorted(features, feature), len(features) - 1)
                hit = features[at] == feature
                sentences.append(self.of_word[word[hit]])
                places.append(at[hit])
        return tuple(np.concatenate(x) if x else np.zeros(0, np.int64) for x in (sentences, places))


@dataclass
class Model:
    """Weights of features, which are sorted hashes, and of any sentence."""

    features: np.ndarray
    weights: np.ndarray
    base: float

    def logits(self, sentences: Sentences) -> np.ndarray:
        """One for each sentence."""
        sentence, at = sentences.known(self.features)
        return self.base + np.bincount(sentence, self.weights[at], len(sentences.first))


def _harm(logits: np.ndarray) -> np.ndarray:
    """-log(1 - p) of each sentence."""
    return np.logaddexp(0, logits)


def fit(features: np.ndarray, feature: np.ndarray, sentence: np.ndarray, document: np.ndarray, labels: np.ndarray) -> Model:
    """Fits the noisy-or by gradient steps.

    ``feature`` (a place in ``features``) and ``sentence`` describe each occurrence, ``document`` each
    sentence, ``labels`` each document.
    """
    if not labels.any() or labels.all():
        return Model(features[:0], np.zeros(0), 3.0 if labels.any() else -12.0)
    theta = np.zeros(len(features) + 1)
    theta[-1] = np.log(labels.mean() * len(labels) / max(1, len(document)))
    mean, square = np.zeros_like(theta), np.zeros_like(theta)
    for step in range(1, STEPS + 1):
        logits = theta[-1] + np.bincount(sentence, theta[feature], len(document))
        total = np.maximum(np.bincount(document, _harm(logits), len(labels)), 1e-9)
        push = np.where(labels, -np.exp(-total) / -np.expm1(-total), 1.0)  # of the loss, by -log(1 - p)
        each = push[document] / (1 + np.exp(-logits))
        slope = np.append(np.bincount(feature, each[sentence], len(features)), each.sum()) / len(labels)
        slope[:-1] += SHRINK * theta[:-1]
        mean += 0.1 * (slope - mean)
        square += 0.01 * (slope ** 2 - square)
        theta -= RATE * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
    return Model(features, theta[:-1], float(theta[-1]))


def _document_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many toxic and other documents of each slice of a batch have each feature."""
    for batch in small_batches(batches):
        found, toxic = Sentences(batch.column("text")), batch.column("toxic").to_numpy()
        names, owners = zip(*((feature, found.text[found.of_word[word]]) for word, feature in found.features()))
        pairs = np.unique(np.stack([np.concatenate(names), np.concatenate(owners).astype(np.uint64)]), axis=1)
        name, at = np.unique(pairs[0], return_inverse=True)
        bad = np.bincount(at, toxic[pairs[1].astype(np.int64)], len(name)).astype(np.int64)
        yield pa.RecordBatch.from_arrays(
            [pa.array(name.view(np.int64)), pa.array(bad), pa.array(np.bincount(at, minlength=len(name)) - bad)],
            ["feature", "toxic", "other"])


def _examples(features: np.ndarray):
    """Each text's sentences and the places of their known features."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            found = Sentences(batch.column("text"))
            sentence, place = found.known(features)
            order = np.argsort(sentence, kind="stable")
            sentence, place = sentence[order], place[order]
            last = np.searchsorted(found.text, np.arange(len(found.texts) + 1))
            cuts = pa.array(np.searchsorted(sentence, last).astype(np.int32))
            within = sentence - last[found.text[sentence]] if len(sentence) else sentence
            yield pa.RecordBatch.from_arrays(
                [batch.column("toxic"), pa.array(np.diff(last), pa.int32()),
                 pa.ListArray.from_arrays(cuts, pa.array(within, pa.int32())),
                 pa.ListArray.from_arrays(cuts, pa.array(place, pa.int32()))], ["toxic", "sentences", "within", "places"])
    return run


def train(documents: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> Model:
    """Learns from ``labels`` (doc_id, toxic) of ``documents`` (doc_id, text), ``sample`` at most.

    The sample is chosen by a hash of doc_id. Null labels and null or very long texts teach
    nothing, and a repeated doc_id counts once. The driver gets the sample's known features.
    """
    checkpoint_root(documents.sparkSession)
    chosen = (labels.where("toxic is not null and doc_id is not null")
              .select(F.col("doc_id").cast("long").alias("doc_id"), F.col("toxic").cast("int").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "toxic").limit(sample))
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where(F.length("text") <= SAMPLE_LENGTH)
    rows = texts.join(F.broadcast(chosen), "doc_id").dropDuplicates(["doc_id"]).select("toxic", "text").checkpoint()
    n = rows.agg(F.sum("toxic").alias("toxic"), F.count("*").alias("all")).first()
    if not n.toxic or n.toxic == n["all"]:
        return fit(np.zeros(0, np.uint64), *np.zeros((3, 0), np.int64), np.full(1, bool(n.toxic)))
    toxic, other = F.col("toxic") / n.toxic, F.col("other") / (n["all"] - n.toxic)
    share = (F.col("toxic") + F.col("other")) / n["all"]
    error = F.sqrt(share * (1 - share) * (1 / n.toxic + 1 / (n["all"] - n.toxic)))
    telling = (rows.mapInArrow(_document_features, "feature long, toxic long, other long")
               .groupBy("feature").agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other"))
               .where((F.col("toxic") + F.col("other") >= LEAST_DOCUMENTS) & (share < 1))
               .select("feature", (F.abs(toxic - other) / error).alias("errors")).where(F.col("errors") >= LEAST_ERRORS)
               .orderBy(F.desc("errors"), "feature").limit(FEATURES))
    features = np.sort(telling.toArrow().column("feature").to_numpy().view(np.uint64))
    found = rows.mapInArrow(_examples(features), "toxic int, sentences int, within array<int>, places array<int>").toArrow()
    found = found.combine_chunks()
    sentences = found.column("sentences").to_numpy()
    within, places = (found.column(c).combine_chunks() for c in ("within", "places"))
    before = np.cumsum(sentences, dtype=np.int64) - sentences
    sentence = within.flatten().to_numpy() + np.repeat(before, within.value_lengths().to_numpy())
    return fit(features, places.flatten().to_numpy(), sentence, np.repeat(np.arange(len(found)), sentences),
               found.column("toxic").to_numpy() > 0)


def _scores(model: Model):
    kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            found = Sentences(batch.column("text"))
            logits, texts = model.logits(found), found.texts
            score = -np.expm1(-np.bincount(found.text, _harm(logits), len(texts)))
            each = -np.expm1(-_harm(logits))
            last = np.append(found.first[1:], len(texts.starts)) - 1
            spans: list[list[dict]] = [[] for _ in range(len(texts))]
            for s in np.flatnonzero(each >= FLAGGED).tolist():
                text = int(found.text[s])
                a, b, begin = int(texts.starts[found.first[s]]), int(texts.ends[last[s]]), int(texts.offsets[text])
                start = len(texts.data[begin:a].tobytes().decode())
                spans[text].append({"start": start, "end": start + len(texts.data[a:b].tobytes().decode()), "score": float(each[s])})
            yield pa.RecordBatch.from_arrays([batch.column("key"), pa.array(score), pa.array(spans, kind)],
                                             ["key", "score", "sentences"])
    return run


def score_toxicity(documents: DataFrame, model: Model) -> DataFrame:
    """(doc_id, score, sentences) for each row of ``documents`` (doc_id, text).

    ``sentences`` are those that are toxic by themselves: start and end in characters, and score. Null
    and empty texts score 0.
    """
    rows = documents.select(F.col("doc_id").cast("long").alias("key"), "text")
    return rows.mapInArrow(_scores(model), "key long, score double, sentences array<struct<start:int,end:int,score:double>>") \
        .withColumnRenamed("key", "doc_id")


def keep_harmless(documents: DataFrame, model: Model, limit: float = FLAGGED) -> DataFrame:
    """The rows of ``documents``, with all columns, whose text scores less than ``limit``."""
    place = documents.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, place):
            found = Sentences(batch.column(place))
            score = -np.expm1(-np.bincount(found.text, _harm(model.logits(found)), len(found.texts)))
            yield batch.filter(pa.array(score < limit))
    return documents.mapInArrow(run, documents.schema)


def held_out(doc_id: Column) -> Column:
    """A quarter of all documents, which no model learns from."""
    return F.pmod(F.crc32(doc_id.cast("string").cast("binary")), F.lit(4)) == 2


def train_on_labels(documents: DataFrame, labels: DataFrame) -> Model:
    """A model from the labels (doc_id, toxic) of documents that are not held out."""
    return train(documents, labels.where(~held_out(F.col("doc_id"))))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, by a model that the labels of three quarters of them teach."""
    documents = read_table(spark, data_dir, "documents")
    model = train_on_labels(documents, read_table(spark, data_dir, "labels"))
    return score_toxicity(documents, model).select(
        "doc_id", F.coalesce(held_out(F.col("doc_id")), F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= FLAGGED).cast("int").alias("predicted"), "sentences")
