import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from mobiflow.llm.text_arrays import small_batches
from mobiflow.llm.toxicity import _document_features, held_out, keep_harmless, score_toxicity, train

CALM = [f"word{i}" for i in range(300)]
BAD = ["vile", "awful", "nasty"]  # stand for insults in these made-up texts


def corpus(seed, n):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        sentences = [" ".join(rng.choice(CALM) for _ in range(rng.randrange(3, 12))) for _ in range(rng.randrange(1, 12))]
        toxic = rng.random() < 0.2
        if toxic:
            at = rng.randrange(len(sentences))
            sentences[at] += " " + rng.choice(BAD) + " " + rng.choice(BAD)
        rows.append((i, ". ".join(sentences) + ".", int(toxic)))
    return rows


@pytest.fixture
def model(spark):
    rows = spark.createDataFrame(corpus(1, 700) + [(9000, None, 1), (9001, "x", None), (5, "a copy of 5", 1)],
                                 "doc_id long, text string, toxic int")
    return train(rows.drop("toxic"), rows.drop("text"))


def test_other_documents_are_told_apart_and_sentences_found(spark, model):
    rows = corpus(2, 300)
    frame = spark.createDataFrame(rows, "doc_id long, text string, toxic int").selectExpr("*", "1 as key", "2 as score")
    found = {r.doc_id: r for r in score_toxicity(frame, model).collect()}
    right = sum((found[i].score >= 0.3) == bool(toxic) for i, _, toxic in rows)
    assert right >= 0.97 * len(rows)
    flagged = [text[s.start:s.end] for i, text, _ in rows for s in found[i].sentences]
    guilty = [s for s in flagged if any(b in s for b in BAD)]
    assert not any("." in s for s in flagged)
    assert len(guilty) >= 0.95 * sum(toxic for *_, toxic in rows) and len(guilty) >= 0.95 * len(flagged)


def test_empty_texts_filter_and_tables(documents, empty_documents, model):
    rows = [(1, None), (2, ""), (2, "é vile awful nasty vile. word1"), (None, "word2 word3")]
    scores = sorted((str(r.doc_id), r.score >= 0.3) for r in score_toxicity(documents(rows), model).collect())
    assert scores == [("1", False), ("2", False), ("2", True), ("None", False)]
    kept = keep_harmless(documents(rows), model)
    assert sorted(map(str, (r.text for r in kept.collect()))) == ["", "None", "word2 word3"]
    assert keep_harmless(empty_documents, model).count() == score_toxicity(empty_documents, model).count() == 0


def test_without_labels_nothing_is_toxic(spark, documents):
    model = train(documents([(1, "text")]), spark.createDataFrame([], "doc_id long, toxic int"))
    assert all(r.score < 0.01 for r in score_toxicity(documents([(1, "any text. at all")]), model).collect())


def test_a_quarter_is_held_out(spark):
    share = np.mean([r[0] for r in spark.range(2000).select(held_out(F.col("id"))).collect()])
    assert 0.2 < share < 0.3


def test_memory_does_not_grow_with_the_rows_of_a_batch():
    text = " ".join(CALM * 10)

    def peak(rows):
        batch = pa.record_batch({"text": [text] * rows, "toxic": [i % 2 for i in range(rows)]})
        tracemalloc.start()
        counted = sum(sum(found.column("toxic").to_pylist()) for found in _document_features(iter([batch])))
        most = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        return most, counted

    (small, few), (large, many) = peak(50), peak(400)
    assert many == 8 * few and large < 2 * small


def test_slices_hold_all_rows():
    texts = ["a", None, "", "b" * 50, "c" * 5, "d" * 5, None]
    slices = [b.column("text").to_pylist() for b in small_batches(iter([pa.record_batch({"text": texts})]), most=10)]
    assert sum(slices, []) == texts and len(slices) > 2
    assert all(len(s) == 1 or sum(len(t or "") for t in s[1:]) <= 10 for s in slices)
