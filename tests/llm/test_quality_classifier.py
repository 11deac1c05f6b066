import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from mobiflow.llm.quality_classifier import features, held_out, score_quality, train
from mobiflow.llm.text_arrays import Texts

WORDS = [a + b + c for a in ("ka", "lo", "mi", "ru") for b in ("ta", "ne", "so", "") for c in ("", "n", "ra", "li")]


def corpus(seed, n):
    """Made-up texts. Poor ones shout, repeat a word or are strewn with signs."""
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        words = [rng.choice(WORDS) for _ in range(rng.randrange(15, 150))]
        kind = rng.choice(["good"] * 5 + ["loud", "same", "signs"])
        if kind == "loud":
            words = [w.upper() + "!!" for w in words]
        elif kind == "same":
            words = [words[0]] * len(words)
        elif kind == "signs":
            words = [w + rng.choice(["$$$", "###"]) for w in words]
        rows.append((i, " ".join(words), int(kind == "good")))
    return rows


@pytest.fixture(scope="module")
def model(spark):
    rows = spark.createDataFrame(corpus(1, 600) + [(9000, None, 1), (9001, "x", None), (5, "a copy of 5", 1)],
                                 "doc_id long, text string, quality int")
    return train(rows.drop("quality"), rows.drop("text"))


def test_other_documents_are_told_apart(spark, model):
    rows = corpus(2, 400)
    frame = spark.createDataFrame(rows, "doc_id long, text string, quality int").selectExpr("*", "1 as key", "2 as score")
    found = {r.doc_id: r.score for r in score_quality(frame, model).collect()}
    assert sum((found[i] >= 0.3) == bool(quality) for i, _, quality in rows) >= 0.97 * len(rows)


def test_odd_texts_and_tables(documents, empty_documents, model):
    rows = [(1, None), (2, ""), (2, "é"), (None, "kata lone"), (3, "LONE!! " * 200_000), (4, "x" * 3_000_000)]
    found = [(r.doc_id, r.score) for r in score_quality(documents(rows), model).collect()]
    assert sorted(str(i) for i, _ in found) == ["1", "2", "2", "3", "4", "None"]
    assert all(0 <= score <= 1 for _, score in found) and dict(found)[3] < 0.3
    assert score_quality(empty_documents, model).count() == 0


def test_features_do_not_depend_on_the_batch():
    texts = ["one two two", "", "été", "a", "three  four\nfive"]
    alone = [sorted(np.concatenate([b for _, b in features(Texts(pa.array([t])))]).tolist()) for t in texts]
    owner, bucket = (np.concatenate(x) for x in zip(*features(Texts(pa.array(texts)))))
    assert [sorted(bucket[owner == i].tolist()) for i in range(len(texts))] == alone
    assert len(alone[0]) == 3 + 1 + 3 * (2 + 1) and len(alone[3]) == 1


def test_without_both_labels_all_texts_are_alike(spark, documents):
    some = documents([(1, "text"), (2, "words")])
    for labels, good in (([], True), ([(1, 1)], True), ([(1, 0), (2, 0)], False)):
        model = train(some, spark.createDataFrame(labels, "doc_id long, quality int"))
        assert all((r.score >= 0.3) == good for r in score_quality(some, model).collect())


def test_the_sample_is_bounded_in_length(spark, documents):
    rows = corpus(3, 60)
    labels = spark.createDataFrame([(i, q) for i, _, q in rows], "doc_id long, quality int")
    model = train(documents([(i, t) for i, t, _ in rows]), labels, length=10)
    assert not model.gains.any()


def test_a_fifth_is_held_out(spark):
    share = np.mean([r[0] for r in spark.range(3000).select(held_out(F.col("id"))).collect()])
    assert 0.17 < share < 0.23
