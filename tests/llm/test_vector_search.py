import numpy as np
import pytest

from mobiflow.llm.vector_search import largest_inner_products, nearest_embeddings

VECTOR = "vec_id long, vector array<double>"


def expected(ids, vectors, queries, k):
    out = []
    for q in queries:
        scores = vectors @ vectors[ids.index(q)]
        best = sorted((-s, i) for s, i in zip(scores.astype(int).tolist(), ids) if i != q)[:k]
        out += [(q, rank, i, -s) for rank, (s, i) in enumerate(best, 1)]
    return sorted(out)


@pytest.mark.parametrize("kind", ["clusters", "even", "copies"])
def test_results_equal_brute_force(spark, kind):
    rng = np.random.default_rng(7)
    n, size = 1500, 8
    if kind == "clusters":
        vectors = rng.integers(-200, 200, (6, size))[rng.integers(0, 6, n)] + rng.integers(-4, 5, (n, size))
    elif kind == "even":
        vectors = rng.integers(-100, 100, (n, size))
    else:
        vectors = np.where(rng.random((n, 1)) < 0.6, 7, rng.integers(-9, 9, (n, size)))
    ids = (rng.permutation(n) * 5).tolist()
    frame = spark.createDataFrame([(i, v.astype(float).tolist()) for i, v in zip(ids, vectors)], VECTOR).repartition(3)
    queries = [i for i in ids if i % 50 == 0]
    found = largest_inner_products(frame, frame.where("vec_id % 50 = 0"), 5)
    assert sorted(map(tuple, found.collect())) == expected(ids, vectors, queries, 5)


def test_few_null_and_unusable_vectors(spark, tmp_path):
    nan = float("nan")
    rows = [(0, [1.0, 0.5]), (50, None), (100, [1.0, None]), (150, [nan, 1.0]), (1, [0.5, 0.5]), (2, [float("inf"), 1.0]), (3, [-0.001, 2.0]), (4, [])]
    folder = str(tmp_path)
    spark.createDataFrame(rows, "vec_id long, embedding array<float>").selectExpr("*", "1 as home", "2 as vector").write.parquet(f"{folder}/embeddings.parquet")
    found = sorted(map(tuple, nearest_embeddings(spark, folder).collect()))
    assert found == [(0, 1, 3, 256 * -1 + 128 * 512), (0, 2, 1, 256 * 128 + 128 * 128)]
    empty = spark.createDataFrame([], VECTOR)
    assert largest_inner_products(empty, empty, 5).count() == 0


def test_a_repeated_id_asks_once(spark, tmp_path):
    rows = [(50, [1.0, 0.0]), (50, [1.0, 0.0])] + [(i, [i / 256, 0.0]) for i in range(1, 9)]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>").write.parquet(str(tmp_path / "embeddings.parquet"))
    found = nearest_embeddings(spark, str(tmp_path)).orderBy("rank").collect()
    assert [(r.query_id, r.rank, r.vec_id) for r in found] == [(50, i + 1, 8 - i) for i in range(5)]
