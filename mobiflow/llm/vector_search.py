"""Exact search for the vectors with the largest inner products, by walking two cover trees.

Vectors are dealt over blocks near common centres. A block's vectors and the queries sent to it each
form a cover tree: a node has a centre and a covering radius, and its children's radii are half as
large or less. No inner product between two nodes exceeds
``q.c + |q| rc + |c| rq + rq rc``. A pair of nodes below the worst k-th score of its queries is dropped.

Each query first visits one block near itself. Its k-th score there is a floor, which keeps it from
visiting centres that can't reach it and lets the trees of the other blocks drop more.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mobiflow.llm.text_arrays import groups_of
from mobiflow.session import checkpoint_root
from mobiflow.sources.tables import read_table

#: Vectors of the sample that centres are chosen from, and centres at most. Every vector is indexed.
SAMPLE, CENTRES = 2000, 32
#: Vectors of a block, and queries that visit it together, on average.
BLOCK, QUERIES = 16_384, 2048
LEAF = 256
#: A node whose vectors lie near so many centres or more is not divided.
FANOUT = 24


class CoverTree:
    """Nodes over ``vectors``; each node is a centre, a radius, row numbers and children."""

    def __init__(self, vectors: np.ndarray, rows: np.ndarray | None = None):
        rows = np.arange(len(vectors)) if rows is None else rows
        points = vectors[rows]
        self.centre = points.mean(0)
        away = np.sqrt(np.square(points - self.centre).sum(1))
        self.radius = float(away.max()) * (1 + 1e-9)
        self.length = float(np.sqrt(np.square(self.centre).sum()))
        self.rows, self.children = rows, []
        if len(rows) <= LEAF or not self.radius:
            return
        left, parts = np.arange(len(rows)), []
        while len(left) and len(parts) < FANOUT:
            some = points[left]
            near = np.square(some - some[0]).sum(1) <= (self.radius / 2) ** 2
            parts.append(left[near])
            left = left[~near]
        if not len(left):
            self.children = [CoverTree(vectors, rows[part]) for part in parts]


def highest(a: CoverTree, b: CoverTree) -> float:
    """No inner product of two vectors below the nodes is larger."""
    return float(a.centre @ b.centre) * (1 + 1e-12) + a.length * b.radius + b.length * a.radius + a.radius * b.radius + 1e-6


class Search:
    """The best ``k`` vectors of one block for each of some queries."""

    def __init__(self, queries: np.ndarray, query_ids: np.ndarray, floors: np.ndarray,
                 vectors: np.ndarray, vector_ids: np.ndarray, k: int):
        self.queries, self.query_ids, self.vectors, self.vector_ids, self.k = queries, query_ids, vectors, vector_ids, k
        self.floor = floors
        self.scores = np.full((len(queries), k), -np.inf)
        self.found = np.full((len(queries), k), np.iinfo(np.int64).max)
        self.visit(CoverTree(queries), CoverTree(vectors))

    def visit(self, a: CoverTree, b: CoverTree) -> None:
        if highest(a, b) < np.maximum(self.scores[a.rows, -1], self.floor[a.rows]).min():
            return
        if not a.children and not b.children:
            for at in range(0, len(b.rows), 4096):
                self.compare(a.rows, b.rows[at:at + 4096])
        elif b.children and (not a.children or b.radius >= a.radius):
            for child in sorted(b.children, key=lambda c: -highest(a, c)):
                self.visit(a, child)
        else:
            for child in a.children:
                self.visit(child, b)

    def compare(self, queries: np.ndarray, vectors: np.ndarray) -> None:
        scores = self.queries[queries] @ self.vectors[vectors].T
        worst = np.maximum(self.scores[queries, -1], self.floor[queries])
        if scores.shape[1] > self.k:  # a score below the k-th here can't be among the best
            worst = np.maximum(worst, np.partition(scores, -self.k, axis=1)[:, -self.k])
        q, v = np.nonzero(scores >= worst[:, None])
        other = self.vector_ids[vectors[v]] != self.query_ids[queries[q]]
        # The query's own vector may have raised the bar by one place.
        again = np.unique(q[~other])
        if len(again):
            more = np.argwhere(scores[again] >= np.maximum(self.scores[queries[again], -1], self.floor[queries[again]])[:, None])
            keep = ~np.isin(q, again)
            q, v = np.concatenate([q[keep], again[more[:, 0]]]), np.concatenate([v[keep], more[:, 1]])
            other = self.vector_ids[vectors[v]] != self.query_ids[queries[q]]
        q, v = q[other], v[other]
        if not len(q):
            return
        touched = np.unique(q)
        rows = np.concatenate([q, np.repeat(touched, self.k)])
        score = np.concatenate([scores[q, v], self.scores[queries[touched]].ravel()])
        name = np.concatenate([self.vector_ids[vectors[v]], self.found[queries[touched]].ravel()])
        order = np.lexsort((name, -score, rows))
        rows, score, name = rows[order], score[order], name[order]
        rank = np.arange(len(rows)) - np.searchsorted(rows, rows)
        best = rank < self.k
        self.scores[queries[rows[best]], rank[best]] = score[best]
        self.found[queries[rows[best]], rank[best]] = name[best]


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    values = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return values.flatten().to_numpy().reshape(len(values), -1).astype(np.float64)


def _nearest(centres: np.ndarray):
    """Adds each vector's centre, and how far from it the vector lies."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x = _matrix(batch.column("vector"))
                away = np.square(x).sum(1)[:, None] - 2 * x @ centres.T + np.square(centres).sum(1)
                home = away.argmin(1)
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns, pa.array(home.astype(np.int32)), pa.array(np.sqrt(np.square(x - centres[home]).sum(1)))],
                    [*batch.schema.names, "home", "away"])
    return run


def _searches(k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in groups_of(batches, "place"):
            is_query, names = rows.column("is_query").to_numpy(), rows.column("vec_id").to_numpy()
            if is_query.all() or not is_query.any():
                continue
            vectors, floors = _matrix(rows.column("vector")), rows.column("floor").to_numpy()
            found = Search(vectors[is_query], names[is_query], floors[is_query], vectors[~is_query], names[~is_query], k)
            full = np.isfinite(found.scores)
            owner = np.broadcast_to(names[is_query][:, None], full.shape)
            yield pa.RecordBatch.from_arrays(
                [pa.array(owner[full]), pa.array(found.found[full]), pa.array(found.scores[full])], ["query_id", "vec_id", "score"])
    return run


def _visitable(centres: np.ndarray, reach: np.ndarray):
    """The centres at which a query may still find a score of its floor or more."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x = _matrix(batch.column("vector"))
                most = x @ centres.T + np.sqrt(np.square(x).sum(1))[:, None] * reach + 1e-6
                open_ = most >= batch.column("floor").to_numpy()[:, None]
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns, pa.array([np.flatnonzero(o).astype(np.int32) for o in open_], pa.list_(pa.int32()))],
                    [*batch.schema.names, "homes"])
    return run


VECTOR = "vec_id long, vector array<double>"


def _centres(vectors: DataFrame) -> np.ndarray:
    """Vectors of a bounded sample such that each other one of it lies near one of them, as far as ``CENTRES`` go."""
    sample = vectors.orderBy(F.xxhash64("vec_id", F.lit(1))).limit(SAMPLE).select("vector").toArrow()
    if not sample.num_rows:
        return np.zeros((0, 0))
    points = _matrix(sample.column("vector"))
    chosen, away = [0], np.square(points - points[0]).sum(1)
    while len(chosen) < CENTRES and away.max() > 0:
        chosen.append(int(away.argmax()))
        away = np.minimum(away, np.square(points - points[chosen[-1]]).sum(1))
    return points[chosen]


def largest_inner_products(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` best ``vectors`` for each row of ``queries``.

    Both have vec_id and vector, whole numbers as doubles, all of one length and without nulls. A
    query's own vec_id is left out, and among equal scores the smaller vec_id comes first. With fewer
    than ``k`` other vectors, all are returned. A repeated vec_id counts as often as it is there among
    the vectors; queries repeat no vec_id.
    """
    spark = vectors.sparkSession
    checkpoint_root(spark)
    centres = _centres(vectors)
    schema = "query_id long, rank int, vec_id long, score long"
    if not len(centres):
        return spark.createDataFrame([], schema)
    near = _nearest(centres)
    placed = vectors.mapInArrow(near, VECTOR + ", home int, away double").checkpoint()
    # At most one row for each centre reaches the driver.
    sizes = {r.home: (r.n, r.reach) for r in placed.groupBy("home").agg(F.count("*").alias("n"), F.max("away").alias("reach")).collect()}
    homes = sorted(sizes)
    chunks = F.element_at(F.create_map(*[F.lit(x) for h in homes for x in (h, -(-sizes[h][0] // BLOCK))]), F.col("home"))
    block = lambda by: F.concat_ws(":", "home", F.pmod(F.xxhash64("vec_id", F.lit(2)), chunks) if by is None else by)
    blocks = placed.select("vec_id", "vector", F.lit(False).alias("is_query"), F.lit(0.0).alias("floor"), block(None).alias("block"))
    asked = queries.mapInArrow(near, VECTOR + ", home int, away double")
    groups = -(-asked.count() // QUERIES) or 1
    asked = asked.withColumn("part", F.pmod(F.xxhash64("vec_id", F.lit(3)), F.lit(groups)))

    def search(visits: DataFrame) -> DataFrame:
        """Each group of queries meets each block it visits in one task."""
        visits = visits.select("vec_id", "vector", F.lit(True).alias("is_query"), "floor", "block", "part")
        met = visits.select("block", "part").distinct()
        rows = blocks.join(met, "block").select(*visits.columns).unionByName(visits)
        return (rows.withColumn("place", F.xxhash64("block", "part")).drop("block", "part")
                .repartition("place").sortWithinPartitions("place")
                .mapInArrow(_searches(k), "query_id long, vec_id long, score double"))

    first = asked.where(F.col("home").isin(homes)).withColumn("floor", F.lit(float("-inf"))).withColumn("block", block(None))
    seen = search(first).groupBy("query_id").agg(F.when(F.count("*") >= k, F.min("score")).alias("floor"))
    asked = (asked.drop("home", "away").join(seen, F.col("vec_id") == F.col("query_id"), "left")
             .select("vec_id", "vector", "part", F.coalesce("floor", F.lit(float("-inf"))).alias("floor")))
    reach = np.array([sizes[h][1] for h in homes])
    visits = (asked.mapInArrow(_visitable(centres[homes], reach), VECTOR + ", part long, floor double, homes array<int>")
              .withColumn("home", F.explode(F.transform("homes", lambda at: F.element_at(F.array(*map(F.lit, homes)), at + 1))))
              .withColumn("chunk", F.explode(F.sequence(F.lit(0), chunks - 1))).withColumn("block", block("chunk")))
    by_score = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (search(visits).withColumn("rank", F.row_number().over(by_score)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", F.col("score").cast("long").alias("score")))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five embeddings with the largest inner products for every fiftieth one, over 256ths of their components.

    Embeddings that are null, or hold a null or a component that isn't finite, take no part. Where rows
    repeat a vec_id, it asks once, with the smallest of its vectors, and each row can be found.
    """
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256).cast("double"))
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    vectors = (read_table(spark, data_dir, "embeddings").where(F.col("vec_id").isNotNull() & usable & (F.size("embedding") > 0))
               .select(F.col("vec_id").cast("long").alias("vec_id"), whole.alias("vector")))
    queries = vectors.where("vec_id % 50 = 0").groupBy("vec_id").agg(F.min("vector").alias("vector"))
    return largest_inner_products(vectors, queries, k=5)
