"""Directed road graph: arcs, degrees, weak and strong components, reachability, shortest paths.

All algorithms are iterations of joins and aggregations over edge and vertex
DataFrames; no graph is ever gathered on the driver or in one task. Rounds go
on until nothing changes, so labels and paths are never partial.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from mobiflow.operators.iteration import Rounds


def arcs_of(segments: DataFrame, seg_id: str, source: str, target: str, length: str, reverse: str) -> DataFrame:
    """Forward arc per segment, and a backward arc unless length*sign(reverse) is negative.

    Only the sign of the reverse column decides direction. A NULL length or
    reverse value fails the job when the arcs are computed.
    """
    bad = F.col(length).isNull() | F.col(reverse).isNull()
    cost = F.when(bad, F.raise_error(F.lit(f"road segment with NULL {length} or {reverse}"))).otherwise(F.col(length))
    back = cost * F.signum(F.col(reverse))
    fwd = F.struct(F.col(source).alias("src"), F.col(target).alias("dst"), cost.alias("cost"),
                   F.lit("fwd").alias("direction"))
    bwd = F.struct(F.col(target).alias("src"), F.col(source).alias("dst"), back.alias("cost"),
                   F.lit("bwd").alias("direction"))
    both = F.filter(F.array(fwd, F.when(back >= 0, bwd)), lambda a: a.isNotNull())
    return segments.select(F.col(seg_id).alias("segment_id"), F.inline(both))


def directed_arcs(ways: DataFrame) -> DataFrame:
    return arcs_of(ways, "gid", "source", "target", "length_m", "reverse_cost_s")


def road_vertex_ids(ways: DataFrame, source: str = "source", target: str = "target") -> DataFrame:
    """Distinct vertex ids that occur as an end of some road."""
    return (ways.select(F.explode(F.array(F.col(source), F.col(target))).alias("node"))
            .filter(F.col("node").isNotNull()).distinct())


def node_degree(arcs: DataFrame) -> DataFrame:
    """Per vertex on an arc: out-arcs, in-arcs and distinct neighbours (either direction)."""
    ends = arcs.select(F.explode(F.array(
        F.struct(F.col("src").alias("node"), F.col("dst").alias("other"), F.lit(1).alias("o"), F.lit(0).alias("i")),
        F.struct(F.col("dst").alias("node"), F.col("src").alias("other"), F.lit(0).alias("o"), F.lit(1).alias("i")),
    )).alias("e")).select("e.*")
    degrees = ends.groupBy("node").agg(F.sum("o").cast("long").alias("out_arcs"), F.sum("i").cast("long").alias("in_arcs"))
    neighbours = (ends.filter(F.col("node") != F.col("other")).select("node", "other").distinct()
                  .groupBy("node").agg(F.count("*").alias("neighbours")))
    return (degrees.join(neighbours, "node", "left")
            .select("node", "out_arcs", "in_arcs", F.coalesce("neighbours", F.lit(0)).cast("long").alias("neighbours")))


# ------------------------------------------------------------------ weak components

def _normalise(edges: DataFrame, a: str = "u", b: str = "v") -> DataFrame:
    return (edges.select(F.least(a, b).alias("u"), F.greatest(a, b).alias("v"))
            .filter(F.col("u") != F.col("v")).distinct())


#: At most so many vertices count as hubs, and so many tasks share the edges of one.
HUBS, HUB_TASKS = 1000, 64
#: Up to so many edges one task may have them all.
FEW_EDGES = 10_000


def _with_least(edges: DataFrame, key: str, other: str, total: int) -> DataFrame:
    """``edges`` with ``m``, the least ``other`` end over all edges of their ``key`` vertex.

    A component's centre can have most of the ``total`` edges. A vertex with more than its share of them is a hub, and a
    hash of the other end deals its edges over several join keys.
    """
    least = edges.groupBy(F.col(key).alias("centre")).agg(F.min(other).alias("m"), F.count("*").alias("n"))
    if total <= FEW_EDGES:
        return edges.join(least, F.col(key) == F.col("centre")).drop("centre", "n")
    hub = F.col("n") > max(2 * total // HUBS, HUBS)
    # there can't be more than HUBS such vertices, so every task may have them all
    hubs = F.broadcast(least.where(hub).select(F.col("centre").alias("hub")))
    dealt = edges.join(hubs, F.col(key) == F.col("hub"), "left").withColumn(
        "part", F.when(F.col("hub").isNull(), 0).otherwise(F.pmod(F.hash(other), F.lit(HUB_TASKS))))
    parts = F.when(hub, F.sequence(F.lit(0), F.lit(HUB_TASKS - 1))).otherwise(F.array(F.lit(0)))
    spread = least.select("centre", "m", F.explode(parts).alias("share"))
    return (dealt.join(spread, (F.col(key) == F.col("centre")) & (F.col("part") == F.col("share")))
            .drop("hub", "part", "centre", "share"))


def _large_star(e: DataFrame, total: int) -> DataFrame:
    both = e.unionByName(e.select(F.col("v").alias("u"), F.col("u").alias("v")))
    return _normalise(_with_least(both, "u", "v", total).where(F.col("v") > F.col("u"))
                      .select(F.col("v").alias("a"), F.least("m", "u").alias("b")), "a", "b")


def _small_star(e: DataFrame, total: int) -> DataFrame:
    # e is normalised: u < v. Each vertex v links to its smaller neighbours u.
    spokes = _with_least(e, "v", "u", total).select(F.explode(F.array("u", "v")).alias("a"), F.col("m").alias("b"))
    return _normalise(spokes, "a", "b")


def _cut_with_signature(rounds: Rounds, e: DataFrame) -> tuple[DataFrame, tuple]:
    """Cut ``e`` and return it with its signature (size and hash sum).

    The signature is observed in the job that writes it, so a round costs one action.
    """
    seen = Observation()
    stored = rounds.cut(e.observe(seen, F.count(F.lit(1)).alias("n"),
                                  F.sum(F.xxhash64("u", "v").cast("decimal(38,0)")).alias("h")))
    metrics = seen.get
    return stored, (metrics["n"], metrics["h"])


def connected_components(edges: DataFrame, nodes: DataFrame, checkpoint_every: int = 3) -> DataFrame:
    """Undirected components by alternating large-star and small-star rounds.

    ``edges`` has columns u, v; ``nodes`` has column node. Returns (node,
    component) with component = smallest node id of the component. Rounds
    repeat until the edge set stops changing (it converges to one star per
    component, centred on the smallest id), which takes O(log^2 n) rounds.
    Each round costs one action: the new edge set is written while its
    signature (size and hash sum) is observed; equal signatures are confirmed
    with exact set differences before stopping.
    """
    spark = edges.sparkSession
    rounds = Rounds(spark, "connected components", checkpoint_every)
    try:
        e, sig = _cut_with_signature(rounds, _normalise(edges))
        while True:
            rounds.tick()
            nxt, nsig = _cut_with_signature(rounds, _small_star(_large_star(e, sig[0]), sig[0]))
            if nsig == sig and nxt.exceptAll(e).isEmpty() and e.exceptAll(nxt).isEmpty():
                break
            rounds.drop(e)
            e, sig = nxt, nsig
        parent = e.select(F.col("v").alias("node"), F.col("u").alias("component"))
        labelled = nodes.select("node").distinct().join(parent, "node", "left")
        result = labelled.select("node", F.coalesce("component", "node").alias("component"))
        return rounds.result(result)
    finally:
        rounds.release()


def weak_components(ways: DataFrame) -> DataFrame:
    edges = ways.select(F.col("source").alias("u"), F.col("target").alias("v")) \
        .filter(F.col("u").isNotNull() & F.col("v").isNotNull())
    return connected_components(edges, road_vertex_ids(ways))


# ------------------------------------------------------------------ strong components

def _two_way_contraction(e: DataFrame, nodes: DataFrame) -> DataFrame:
    """(node, rep): vertices joined by roads open both ways share a strong component;
    rep is the smallest id of such a two-way connected group."""
    rev = e.select(F.col("dst").alias("src"), F.col("src").alias("dst"))
    two_way = e.join(rev, ["src", "dst"], "left_semi").filter(F.col("src") < F.col("dst"))
    return connected_components(two_way.select(F.col("src").alias("u"), F.col("dst").alias("v")), nodes) \
        .withColumnRenamed("component", "rep")


def _restrict(e: DataFrame, active: DataFrame) -> DataFrame:
    a = active.select("node")
    return (e.join(a.withColumnRenamed("node", "src"), "src", "left_semi")
            .join(a.withColumnRenamed("node", "dst"), "dst", "left_semi"))


def _scc_by_colouring(nodes: DataFrame, e: DataFrame, rounds: Rounds) -> DataFrame:
    """Strong components of a (contracted) graph: (node, component = smallest member).

    Each outer pass trims vertices without in- or out-arcs (each is its own
    component), colours every vertex with the smallest id that reaches it,
    and then searches backwards from each colour's root within its colour:
    what it reaches is the root's component. Found components are removed and
    the pass repeats on the rest. Each round costs one action, the count of
    what changed; the state is updated lazily and checkpointed periodically.
    """
    state = rounds.keep(nodes.select("node").distinct().withColumn("component", F.lit(None).cast("long")),
                        checkpoint=True)
    e = rounds.keep(e, checkpoint=True)
    while True:
        active = state.filter(F.col("component").isNull()).select("node")
        ea = rounds.keep(_restrict(e, active))
        # trim until no vertex without an in- or out-arc is left
        while True:
            rounds.tick()
            has_out = ea.select(F.col("src").alias("node"))
            has_in = ea.select(F.col("dst").alias("node"))
            trimmed, n = rounds.keep_count(
                active.join(has_out, "node", "left_anti").unionByName(active.join(has_in, "node", "left_anti"))
                .distinct())
            if n == 0:
                break
            found = trimmed.select("node", F.col("node").alias("found"))
            state = rounds.cut(state.join(found, "node", "left")
                                 .select("node", F.coalesce("component", "found").alias("component")))
            active = rounds.cut(active.join(trimmed, "node", "left_anti"))
            ea = rounds.cut(_restrict(ea, active))
        active, n = rounds.keep_count(state.filter(F.col("component").isNull()).select("node"))
        if n == 0:
            return state
        ea = rounds.keep(ea, checkpoint=True)
        # forward colouring: colour = smallest id that reaches the vertex
        colour = active.select("node", F.col("node").alias("colour"))
        frontier = colour
        pending: list[DataFrame] = []
        while True:
            rounds.tick()
            offers = (ea.join(frontier.withColumnRenamed("node", "src"), "src")
                      .groupBy(F.col("dst").alias("node")).agg(F.min("colour").alias("offer")))
            improved, n = rounds.keep_count(offers.join(colour, "node").filter(F.col("offer") < F.col("colour"))
                                            .select("node", F.col("offer").alias("colour")))
            if n == 0:
                break
            colour = (colour.join(improved.withColumnRenamed("colour", "better"), "node", "left")
                      .select("node", F.coalesce("better", "colour").alias("colour")))
            if rounds.due():
                colour = rounds.cut(colour)
                rounds.drop(*pending)
                pending = []
            pending.append(improved)
            frontier = improved
        colour = rounds.cut(colour)
        rounds.drop(*pending)
        pending = []
        # backward search from each root, staying inside its colour
        reached = colour.filter(F.col("node") == F.col("colour"))
        frontier = reached
        while True:
            rounds.tick()
            back = (ea.join(frontier.withColumnRenamed("node", "dst"), "dst")
                    .select(F.col("src").alias("node"), "colour"))
            fresh, n = rounds.keep_count(back.join(colour, ["node", "colour"], "left_semi")
                                         .join(reached, "node", "left_anti").distinct())
            if n == 0:
                break
            reached = reached.unionByName(fresh)
            if rounds.due():
                reached = rounds.cut(reached.repartition("node"))
                rounds.drop(*pending)
                pending = []
            pending.append(fresh)
            frontier = fresh
        found = reached.select("node", F.col("colour").alias("found"))
        state = rounds.keep(state.join(found, "node", "left")
                            .select("node", F.coalesce("component", "found").alias("component")), checkpoint=True)
        rounds.drop(*pending, colour, active, ea)


def strong_components(arcs: DataFrame, nodes: DataFrame | None = None, checkpoint_every: int = 3) -> DataFrame:
    """(node, component) for every vertex; component is the smallest vertex id of its strong component.

    ``arcs`` has src and dst; ``nodes`` (column node) defaults to the arc ends.
    Vertices joined by two-way roads are first contracted with an undirected
    component search (few rounds), which shrinks road graphs to their
    one-way skeleton; the colouring then runs on that small graph.
    """
    spark = arcs.sparkSession
    e = arcs.select("src", "dst").filter(F.col("src") != F.col("dst")).distinct()
    if nodes is None:
        nodes = arcs.select(F.explode(F.array("src", "dst")).alias("node")).distinct()
    rep = _two_way_contraction(e, nodes)
    rounds = Rounds(spark, "strong components", checkpoint_every)
    try:
        ce = (e.join(rep.withColumnRenamed("node", "src").withColumnRenamed("rep", "rs"), "src")
              .join(rep.withColumnRenamed("node", "dst").withColumnRenamed("rep", "rd"), "dst")
              .select(F.col("rs").alias("src"), F.col("rd").alias("dst"))
              .filter(F.col("src") != F.col("dst")).distinct())
        cnodes = rep.select(F.col("rep").alias("node")).distinct()
        labels = _scc_by_colouring(cnodes, ce, rounds)
        out = rep.join(labels.withColumnRenamed("node", "rep"), "rep").select("node", "component")
        return rounds.result(out)
    finally:
        rounds.release()


def component_sizes(labels: DataFrame) -> DataFrame:
    return labels.groupBy("component").agg(F.count("*").alias("size"))


def largest_component(labels: DataFrame) -> DataFrame:
    """The component with the most vertices; ties go to the smallest label (a top-1 report)."""
    return component_sizes(labels).orderBy(F.col("size").desc(), F.col("component").asc()).limit(1)


def component_size_histogram(labels: DataFrame) -> DataFrame:
    return (component_sizes(labels).groupBy(F.col("size").cast("long").alias("size"))
            .agg(F.count("*").alias("components")))


# ------------------------------------------------------------------ reachability and paths

def reachable(arcs: DataFrame, start: DataFrame, backward: bool = False) -> DataFrame:
    """Vertices reachable from the ``start`` vertices (column node), themselves included.

    Two-way groups are contracted first, so the search runs over the one-way
    skeleton and needs few rounds; reached groups are expanded at the end.
    """
    spark = arcs.sparkSession
    e = arcs.select("src", "dst").filter(F.col("src") != F.col("dst")).distinct()
    if backward:
        e = e.select(F.col("dst").alias("src"), F.col("src").alias("dst"))
    nodes = e.select(F.explode(F.array("src", "dst")).alias("node")).unionByName(start.select("node")).distinct()
    rep = _two_way_contraction(e, nodes)
    rounds = Rounds(spark, "reachability")
    try:
        ce = rounds.keep(e.join(rep.withColumnRenamed("node", "src").withColumnRenamed("rep", "rs"), "src")
                         .join(rep.withColumnRenamed("node", "dst").withColumnRenamed("rep", "rd"), "dst")
                         .select(F.col("rs").alias("src"), F.col("rd").alias("dst"))
                         .filter(F.col("src") != F.col("dst")).distinct(), checkpoint=True)
        reached = rounds.keep(start.select("node").join(rep, "node").select(F.col("rep").alias("node")).distinct())
        frontier = reached
        pending: list[DataFrame] = []
        while True:
            rounds.tick()
            nxt, n = rounds.keep_count(
                ce.join(frontier.withColumnRenamed("node", "src"), "src").select(F.col("dst").alias("node"))
                .distinct().join(reached, "node", "left_anti"))
            if n == 0:
                break
            reached = reached.unionByName(nxt)
            if rounds.due():
                reached = rounds.cut(reached.repartition("node"))
                rounds.drop(*pending)
                pending = []
            pending.append(nxt)
            frontier = nxt
        out = rep.join(reached.withColumnRenamed("node", "rep"), "rep").select("node")
        return rounds.result(out)
    finally:
        rounds.release()


def shortest_paths(arcs: DataFrame, source: int, checkpoint_every: int = 3) -> DataFrame:
    """Least total cost from ``source`` to every reachable vertex, with the fewest arcs among
    least-cost paths: (node, cost, hops).

    Frontier Bellman-Ford: each round relaxes only the arcs leaving vertices
    whose (cost, hops) improved in the previous round. Each round costs one
    action, the count of improved vertices; the best-so-far table is updated
    lazily and checkpointed every few rounds.
    """
    spark = arcs.sparkSession
    rounds = Rounds(spark, "shortest paths", checkpoint_every)
    try:
        e = rounds.keep(arcs.select("src", "dst", "cost")
                        .groupBy("src", "dst").agg(F.min("cost").alias("cost")), checkpoint=True)
        best = rounds.cut(spark.createDataFrame([(source, 0.0, 0)], "node long, cost double, hops int"))
        frontier = best
        pending: list[DataFrame] = []
        while True:
            rounds.tick()
            offers = (e.join(frontier.withColumnRenamed("node", "src").withColumnRenamed("cost", "base"), "src")
                      .select(F.col("dst").alias("node"),
                              F.struct((F.col("base") + F.col("cost")).alias("cost"),
                                       (F.col("hops") + 1).alias("hops")).alias("o"))
                      .groupBy("node").agg(F.min("o").alias("o"))
                      .select("node", "o.cost", "o.hops"))
            cur = best.select("node", F.struct("cost", "hops").alias("c"))
            improved, n = rounds.keep_count(offers.join(cur, "node", "left")
                                            .filter(F.col("c").isNull() | (F.struct("cost", "hops") < F.col("c")))
                                            .select("node", "cost", "hops"))
            if n == 0:
                break
            best = best.join(improved, "node", "left_anti").unionByName(improved)
            if rounds.due():
                # a union appends partitions each round; re-hash on the key when the state is cut
                best = rounds.cut(best.repartition("node"))
                rounds.drop(*pending)
                pending = []
            pending.append(improved)
            frontier = improved
        return rounds.result(best.repartition("node"))
    finally:
        rounds.release()
