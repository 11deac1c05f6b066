"""Road graph operators against hand-worked cases and brute-force searches on small made-up graphs."""

import heapq
import pathlib
import random
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from mobiflow.operators import graph
from mobiflow.operators import network as net
from mobiflow.session import checkpoint_root
from mobiflow.sources.schemas import ROAD_VERTICES, ROAD_WAYS


def ways_df(spark, roads):
    """roads: (gid, source, target, length_m, reverse_cost_s); other columns are filler."""
    rows = [(gid, None, 1000 + gid, 1, length, s, t, 10 * s, 10 * t, 1.0, rev, 0, 30.0, 30.0, 1.0,
             [{"x": 105.0 + s / 1000, "y": 21.0}, {"x": 105.0 + t / 1000, "y": 21.0}])
            for gid, s, t, length, rev in roads]
    return spark.createDataFrame(rows, ROAD_WAYS)


def two_way(gid, a, b):
    return (gid, a, b, 1.0, 1.0)


def one_way(gid, a, b):
    return (gid, a, b, 1.0, -1.0)


def labels_of(df):
    return {r["node"]: r["component"] for r in df.collect()}


def test_only_the_reverse_sign_decides_direction(spark):
    ways = ways_df(spark, [(1, 1, 2, 5.0, 0.0), (2, 1, 2, 0.0, -3.0), (3, 3, 4, 2.0, -1.0)])
    arcs = sorted((r["segment_id"], r["src"], r["dst"], r["cost"], r["direction"])
                  for r in graph.directed_arcs(ways).collect())
    assert arcs == [(1, 1, 2, 5.0, "fwd"), (1, 2, 1, 0.0, "bwd"), (2, 1, 2, 0.0, "fwd"), (2, 2, 1, -0.0, "bwd"),
                    (3, 3, 4, 2.0, "fwd")]


def test_null_costs_fail_the_job(spark):
    ways = ways_df(spark, [(1, 1, 2, None, 1.0)])
    with pytest.raises(Exception):
        graph.directed_arcs(ways).collect()


def test_strong_components_of_a_worked_example(spark):
    ways = ways_df(spark, [one_way(1, 10, 20), one_way(2, 20, 30), one_way(3, 30, 10), one_way(4, 30, 40),
                           two_way(5, 50, 60)])
    labels = labels_of(graph.strong_components(graph.directed_arcs(ways), graph.road_vertex_ids(ways)))
    assert labels == {10: 10, 20: 10, 30: 10, 40: 40, 50: 50, 60: 50}


def brute_scc(nodes, arcs):
    adj, radj = defaultdict(set), defaultdict(set)
    for a, b in arcs:
        adj[a].add(b)
        radj[b].add(a)

    def reach(s, g):
        seen, stack = {s}, [s]
        while stack:
            for y in g[stack.pop()]:
                if y not in seen:
                    seen.add(y)
                    stack.append(y)
        return seen
    out = {}
    for v in nodes:
        if v not in out:
            comp = reach(v, adj) & reach(v, radj)
            for u in comp:
                out[u] = min(comp)
    return out


@pytest.mark.parametrize("seed", [3, 11])
def test_strong_components_match_brute_force(spark, seed):
    rnd = random.Random(seed)
    n = 40
    roads, gid = [], 0
    for _ in range(70):
        a, b = rnd.randrange(n), rnd.randrange(n)
        gid += 1
        roads.append((gid, a, b, 1.0, rnd.choice([1.0, 1.0, -1.0])))
    for i in range(0, n - 1, 3):      # a one-way chain with a back link: one long cycle
        gid += 1
        roads.append(one_way(gid, i, i + 1))
    ways = ways_df(spark, roads)
    arcs = [(r["src"], r["dst"]) for r in graph.directed_arcs(ways).collect()]
    nodes = {x for road in roads for x in road[1:3]}
    got = labels_of(graph.strong_components(graph.directed_arcs(ways), graph.road_vertex_ids(ways)))
    assert got == brute_scc(nodes, arcs)


def test_labels_do_not_depend_on_partitioning(spark):
    roads = [one_way(i, i, (i + 1) % 5) for i in range(5)] + [two_way(20, 3, 30), one_way(21, 30, 31)]
    ways = ways_df(spark, roads)
    base = labels_of(graph.strong_components(graph.directed_arcs(ways)))
    shuffled = labels_of(graph.strong_components(graph.directed_arcs(ways.repartition(5)).orderBy(F.rand(7))))
    assert base == shuffled
    assert {v for v, c in base.items() if c == 0} == set(range(5)) | {30}


def test_weak_components(spark):
    ways = ways_df(spark, [one_way(1, 1, 2), one_way(2, 3, 2), two_way(3, 7, 8), one_way(4, 9, 9)])
    assert labels_of(graph.weak_components(ways)) == {1: 1, 2: 1, 3: 1, 7: 7, 8: 7, 9: 9}


def test_largest_component_ties_go_to_the_smallest_label(spark):
    ways = ways_df(spark, [two_way(1, 1, 2), two_way(2, 3, 4)])
    labels = graph.strong_components(graph.directed_arcs(ways))
    assert [tuple(r) for r in graph.largest_component(labels).collect()] == [(1, 2)]


def test_reachability_both_directions(spark):
    arcs = spark.createDataFrame([(1, 2), (2, 3), (3, 1), (3, 4), (5, 1)], "src long, dst long")
    start = spark.createDataFrame([(1,)], "node long")
    assert sorted(r["node"] for r in graph.reachable(arcs, start).collect()) == [1, 2, 3, 4]
    assert sorted(r["node"] for r in graph.reachable(arcs, start, backward=True).collect()) == [1, 2, 3, 5]


def dijkstra(arcs, s):
    adj = defaultdict(list)
    for a, b, c in arcs:
        adj[a].append((b, c))
    best = {s: (0.0, 0)}
    heap = [(0.0, 0, s)]
    while heap:
        d, h, v = heapq.heappop(heap)
        if (d, h) > best[v]:
            continue
        for w, c in adj[v]:
            cand = (d + c, h + 1)
            if w not in best or cand < best[w]:
                best[w] = cand
                heapq.heappush(heap, (cand[0], cand[1], w))
    return best


def test_shortest_paths_match_dijkstra(spark):
    rnd = random.Random(5)
    arcs = [(rnd.randrange(30), rnd.randrange(30), float(rnd.randint(1, 9))) for _ in range(90)]
    df = spark.createDataFrame(arcs, "src long, dst long, cost double")
    got = {r["node"]: (r["cost"], r["hops"]) for r in graph.shortest_paths(df, 0).collect()}
    assert got == dijkstra(arcs, 0)


def test_network_nodes_are_dense_and_segments_remapped(spark):
    ways = ways_df(spark, [one_way(1, 10, 20), one_way(2, 20, 30), one_way(3, 30, 10), one_way(4, 30, 40),
                           two_way(5, 50, 60)])
    vertices = spark.createDataFrame([(v, 10 * v, {"x": 105.0, "y": 21.0}) for v in (10, 20, 30, 40, 50, 60, 70)],
                                     ROAD_VERTICES)
    nodes = net.network_nodes(net.kept_vertices(ways, vertices))
    assert sorted((r["node_id"], r["osm_id"]) for r in nodes.collect()) == [(1, 100), (2, 200), (3, 300)]
    segments = net.road_segments(net.road_segments_projected(ways), nodes)
    assert sorted((r["segment_id"], r["source_node"], r["target_node"]) for r in segments.collect()) == \
        [(1, 1, 2), (2, 2, 3), (3, 3, 1)]
    dropped = sorted((r["segment_id"], r["reason"]) for r in net.dropped_road_segments(ways, nodes).collect())
    assert dropped == [(4, "target_outside"), (5, "both_outside")]


def test_ambiguous_map_ids_stop_the_remapping(spark):
    ways = ways_df(spark, [two_way(1, 1, 2)])
    vertices = spark.createDataFrame([(1, 10, {"x": 105.0, "y": 21.0}), (2, 10, {"x": 105.0, "y": 21.0})],
                                     ROAD_VERTICES)
    ways = ways.withColumn("source_osm", F.lit(10).cast("long")).withColumn("target_osm", F.lit(10).cast("long"))
    nodes = net.network_nodes(net.kept_vertices(ways, vertices))
    with pytest.raises(net.KeyConflict):
        net.road_segments(net.road_segments_projected(ways), nodes)
    assert [r["osm_id"] for r in net.osm_id_collisions(net.kept_vertices(ways, vertices)).collect()] == [10]


def test_key_violations_report_repeats_and_null_keys(spark):
    ways = ways_df(spark, [two_way(1, 1, 2), two_way(1, 2, 3)])
    vertices = spark.createDataFrame([(None, 1, {"x": 0.0, "y": 0.0})], ROAD_VERTICES)
    stats = spark.createDataFrame([(1, "A", 1, 0.5, 1, 1, 0.5), (2, "A", 1, 0.5, 1, 1, 0.5)],
                                  "municipality_id int, municipality_name string, population int, perc_pop double, "
                                  "pop_density_km2 int, no_enterp int, perc_enterp double")
    got = sorted(tuple(r) for r in net.key_violations(ways, vertices, stats).collect())
    assert got == [("district_stats.municipality_name", "A", 2), ("road_vertices.id", None, 1), ("road_ways.gid", "1", 2)]


def test_road_name_variants_ignore_blanks_and_unicode_form(spark):
    # made-up street names: NFC and NFD spellings plus stray blanks
    names = ["Phố Huế", "Phố Huế", "  Phố   Huế\t", "Other"]
    ways = ways_df(spark, [two_way(i, i, i + 1) for i in range(1, 5)])
    ways = ways.withColumn("name", F.element_at(F.array(*[F.lit(n) for n in names]), F.col("gid").cast("int")))
    got = [tuple(r) for r in net.road_name_variants(ways).collect()]
    assert got == [("Phố Huế", 3, 3)]


def test_no_task_gets_most_edges_of_a_hub(spark):
    settings = {"spark.sql.adaptive.coalescePartitions.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {k: spark.conf.get(k) for k in settings}
    star = spark.createDataFrame([(0, i) for i in range(1, 20_001)], "u long, v long")
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        rows = graph._with_least(star, "u", "v", 20_000).groupBy(F.spark_partition_id()).agg(F.count("*").alias("n"), F.max("m").alias("m"))
        sizes = [(r.n, r.m) for r in rows.collect()]
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert sum(n for n, _ in sizes) == 20_000 and max(n for n, _ in sizes) < 8_000 and {m for _, m in sizes} == {1}
    joined = graph.connected_components(star.unionByName(spark.createDataFrame([(20_000, 30_000), (40_000, 40_001)], "u long, v long")),
                                        spark.createDataFrame([(i,) for i in (0, 7, 20_000, 30_000, 40_001, 50_000)], "node long"))
    assert labels_of(joined) == {0: 0, 7: 0, 20_000: 0, 30_000: 0, 40_001: 40_000, 50_000: 50_000}


def test_size_estimates_do_not_grow_with_the_rounds(spark, capsys):
    edges = spark.range(200).selectExpr("id AS u", "id + 1 AS v")
    labels = graph.connected_components(edges, spark.range(201).withColumnRenamed("id", "node"))
    assert {r["component"] for r in labels.collect()} == {0}
    capsys.readouterr()
    labels.explain("cost")
    number, unit = re.search(r"sizeInBytes=(\S+) (\w+)", capsys.readouterr().out).groups()
    assert float(number) < 1100 and unit in ("B", "KiB")


def test_only_the_result_of_the_rounds_stays_on_disk(spark):
    def folders():
        return set(pathlib.Path(checkpoint_root(spark).removeprefix("file:")).glob("connected-components-*"))
    before = folders()
    edges = spark.createDataFrame([(i, i + 1) for i in range(9)], "u long, v long")
    labels = graph.connected_components(edges, spark.range(10).withColumnRenamed("id", "node"))
    assert len(folders() - before) == 1
    assert labels.count() == 10
