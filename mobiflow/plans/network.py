"""Road network jobs over a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mobiflow.operators import graph
from mobiflow.operators import network as net
from mobiflow.plans.common import load, work_dir
from mobiflow.sources.files import join_path
from mobiflow.sources.schemas import REQUIRED_COLUMNS
from mobiflow.sources.tables import replace_table


def _ways(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "road_ways")


def _vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "road_vertices")


def directed_arcs(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.directed_arcs(_ways(spark, data_dir))


def node_degree(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.node_degree(graph.directed_arcs(_ways(spark, data_dir)))


def strong_components(spark: SparkSession, data_dir: str) -> DataFrame:
    ways = _ways(spark, data_dir)
    return graph.strong_components(graph.directed_arcs(ways), graph.road_vertex_ids(ways))


def weak_components(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.weak_components(_ways(spark, data_dir))


def component_size_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.component_size_histogram(strong_components(spark, data_dir))


def largest_component(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.largest_component(strong_components(spark, data_dir)).select(
        "component", F.col("size").cast("long").alias("size"))


def road_segments_projected(spark: SparkSession, data_dir: str) -> DataFrame:
    return net.road_segments_projected(_ways(spark, data_dir))


def _kept(spark: SparkSession, data_dir: str) -> DataFrame:
    return net.kept_vertices(_ways(spark, data_dir), _vertices(spark, data_dir))


def network_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    return net.network_nodes(_kept(spark, data_dir))


def osm_id_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    return net.osm_id_collisions(_kept(spark, data_dir))


def road_segments(spark: SparkSession, data_dir: str, nodes: DataFrame | None = None) -> DataFrame:
    """Kept road segments; ``nodes`` is the kept junction table when the caller already has it."""
    if nodes is None:
        nodes = network_nodes(spark, data_dir)
    return net.road_segments(net.road_segments_projected(_ways(spark, data_dir)), nodes)


def dropped_road_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return net.dropped_road_segments(_ways(spark, data_dir), network_nodes(spark, data_dir))


def network_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    ways, vertices = _ways(spark, data_dir), _vertices(spark, data_dir)
    arcs = graph.directed_arcs(ways)
    labels = graph.strong_components(arcs, graph.road_vertex_ids(ways))
    nodes = net.network_nodes(net.kept_vertices(ways, vertices, labels))
    segments = net.road_segments(net.road_segments_projected(ways), nodes)
    return net.network_summary(ways, vertices, arcs, labels, nodes, segments)


def road_length_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    return net.road_length_by_class(_ways(spark, data_dir), load(spark, data_dir, "road_classes"),
                                    road_segments(spark, data_dir))


def key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    return net.key_violations(_ways(spark, data_dir), _vertices(spark, data_dir),
                              load(spark, data_dir, "district_stats"))


def validate_road_ways(spark: SparkSession, data_dir: str, side_table: str | None = None) -> DataFrame:
    """Write quarantined segments (gid, reason) and the clean rows; return the quarantine."""
    quarantined, clean = net.validate_road_ways(_ways(spark, data_dir), _vertices(spark, data_dir),
                                                load(spark, data_dir, "road_classes"))
    base = side_table or work_dir(spark, "road-validation")
    replace_table(clean, join_path(base, "clean"))
    return replace_table(quarantined, join_path(base, "quarantine"))


def segment_geometry_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return net.segment_geometry_check(_ways(spark, data_dir), _vertices(spark, data_dir))


def road_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    return net.road_name_variants(_ways(spark, data_dir))


def reachability_check(spark: SparkSession, data_dir: str, start_node: int = 1) -> DataFrame:
    """Whether every kept junction reaches, and is reached from, junction ``start_node``."""
    nodes = network_nodes(spark, data_dir)
    segments = road_segments(spark, data_dir, nodes)
    arcs = graph.arcs_of(segments, "segment_id", "source_node", "target_node", "segment_length", "time_secs_bwd")
    start = spark.createDataFrame([(start_node,)], "node long").join(
        nodes.select(F.col("node_id").alias("node")), "node", "left_semi")
    fwd = graph.reachable(arcs, start).join(nodes.select(F.col("node_id").alias("node")), "node", "left_semi")
    bwd = graph.reachable(arcs, start, backward=True).join(nodes.select(F.col("node_id").alias("node")), "node",
                                                             "left_semi")
    row = net._scalar_row([("nodes", nodes.agg(F.count("*"))), ("reached_forward", fwd.agg(F.count("*"))),
                           ("reached_backward", bwd.agg(F.count("*")))])
    return row.withColumn("holds", (F.col("reached_forward") == F.col("nodes"))
                          & (F.col("reached_backward") == F.col("nodes")))


def shortest_travel_times(spark: SparkSession, data_dir: str, source_node: int = 1) -> DataFrame:
    """Least driving time from one kept junction to every junction it reaches, with hop counts."""
    known = network_nodes(spark, data_dir)
    segments = road_segments(spark, data_dir, known)
    fwd = segments.filter(F.col("time_secs_fwd") >= 0).select(
        F.col("source_node").alias("src"), F.col("target_node").alias("dst"), F.col("time_secs_fwd").alias("cost"))
    bwd = segments.filter(F.col("time_secs_bwd") >= 0).select(
        F.col("target_node").alias("src"), F.col("source_node").alias("dst"), F.col("time_secs_bwd").alias("cost"))
    best = graph.shortest_paths(fwd.unionByName(bwd), source_node)
    return (best.join(known.select(F.col("node_id").alias("node")), "node", "left_semi")
            .select(F.col("node").alias("node_id"), F.col("cost").alias("travel_s"), F.col("hops").cast("int")))


def input_schema_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and rows with a NULL required column per input; a file of another schema fails."""
    out = None
    for name, required in REQUIRED_COLUMNS.items():
        df = load(spark, data_dir, name, verify=True)
        any_null = F.lit(False)
        for c in required:
            any_null = any_null | F.col(c).isNull()
        part = df.agg(F.count("*").alias("row_count"), F.count(F.when(any_null, 1)).alias("null_required")) \
            .select(F.lit(name).alias("table_name"), "row_count", "null_required")
        out = part if out is None else out.unionByName(part)
    return out


# ---------------------------------------------------------------- reference SQL (DuckDB)

DIRECTED_ARCS_SQL = """SELECT gid AS segment_id, source AS src, target AS dst, length_m AS cost, 'fwd' AS direction FROM road_ways
UNION ALL
SELECT gid, target, source, length_m * sign(reverse_cost_s), 'bwd' FROM road_ways WHERE length_m * sign(reverse_cost_s) >= 0"""
NODE_DEGREE_SQL = f"""WITH a AS ({DIRECTED_ARCS_SQL}),
ends AS (SELECT src AS node, dst AS other, 1 AS o, 0 AS i FROM a UNION ALL SELECT dst, src, 0, 1 FROM a)
SELECT node, CAST(sum(o) AS BIGINT) AS out_arcs, CAST(sum(i) AS BIGINT) AS in_arcs,
  count(DISTINCT other) FILTER (WHERE other <> node) AS neighbours FROM ends GROUP BY node"""
ROAD_SEGMENTS_PROJECTED_SQL = """SELECT gid AS segment_id, name, osm_id, tag_id, length_m AS segment_length,
  source AS source_node, target AS target_node, source_osm, target_osm, cost_s AS time_secs_fwd,
  reverse_cost_s AS time_secs_bwd, one_way, maxspeed_forward AS max_speed_fwd, maxspeed_backward AS max_speed_bwd,
  priority, [{'x': 6378137.0 * radians(p.x), 'y': 6378137.0 * ln(tan(pi() / 4 + radians(p.y) / 2))} FOR p IN the_geom]
    AS segment_geo FROM road_ways"""
KEY_VIOLATIONS_SQL = """SELECT 'road_ways.gid' AS check_name, CAST(gid AS VARCHAR) AS key_value, count(*) AS occurrences
  FROM road_ways GROUP BY gid HAVING count(*) > 1 OR gid IS NULL
UNION ALL SELECT 'road_vertices.id', CAST(id AS VARCHAR), count(*) FROM road_vertices GROUP BY id
  HAVING count(*) > 1 OR id IS NULL
UNION ALL SELECT 'district_stats.municipality_id', CAST(municipality_id AS VARCHAR), count(*) FROM district_stats
  GROUP BY municipality_id HAVING count(*) > 1 OR municipality_id IS NULL
UNION ALL SELECT 'district_stats.municipality_name', municipality_name, count(*) FROM district_stats
  GROUP BY municipality_name HAVING count(*) > 1 AND municipality_name IS NOT NULL"""
INPUT_SCHEMA_CHECK_SQL = """SELECT 'road_ways' AS table_name, count(*) AS row_count, count(*) FILTER (WHERE gid IS NULL
  OR source IS NULL OR target IS NULL OR length_m IS NULL OR reverse_cost_s IS NULL OR the_geom IS NULL) AS null_required
  FROM road_ways
UNION ALL SELECT 'road_vertices', count(*), count(*) FILTER (WHERE id IS NULL OR the_geom IS NULL) FROM road_vertices
UNION ALL SELECT 'map_polygons', count(*), count(*) FILTER (WHERE way IS NULL) FROM map_polygons
UNION ALL SELECT 'district_stats', count(*), count(*) FILTER (WHERE municipality_id IS NULL OR municipality_name IS NULL)
  FROM district_stats
UNION ALL SELECT 'trips', count(*), count(*) FILTER (WHERE trip_id IS NULL OR vehicle_id IS NULL OR trip IS NULL) FROM trips"""
