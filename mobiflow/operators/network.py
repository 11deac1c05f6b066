"""Road network preparation: projected segments, the kept junctions, remapped segments and checks."""

from __future__ import annotations

import sys
import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mobiflow.functions import geo
from mobiflow.operators import graph
from mobiflow.operators.ranking import row_number_within
from pyspark import cloudpickle

# Python functions of this module run on executors; ship them by value so
# executors need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SEGMENT_COLUMNS = ["segment_id", "name", "osm_id", "tag_id", "segment_length", "source_node", "target_node",
                   "source_osm", "target_osm", "time_secs_fwd", "time_secs_bwd", "one_way", "max_speed_fwd",
                   "max_speed_bwd", "priority", "segment_geo"]


class KeyConflict(ValueError):
    """A key check failed; the preparation stops instead of writing ambiguous tables."""


def road_segments_projected(ways: DataFrame) -> DataFrame:
    """The segment table: renamed and typed columns, geometry in EPSG:3857, before pruning."""
    return ways.select(
        F.col("gid").alias("segment_id"), "name", "osm_id", "tag_id", F.col("length_m").alias("segment_length"),
        F.col("source").alias("source_node"), F.col("target").alias("target_node"), "source_osm", "target_osm",
        F.col("cost_s").alias("time_secs_fwd"), F.col("reverse_cost_s").alias("time_secs_bwd"), "one_way",
        F.col("maxspeed_forward").alias("max_speed_fwd"), F.col("maxspeed_backward").alias("max_speed_bwd"),
        "priority", geo.line_to_mercator(F.col("the_geom")).alias("segment_geo"))


def kept_vertices(ways: DataFrame, vertices: DataFrame, labels: DataFrame | None = None) -> DataFrame:
    """road_vertices rows whose id lies in the largest strong component of the road graph."""
    if labels is None:
        labels = graph.strong_components(graph.directed_arcs(ways), graph.road_vertex_ids(ways))
    largest = graph.largest_component(labels).select("component")
    # the largest component is a single row
    ids = labels.join(F.broadcast(largest), "component").select(F.col("node").alias("id"))
    return vertices.join(ids, "id", "left_semi")


def network_nodes(kept: DataFrame) -> DataFrame:
    """Kept vertices renumbered 1..N by old id, projected to EPSG:3857; the old id is dropped."""
    numbered = row_number_within(kept.select("id", "osm_id", "the_geom"), [], ["id"], "node_id")
    return numbered.select(F.col("node_id").cast("long").alias("node_id"), "osm_id",
                           geo.point_to_mercator(F.col("the_geom")).alias("geom"))


def osm_id_collisions(kept: DataFrame) -> DataFrame:
    """Map ids held by two or more kept vertices, with their old ids ascending."""
    return (kept.filter(F.col("osm_id").isNotNull()).groupBy("osm_id")
            .agg(F.count("*").alias("vertices"), F.array_sort(F.collect_list("id")).alias("vertex_ids"))
            .filter(F.col("vertices") >= 2))


def assert_unambiguous_remap(projected: DataFrame, nodes: DataFrame) -> None:
    """Fail when a segment end's map id matches two kept junctions (a join would duplicate it)."""
    dup = nodes.groupBy("osm_id").agg(F.count("*").alias("n")).filter(F.col("n") > 1).select("osm_id")
    ends = projected.select(F.explode(F.array("source_osm", "target_osm")).alias("osm_id"))
    hits = ends.join(dup, "osm_id", "left_semi").distinct().limit(5).collect()
    if hits:
        raise KeyConflict(f"map ids matching several kept junctions: {[r['osm_id'] for r in hits]}")


def road_segments(projected: DataFrame, nodes: DataFrame, check: bool = True) -> DataFrame:
    """Segments with both ends among the kept junctions, endpoints renumbered by map id."""
    if check:
        assert_unambiguous_remap(projected, nodes)
    src = nodes.select(F.col("osm_id").alias("source_osm"), F.col("node_id").alias("_src"))
    dst = nodes.select(F.col("osm_id").alias("target_osm"), F.col("node_id").alias("_dst"))
    joined = projected.join(src, "source_osm").join(dst, "target_osm")
    return (joined.withColumn("source_node", F.col("_src")).withColumn("target_node", F.col("_dst"))
            .select(*SEGMENT_COLUMNS))


def dropped_road_segments(ways: DataFrame, nodes: DataFrame) -> DataFrame:
    """road_ways rows that the remapping drops, with which end fell outside the kept junctions."""
    osm = nodes.select("osm_id").distinct()
    s_in = osm.select(F.col("osm_id").alias("source_osm"), F.lit(True).alias("s_in"))
    t_in = osm.select(F.col("osm_id").alias("target_osm"), F.lit(True).alias("t_in"))
    flagged = ways.join(s_in, "source_osm", "left").join(t_in, "target_osm", "left")
    s_ok, t_ok = F.col("s_in").isNotNull(), F.col("t_in").isNotNull()
    reason = (F.when(~s_ok & ~t_ok, "both_outside").when(~s_ok, "source_outside").when(~t_ok, "target_outside"))
    return (flagged.withColumn("reason", reason).filter(F.col("reason").isNotNull())
            .select(F.col("gid").alias("segment_id"), "osm_id", "tag_id", "name", "reason"))


def _scalar_row(named: list[tuple[str, DataFrame]]) -> DataFrame:
    """Fold one-row, one-column aggregates into a single row without a cross join."""
    stacked = None
    for name, df in named:
        part = df.select(F.lit(name).alias("k"), F.col(df.columns[0]).cast("long").alias("v"))
        stacked = part if stacked is None else stacked.unionByName(part)
    return stacked.groupBy().agg(*[F.max(F.when(F.col("k") == n, F.col("v"))).alias(n) for n, _ in named])


def network_summary(ways: DataFrame, vertices: DataFrame, arcs: DataFrame, labels: DataFrame,
                    nodes: DataFrame, segments: DataFrame) -> DataFrame:
    largest = graph.largest_component(labels)
    return _scalar_row([
        ("vertices", vertices.agg(F.count("*"))),
        ("road_vertices_used", graph.road_vertex_ids(ways).agg(F.count("*"))),
        ("segments", ways.agg(F.count("*"))),
        ("arcs", arcs.agg(F.count("*"))),
        ("components", labels.agg(F.countDistinct("component"))),
        ("largest_size", largest.agg(F.max("size"))),
        ("kept_nodes", nodes.agg(F.count("*"))),
        ("kept_segments", segments.agg(F.count("*"))),
    ])


def road_length_by_class(ways: DataFrame, classes: DataFrame, segments: DataFrame) -> DataFrame:
    kept = segments.select(F.col("segment_id").alias("gid"), F.lit(True).alias("kept")).distinct()
    rows = (ways.join(kept, "gid", "left")
            .join(classes.select("tag_id", "tag_value"), "tag_id", "left")
            .withColumn("two_way", F.col("reverse_cost_s") >= 0)
            .withColumn("kept", F.coalesce("kept", F.lit(False))))
    return (rows.groupBy("tag_id", "tag_value", "two_way")
            .agg(F.count("*").alias("segments"), (F.sum("length_m") / 1000).alias("length_km"),
                 F.count(F.when(F.col("kept"), 1)).alias("kept_segments"),
                 (F.coalesce(F.sum(F.when(F.col("kept"), F.col("length_m"))), F.lit(0.0)) / 1000)
                 .alias("kept_length_km")))


def key_violations(ways: DataFrame, vertices: DataFrame, stats: DataFrame) -> DataFrame:
    """Repeated keys, and NULL primary keys, as (check_name, key_value, occurrences)."""
    def check(df: DataFrame, col: str, name: str, primary: bool) -> DataFrame:
        g = df.groupBy(F.col(col).alias("k")).agg(F.count("*").alias("occurrences"))
        bad = (F.col("occurrences") > 1) & F.col("k").isNotNull()
        if primary:
            bad = bad | F.col("k").isNull()
        return g.filter(bad).select(F.lit(name).alias("check_name"), F.col("k").cast("string").alias("key_value"),
                                    "occurrences")
    out = check(ways, "gid", "road_ways.gid", True)
    for df, col, name, primary in [(vertices, "id", "road_vertices.id", True),
                                   (stats, "municipality_id", "district_stats.municipality_id", True),
                                   (stats, "municipality_name", "district_stats.municipality_name", False)]:
        out = out.unionByName(check(df, col, name, primary))
    return out


def assert_keys(violations: DataFrame) -> None:
    bad = violations.limit(5).collect()
    if bad:
        raise KeyConflict(f"key checks failed: {[tuple(r) for r in bad]}")


def validate_road_ways(ways: DataFrame, vertices: DataFrame, classes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(quarantined gid + reason, clean rows unchanged); the first broken rule is the reason."""
    v = vertices.groupBy("id").agg(F.min("osm_id").alias("lo"), F.max("osm_id").alias("hi"))
    vs = v.select(F.col("id").alias("source"), F.col("lo").alias("s_lo"), F.col("hi").alias("s_hi"),
                  F.lit(True).alias("s_known"))
    vt = v.select(F.col("id").alias("target"), F.col("lo").alias("t_lo"), F.col("hi").alias("t_hi"),
                  F.lit(True).alias("t_known"))
    known_class = classes.select("tag_id").distinct().withColumn("class_known", F.lit(True))
    j = ways.join(vs, "source", "left").join(vt, "target", "left").join(known_class, "tag_id", "left")
    mismatch = ((F.col("source_osm") != F.col("s_lo")) | (F.col("source_osm") != F.col("s_hi"))
                | (F.col("target_osm") != F.col("t_lo")) | (F.col("target_osm") != F.col("t_hi")))
    conflict = (((F.col("one_way") == 1) & (F.col("reverse_cost_s") >= 0))
                | ((F.col("one_way") == 2) & ((F.col("cost_s") < 0) | (F.col("reverse_cost_s") < 0))))
    reason = (F.when(F.col("length_m").isNull() | F.col("reverse_cost_s").isNull(), "null_cost")
              .when(F.col("the_geom").isNull() | (F.size("the_geom") < 2), "no_geometry")
              .when(F.col("s_known").isNull() | F.col("t_known").isNull() | F.col("source").isNull()
                    | F.col("target").isNull(), "unknown_vertex")
              .when(F.coalesce(mismatch, F.lit(True)), "osm_mismatch")
              .when(F.col("class_known").isNull(), "unknown_class")
              .when(F.coalesce(conflict, F.lit(False)), "direction_conflict"))
    flagged = j.withColumn("reason", reason)
    quarantined = flagged.filter(F.col("reason").isNotNull()).select("gid", "reason")
    clean = flagged.filter(F.col("reason").isNull()).select(*ways.columns)
    return quarantined, clean


def segment_geometry_check(ways: DataFrame, vertices: DataFrame, tolerance_m: float = 1.0,
                           length_share: float = 0.01) -> DataFrame:
    vs = vertices.select(F.col("id").alias("source"), F.col("the_geom").alias("sp"))
    vt = vertices.select(F.col("id").alias("target"), F.col("the_geom").alias("tp"))
    g = F.col("the_geom")
    j = (ways.filter(g.isNotNull() & (F.size(g) >= 2)).join(vs, "source").join(vt, "target")
         .select("gid", "length_m",
                 geo.haversine_m(F.element_at(g, 1), F.col("sp")).alias("start_gap_m"),
                 geo.haversine_m(F.element_at(g, -1), F.col("tp")).alias("end_gap_m"),
                 geo.line_length_haversine(g).alias("line_m")))
    bad = ((F.col("start_gap_m") > tolerance_m) | (F.col("end_gap_m") > tolerance_m)
           | (F.abs(F.col("line_m") - F.col("length_m")) > F.lit(tolerance_m) + F.lit(length_share) * F.col("line_m")))
    return j.filter(bad).select("gid", "start_gap_m", "end_gap_m", "line_m", "length_m")


@F.pandas_udf(T.StringType())
def normalise_name(names: pd.Series) -> pd.Series:
    """Unicode NFC, outer white space stripped, inner runs of white space collapsed to one space."""
    return names.map(lambda s: None if s is None else " ".join(unicodedata.normalize("NFC", s).split()))


def road_name_variants(ways: DataFrame) -> DataFrame:
    """Normalised names spelled in more than one raw way.

    Raw names are first reduced to distinct values with their counts, so the
    Python normalisation runs once per distinct spelling, not once per row.
    """
    raw = ways.filter(F.col("name").isNotNull()).groupBy("name").agg(F.count("*").alias("n"))
    norm = raw.withColumn("norm", normalise_name(F.col("name")))
    return (norm.groupBy(F.col("norm").alias("name"))
            .agg(F.count("*").alias("spellings"), F.sum("n").cast("long").alias("segments"))
            .filter(F.col("spellings") > 1))
