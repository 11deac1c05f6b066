"""Raw map extracts: current versions, references, way geometry and routable topology."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from mobiflow.functions import geo
from mobiflow.operators.ranking import row_number_within


def latest(elements: DataFrame, value_cols: list[str]) -> DataFrame:
    """One row per id: the row with the highest version (copies of an (id, version) are identical).

    Partial aggregation keeps only the newest row per id on each side of the
    shuffle, so repeated elements cost little.
    """
    newest = F.max_by(F.struct("version", *value_cols), "version")
    return elements.groupBy("id").agg(newest.alias("r")).select("id", "r.version", *[f"r.{c}" for c in value_cols])


def latest_nodes(nodes: DataFrame) -> DataFrame:
    return latest(nodes, ["lon", "lat", "tags"])


def latest_ways(ways: DataFrame) -> DataFrame:
    return latest(ways, ["refs", "tags"])


def latest_relations(relations: DataFrame) -> DataFrame:
    return latest(relations, ["members", "tags"])


def missing_refs(nodes: DataFrame, ways: DataFrame, relations: DataFrame) -> DataFrame:
    """References from current ways and relations to elements absent from the current extract."""
    node_ids = nodes.select(F.col("id").alias("ref"))
    way_ids = ways.select(F.col("id").alias("ref"))
    rel_ids = relations.select(F.col("id").alias("ref"))
    way_refs = (ways.select(F.col("id").alias("element_id"), F.explode("refs").alias("ref"))
                .groupBy("element_id", "ref").agg(F.count("*").alias("occurrences"))
                .join(node_ids, "ref", "left_anti")
                .select(F.lit("way").alias("element_type"), "element_id", F.lit("node").alias("ref_type"), "ref",
                        "occurrences"))
    members = (relations.select(F.col("id").alias("element_id"), F.explode("members").alias("m"))
               .select("element_id", F.col("m.type").alias("ref_type"), F.col("m.ref").alias("ref"))
               .groupBy("element_id", "ref_type", "ref").agg(F.count("*").alias("occurrences")))
    missing = None
    for kind, ids in (("node", node_ids), ("way", way_ids), ("relation", rel_ids)):
        part = members.filter(F.col("ref_type") == kind).join(ids, "ref", "left_anti")
        missing = part if missing is None else missing.unionByName(part)
    rel_refs = missing.select(F.lit("relation").alias("element_type"), "element_id", "ref_type", "ref", "occurrences")
    return way_refs.unionByName(rel_refs)


def highway_counts(ways: DataFrame, classes: DataFrame) -> DataFrame:
    configured = (classes.filter(F.col("tag_key") == "highway").select(F.col("tag_value").alias("highway"))
                  .distinct().withColumn("configured", F.lit(True)))
    counts = (ways.select(F.col("tags")["highway"].alias("highway"), F.size("refs").alias("n"))
              .filter(F.col("highway").isNotNull())
              .groupBy("highway").agg(F.count("*").alias("ways"), F.sum("n").cast("long").alias("node_refs")))
    return (counts.join(configured, "highway", "left")
            .select("highway", "ways", "node_refs", F.coalesce("configured", F.lit(False)).alias("configured")))


def _positioned_refs(ways: DataFrame) -> DataFrame:
    return ways.select(F.col("id").alias("way_id"), F.posexplode("refs").alias("pos", "node"))


def way_lines(nodes: DataFrame, ways: DataFrame) -> DataFrame:
    """Each current way as the ordered positions of its refs (refs without a node are skipped)."""
    pts = nodes.select(F.col("id").alias("node"), F.struct(F.col("lon").alias("x"), F.col("lat").alias("y")).alias("p"))
    refs = _positioned_refs(ways).join(pts, "node", "left")
    grouped = refs.groupBy("way_id").agg(
        F.sort_array(F.collect_list(F.when(F.col("p").isNotNull(), F.struct("pos", "p")))).alias("ps"),
        F.count(F.when(F.col("p").isNull(), 1)).cast("int").alias("missing"))
    line = F.transform("ps", lambda e: e["p"])
    out = ways.select(F.col("id").alias("way_id")).join(grouped, "way_id", "left").select(
        "way_id", F.coalesce(line, F.array().cast(T.ArrayType(geo_point_type()))).alias("line"),
        F.coalesce("missing", F.lit(0)).alias("missing"))
    closed = (F.size("line") >= 4) & (F.element_at("line", 1) == F.element_at("line", -1))
    return out.withColumn("closed", F.coalesce(closed, F.lit(False)))


def geo_point_type() -> T.StructType:
    return T.StructType([T.StructField("x", T.DoubleType()), T.StructField("y", T.DoubleType())])


def road_ways(ways: DataFrame, classes: DataFrame) -> DataFrame:
    """Current ways carrying a configured road tag, with the smallest matching class id."""
    tags = ways.select("id", F.explode("tags").alias("tag_key", "tag_value"))
    matched = tags.join(classes.select("tag_key", "tag_value", "tag_id"), ["tag_key", "tag_value"])
    return matched.groupBy("id").agg(F.min("tag_id").alias("tag_id")).join(ways.select("id", "refs"), "id")


def road_pieces(nodes: DataFrame, ways: DataFrame, classes: DataFrame) -> DataFrame:
    """Roads cut into pieces at junctions: (way_id, piece, tag_id, ps), ``ps`` being the piece's nodes in order.

    A junction is a road's first or last present ref, or a node used more than
    once over all roads' refs. Refs without a node are dropped first, then roads of fewer than two refs.
    """
    roads = road_ways(ways, classes)
    pts = nodes.select(F.col("id").alias("node"), "lon", "lat")
    refs = (_positioned_refs(roads.withColumnRenamed("refs", "refs")).join(pts, "node")
            .join(roads.select(F.col("id").alias("way_id"), "tag_id"), "way_id"))
    w = Window.partitionBy("way_id").orderBy("pos")
    refs = (refs.withColumn("k", F.row_number().over(w)).withColumn("n", F.count("*").over(Window.partitionBy("way_id")))
            .filter(F.col("n") >= 2))
    uses = refs.groupBy("node").agg(F.count("*").alias("uses"))
    flagged = refs.join(uses, "node")
    junction = (F.col("k") == 1) | (F.col("k") == F.col("n")) | (F.col("uses") > 1)
    cum = F.sum(junction.cast("int")).over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    tagged = flagged.withColumn("j", junction).withColumn("cum", cum)
    pieces = F.when(~F.col("j"), F.array(F.col("cum"))).otherwise(F.filter(
        F.array(F.when(F.col("k") > 1, F.col("cum") - 1), F.when(F.col("k") < F.col("n"), F.col("cum"))),
        lambda p: p.isNotNull()))
    members = tagged.select("way_id", "tag_id", "pos", "node", "lon", "lat", F.explode(pieces).alias("piece"))
    return members.groupBy("way_id", F.col("piece").cast("int").alias("piece"), "tag_id").agg(
        F.sort_array(F.collect_list(F.struct("pos", "node", F.col("lon").alias("x"), F.col("lat").alias("y"))))
        .alias("ps"))


def _piece_ends() -> list[Column]:
    return [F.element_at("ps", 1)["node"].alias("source_osm"), F.element_at("ps", -1)["node"].alias("target_osm")]


def road_topology(nodes: DataFrame, ways: DataFrame, classes: DataFrame) -> DataFrame:
    """The pieces of :func:`road_pieces` as (way_id, piece, tag_id, source_osm, target_osm, points, length_m)."""
    return road_pieces(nodes, ways, classes).select(
        "way_id", "piece", "tag_id", *_piece_ends(), F.size("ps").cast("int").alias("points"),
        geo.line_length_haversine(F.col("ps")).alias("length_m"))


def routable_ways(nodes: DataFrame, ways: DataFrame, classes: DataFrame) -> DataFrame:
    """Road pieces with name, direction, driving time and geometry, as the network preparation reads them.

    Map node ids serve as vertex keys. A ``maxspeed`` tag that is no positive number of km/h or mph
    gives way to the class's speed. The cost of a closed direction is negative.
    """
    tag = lambda key: F.col("tags")[key]
    one_way = (F.when((tag("oneway") == "yes") | (tag("oneway").isNull() & (tag("junction") == "roundabout")), 1)
               .when(tag("oneway") == "-1", -1).when(tag("oneway") == "no", 2).otherwise(0))
    number = r"\A([0-9]+(?:\.[0-9]+)?)( mph)?\z"
    stated = F.regexp_extract(tag("maxspeed"), number, 1).try_cast("double")
    stated = stated * F.when(F.regexp_extract(tag("maxspeed"), number, 2) == " mph", 1.609344).otherwise(1.0)
    described = ways.select(F.col("id").alias("way_id"), tag("name").alias("name"), one_way.alias("one_way"),
                            F.when(stated > 0, stated).alias("stated"))
    pieces = (road_pieces(nodes, ways, classes).join(described, "way_id")
              .join(classes.select("tag_id", "priority", "maxspeed"), "tag_id")
              .withColumn("length_m", geo.line_length_haversine(F.col("ps")))
              .withColumn("speed", F.coalesce("stated", "maxspeed")))
    seconds = F.col("length_m") / (F.col("speed") / 3.6)
    source, target = _piece_ends()
    return row_number_within(pieces, [], ["way_id", "piece"], out="gid").select(
        "gid", "name", F.col("way_id").alias("osm_id"), "piece", "tag_id", "length_m",
        source.alias("source"), target.alias("target"), source.alias("source_osm"), target.alias("target_osm"),
        F.when(F.col("one_way") == -1, -seconds).otherwise(seconds).alias("cost_s"),
        F.when(F.col("one_way") == 1, -seconds).otherwise(seconds).alias("reverse_cost_s"),
        "one_way", F.col("speed").alias("maxspeed_forward"), F.col("speed").alias("maxspeed_backward"), "priority",
        F.transform("ps", lambda p: F.struct(p["x"].alias("x"), p["y"].alias("y"))).alias("the_geom"))


def topology_vertices(topology: DataFrame, nodes: DataFrame) -> DataFrame:
    ends = topology.select(F.explode(F.array("source_osm", "target_osm")).alias("osm_id"))
    counts = ends.groupBy("osm_id").agg(F.count("*").alias("pieces"))
    return counts.join(nodes.select(F.col("id").alias("osm_id"), "lon", "lat"), "osm_id", "left") \
        .select("osm_id", "lon", "lat", "pieces")
