"""Map import jobs over a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mobiflow.operators import boundaries, osm
from mobiflow.plans.common import load, work_dir
from mobiflow.sources.files import join_path
from mobiflow.sources.stores import TableSet


def upsert_latest(store: TableSet, name: str, extract: DataFrame, value_cols: list[str]) -> DataFrame:
    """Merge an extract into the store keyed by id, the higher version winning, and publish it.

    The merge is an aggregation over the stored rows and the new rows, so the
    result does not depend on the order in which extracts arrive, and
    re-applying the same extract leaves the content unchanged.
    """
    merged = extract.select("id", "version", *value_cols)
    if store.current() is not None:
        merged = store.read(name).select("id", "version", *value_cols).unionByName(merged)
    store.publish({name: osm.latest(merged, value_cols)})
    return store.read(name)


def _store(spark: SparkSession, root: str | None, label: str) -> TableSet:
    return TableSet(spark, root or join_path(work_dir(spark, label), "store"))


def osm_latest_nodes(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    return upsert_latest(_store(spark, store, "osm-nodes"), "nodes", load(spark, data_dir, "osm_nodes"),
                         ["lon", "lat", "tags"])


def osm_latest_ways(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    return upsert_latest(_store(spark, store, "osm-ways"), "ways", load(spark, data_dir, "osm_ways"),
                         ["refs", "tags"])


def osm_latest_relations(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    return upsert_latest(_store(spark, store, "osm-relations"), "relations", load(spark, data_dir, "osm_relations"),
                         ["members", "tags"])


def _current(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    return (osm.latest_nodes(load(spark, data_dir, "osm_nodes")), osm.latest_ways(load(spark, data_dir, "osm_ways")),
            osm.latest_relations(load(spark, data_dir, "osm_relations")))


def osm_missing_refs(spark: SparkSession, data_dir: str) -> DataFrame:
    return osm.missing_refs(*_current(spark, data_dir))


def osm_highway_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return osm.highway_counts(osm.latest_ways(load(spark, data_dir, "osm_ways")), load(spark, data_dir, "road_classes"))


def osm_way_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    nodes, ways, _ = _current(spark, data_dir)
    return osm.way_lines(nodes, ways)


def road_topology(spark: SparkSession, data_dir: str) -> DataFrame:
    nodes, ways, _ = _current(spark, data_dir)
    return osm.road_topology(nodes, ways, load(spark, data_dir, "road_classes"))


def road_topology_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    nodes, ways, _ = _current(spark, data_dir)
    return osm.topology_vertices(osm.road_topology(nodes, ways, load(spark, data_dir, "road_classes")), nodes)


def map_road_ways(spark: SparkSession, data_dir: str) -> DataFrame:
    """Road segments from the raw map, in the form in which the network preparation reads ``road_ways``."""
    nodes, ways, _ = _current(spark, data_dir)
    return osm.routable_ways(nodes, ways, load(spark, data_dir, "road_classes"))


def boundary_polygons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Named administrative areas from the raw map, also those made of smaller ones."""
    nodes, ways, relations = _current(spark, data_dir)
    return boundaries.boundary_polygons(relations, boundaries.relation_areas(nodes, ways, relations))


def composed_boundaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Areas of the relations that list smaller areas as their parts, such as a city made of its districts."""
    nodes, ways, relations = _current(spark, data_dir)
    return boundaries.composed_boundaries(relations, boundaries.relation_areas(nodes, ways, relations))


# ---------------------------------------------------------------- reference SQL (DuckDB)

OSM_LATEST_NODES_SQL = """SELECT id, max(version) AS version, arg_max(lon, version) AS lon, arg_max(lat, version) AS lat,
  arg_max(tags, version) AS tags FROM osm_nodes GROUP BY id"""
OSM_LATEST_WAYS_SQL = """SELECT id, max(version) AS version, arg_max(refs, version) AS refs, arg_max(tags, version) AS tags
  FROM osm_ways GROUP BY id"""
OSM_LATEST_RELATIONS_SQL = """SELECT id, max(version) AS version, arg_max(members, version) AS members,
  arg_max(tags, version) AS tags FROM osm_relations GROUP BY id"""
OSM_HIGHWAY_COUNTS_SQL = f"""WITH w AS ({OSM_LATEST_WAYS_SQL}),
h AS (SELECT map_extract_value(tags, 'highway') AS highway, len(refs) AS n FROM w)
SELECT highway, count(*) AS ways, CAST(sum(n) AS BIGINT) AS node_refs,
  highway IN (SELECT tag_value FROM road_classes WHERE tag_key = 'highway') AS configured
FROM h WHERE highway IS NOT NULL GROUP BY highway"""
OSM_MISSING_REFS_SQL = f"""WITH n AS ({OSM_LATEST_NODES_SQL}), w AS ({OSM_LATEST_WAYS_SQL}), r AS ({OSM_LATEST_RELATIONS_SQL}),
wr AS (SELECT id AS element_id, unnest(refs) AS ref FROM w),
rm AS (SELECT id AS element_id, unnest(members) AS m FROM r)
SELECT 'way' AS element_type, element_id, 'node' AS ref_type, ref, count(*) AS occurrences FROM wr
  WHERE ref NOT IN (SELECT id FROM n) GROUP BY element_id, ref
UNION ALL
SELECT 'relation', element_id, m.type, m.ref, count(*) FROM rm
  WHERE (m.type = 'node' AND m.ref NOT IN (SELECT id FROM n)) OR (m.type = 'way' AND m.ref NOT IN (SELECT id FROM w))
     OR (m.type = 'relation' AND m.ref NOT IN (SELECT id FROM r))
  GROUP BY element_id, m.type, m.ref"""
