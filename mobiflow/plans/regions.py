"""District jobs over a data directory: boundaries, distributions, assignments and exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mobiflow.operators import regions as reg
from mobiflow.operators import trips as trip_ops
from mobiflow.plans import network as network_jobs
from mobiflow.plans.common import load, work_dir
from mobiflow.sources.geojson import read_feature_lines, write_feature_collection


def _stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "district_stats")


def _munis(spark: SparkSession, data_dir: str) -> DataFrame:
    return reg.municipalities(_stats(spark, data_dir), load(spark, data_dir, "map_polygons"))


def load_district_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return reg.load_district_stats(_stats(spark, data_dir))


def municipalities(spark: SparkSession, data_dir: str) -> DataFrame:
    return _munis(spark, data_dir)


def district_polygon_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    return reg.district_polygon_matches(_stats(spark, data_dir), load(spark, data_dir, "map_polygons"))


def home_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    return reg.home_regions(_munis(spark, data_dir))


def work_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    return reg.work_regions(_munis(spark, data_dir))


def region_draw_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    munis = _munis(spark, data_dir)
    return reg.region_draw_intervals(reg.home_regions(munis), reg.work_regions(munis))


def district_share_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return reg.district_share_totals(_stats(spark, data_dir))


def district_boundaries_lonlat(spark: SparkSession, data_dir: str) -> DataFrame:
    return reg.district_boundaries_lonlat(_munis(spark, data_dir))


def municipality_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return reg.municipality_features(_munis(spark, data_dir))


def home_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    regions = home_regions(spark, data_dir)
    return reg.with_cumulated_share(reg.region_nodes(network_jobs.network_nodes(spark, data_dir), regions), regions)


def work_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    return reg.region_nodes(network_jobs.network_nodes(spark, data_dir), work_regions(spark, data_dir))


def home_work_node_draws(spark: SparkSession, data_dir: str) -> DataFrame:
    """The home and work junction of each simulated person, from their uniform draws."""
    draws, intervals = load(spark, data_dir, "uniform_draws"), region_draw_intervals(spark, data_dir)
    pick = lambda kind: draws.select("draw_id", F.col(f"u_{kind}_region").alias("u_region"), F.col(f"u_{kind}_node").alias("u_node"))
    # Homes and workplaces lie in the same districts, so junctions are matched with areas once.
    nodes = home_nodes(spark, data_dir).select("region_id", "node_id").checkpoint()
    home, work = (reg.chosen_nodes(pick(kind), intervals, nodes, kind).withColumnsRenamed(
        {"region": f"{kind}_region", "node": f"{kind}_node"}) for kind in ("home", "work"))
    return home.join(work, "draw_id")


def nodes_per_district(spark: SparkSession, data_dir: str) -> DataFrame:
    return reg.nodes_per_district(_munis(spark, data_dir), home_nodes(spark, data_dir))


def unassigned_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    nodes = network_jobs.network_nodes(spark, data_dir)
    return reg.unassigned_nodes(nodes, reg.region_nodes(nodes, home_regions(spark, data_dir)))


def district_node_density(spark: SparkSession, data_dir: str) -> DataFrame:
    return reg.district_node_density(_munis(spark, data_dir), nodes_per_district(spark, data_dir))


def _deduped(spark: SparkSession, data_dir: str) -> DataFrame:
    return trip_ops.dedupe_trips(load(spark, data_dir, "trips"))


def trip_origin_districts(spark: SparkSession, data_dir: str) -> DataFrame:
    return reg.trip_origin_districts(_deduped(spark, data_dir), home_regions(spark, data_dir))


def district_od_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return reg.district_od_matrix(trip_origin_districts(spark, data_dir))


def district_hourly_presence(spark: SparkSession, data_dir: str, zone: str = "UTC") -> DataFrame:
    return reg.district_hourly_presence(_deduped(spark, data_dir), home_regions(spark, data_dir), zone)


MUNICIPALITY_PROPERTIES = T.StructType([T.StructField("MunicipalityName", T.StringType()),
                                        T.StructField("Population", T.IntegerType()),
                                        T.StructField("PopDensityKm2", T.IntegerType())])
MUNICIPALITY_FILE = "municipalities.geojson"


def write_municipalities(munis: DataFrame, directory: str) -> tuple[str, str]:
    """Write all districts as one FeatureCollection ordered by id; returns (path, status text)."""
    feats = munis.select("municipality_id", reg.municipality_feature(munis).alias("feature"))
    path, _ = write_feature_collection(feats, "feature", ["municipality_id"], directory, MUNICIPALITY_FILE)
    return path, f"Exported Municipalities to {path}"


def read_municipality_file(spark: SparkSession, path: str) -> DataFrame:
    f = read_feature_lines(spark, path, MUNICIPALITY_PROPERTIES)
    g = F.from_json(F.col("geometry"), "type string, coordinates string")
    poly = F.from_json(g["coordinates"], "array<array<array<double>>>")
    multi = F.from_json(g["coordinates"], "array<array<array<array<double>>>>")
    rings = (F.when(g["type"] == "Polygon", F.size(poly))
             .when(g["type"] == "MultiPolygon", F.aggregate(multi, F.lit(0), lambda acc, p: acc + F.size(p)))
             .otherwise(F.lit(0)))
    return f.select("position", F.col("properties.MunicipalityName").alias("municipality_name"),
                    F.col("properties.Population").alias("population"),
                    F.col("properties.PopDensityKm2").alias("pop_density_km2"),
                    g["type"].alias("geometry_type"), F.coalesce(rings, F.lit(0)).cast("int").alias("rings"))


def export_municipalities(spark: SparkSession, data_dir: str, directory: str | None = None) -> DataFrame:
    directory = directory or work_dir(spark, "municipality-export")
    path, _ = write_municipalities(_munis(spark, data_dir), directory)
    return read_municipality_file(spark, path)


def polygon_validity(spark: SparkSession, data_dir: str) -> DataFrame:
    return reg.polygon_validity(load(spark, data_dir, "map_polygons"))


# ---------------------------------------------------------------- reference SQL (DuckDB)

_RING_AREA = ("abs(list_sum([(r[k].x - r[1].x) * (r[k + 1].y - r[1].y) - (r[k + 1].x - r[1].x) * (r[k].y - r[1].y)"
              " FOR k IN range(1, len(r))])) / 2")
_AREA = (f"list_sum([list_reduce([{_RING_AREA} FOR r IN part[1:1]], lambda a, b: a + b)"
         f" - coalesce(list_sum([{_RING_AREA} FOR r IN part[2:]]), 0) FOR part IN way])")
DISTRICT_POLYGON_MATCHES_SQL = f"""WITH p AS (SELECT name, {_AREA} AS area FROM map_polygons
  WHERE name IN (SELECT municipality_name FROM district_stats))
SELECT s.municipality_id, s.municipality_name, count(p.name) AS matches, max(p.area) AS chosen_area
FROM district_stats s LEFT JOIN p ON p.name = s.municipality_name GROUP BY s.municipality_id, s.municipality_name"""
LOAD_DISTRICT_STATS_SQL = """SELECT s.*, coalesce(municipality_id IS NOT NULL AND municipality_name IS NOT NULL
  AND count(*) OVER (PARTITION BY municipality_id) = 1 AND count(*) OVER (PARTITION BY municipality_name) = 1
  AND population >= 0 AND pop_density_km2 >= 0 AND no_enterp >= 0
  AND perc_pop BETWEEN 0 AND 1 AND perc_enterp BETWEEN 0 AND 1, false) AS valid FROM district_stats s"""
DISTRICT_SHARE_TOTALS_SQL = """SELECT 'home' AS kind, count(*) AS districts, CAST(sum(population) AS BIGINT) AS total_weight,
  sum(perc_pop) AS total_prob, max(abs(perc_pop - population / (SELECT sum(population) FROM district_stats)))
  AS max_share_gap FROM district_stats
UNION ALL SELECT 'work', count(*), CAST(sum(no_enterp) AS BIGINT), sum(perc_enterp),
  max(abs(perc_enterp - no_enterp / (SELECT sum(no_enterp) FROM district_stats))) FROM district_stats"""
REGION_DRAW_INTERVALS_SQL = """WITH m AS (SELECT s.*, EXISTS (SELECT 1 FROM map_polygons p WHERE p.name = s.municipality_name)
  AS has_geo FROM district_stats s),
r AS (SELECT 'home' AS kind, municipality_id AS region_id, has_geo, sum(coalesce(perc_pop, 0)) OVER
        (ORDER BY municipality_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS upper FROM m
      UNION ALL SELECT 'work', municipality_id, has_geo, sum(coalesce(perc_enterp, 0)) OVER
        (ORDER BY municipality_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) FROM m),
l AS (SELECT *, coalesce(lag(upper) OVER (PARTITION BY kind ORDER BY region_id), 0.0) AS lower FROM r)
SELECT kind, region_id, lower, upper, coalesce(upper > lower AND has_geo, false) AS drawable FROM l"""
POLYGON_VALIDITY_SQL = """WITH c AS (SELECT osm_id, name, way,
  CAST(coalesce(len(way), 0) AS INTEGER) AS parts, CAST(coalesce(len(flatten(way)), 0) AS INTEGER) AS rings,
  CAST(coalesce(len(list_filter(flatten(way), lambda r: len(r) < 4 OR list_bool_or([p IS NULL FOR p IN r])
    OR coalesce(r[1] <> r[-1], true))), 0) AS INTEGER) AS bad_rings,
  coalesce(list_bool_or([len(part) = 0 FOR part IN way]), false) AS empty_part FROM map_polygons)
SELECT osm_id, name, parts, rings, bad_rings FROM c WHERE way IS NULL OR parts = 0 OR empty_part OR bad_rings > 0"""
