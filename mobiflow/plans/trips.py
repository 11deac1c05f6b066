"""Trip jobs over a data directory: selection, summaries, quality checks and exports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mobiflow.functions import geo, timefn
from mobiflow.operators import trips as ops
from mobiflow.operators.ranking import row_number_within
from mobiflow.plans.common import load, work_dir
from mobiflow.sources.files import join_path, require_dir
from mobiflow.sources.geojson import read_feature_lines, read_features, write_collections, write_feature_collection
from mobiflow.sources.stores import TableSet
from mobiflow.sources.tables import replace_table

DEFAULT_DAY = "2025-09-03"


def _trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "trips")


def _deduped(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.dedupe_trips(_trips(spark, data_dir))


def trip_instants(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.trip_instants(_trips(spark, data_dir))


def trip_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.trip_bounds(_trips(spark, data_dir))


def trips_within_day(spark: SparkSession, data_dir: str, day: str = DEFAULT_DAY, zone: str = "UTC") -> DataFrame:
    return ops.trips_within_day(_trips(spark, data_dir), day, zone)


def trip_points(spark: SparkSession, data_dir: str, day: str = DEFAULT_DAY, zone: str = "UTC") -> DataFrame:
    return ops.trip_points(_trips(spark, data_dir), day, zone)


def trip_summary(spark: SparkSession, data_dir: str, day: str = DEFAULT_DAY, zone: str = "UTC") -> DataFrame:
    return ops.trip_summary(_trips(spark, data_dir), day, zone)


def trip_paths(spark: SparkSession, data_dir: str, day: str = DEFAULT_DAY, zone: str = "UTC") -> DataFrame:
    return ops.trip_paths(_trips(spark, data_dir), day, zone)


def trip_features(spark: SparkSession, data_dir: str, day: str = DEFAULT_DAY, zone: str = "UTC") -> DataFrame:
    return ops.trip_features(_trips(spark, data_dir), day, zone)


def daily_trip_counts(spark: SparkSession, data_dir: str, zone: str = "UTC") -> DataFrame:
    return ops.daily_trip_counts(_trips(spark, data_dir), zone)


def trips_crossing_midnight(spark: SparkSession, data_dir: str, zone: str = "UTC") -> DataFrame:
    return ops.trips_crossing_midnight(_trips(spark, data_dir), zone)


def dedupe_trips(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Write the deduplicated trip store partitioned by day and return it read back.

    Rerunning over the same input replaces the store with identical content.
    """
    store = store or join_path(work_dir(spark, "trip-store"), "trips")
    out = replace_table(_deduped(spark, data_dir), store, partition_by=["day"])
    return out.select(*ops.TRIP_COLUMNS)


def trip_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.trip_lengths(_deduped(spark, data_dir))


def trip_gaps(spark: SparkSession, data_dir: str, gap_s: float = 60.0) -> DataFrame:
    return ops.trip_gaps(_deduped(spark, data_dir), gap_s)


def trip_speed_outliers(spark: SparkSession, data_dir: str, max_speed_ms: float = 50.0) -> DataFrame:
    return ops.trip_speed_outliers(_deduped(spark, data_dir), max_speed_ms)


def trip_heatmap(spark: SparkSession, data_dir: str, cell_m: float = 500.0) -> DataFrame:
    return ops.trip_heatmap(_deduped(spark, data_dir), cell_m)


def busiest_cells(spark: SparkSession, data_dir: str, cell_m: float = 500.0) -> DataFrame:
    return ops.busiest_cells(_deduped(spark, data_dir), cell_m)


def vehicle_trip_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.vehicle_trip_chains(_deduped(spark, data_dir))


def vehicle_day_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.vehicle_day_summary(_deduped(spark, data_dir))


def top_vehicles_by_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.top_vehicles_by_distance(_deduped(spark, data_dir))


def approx_distinct_vehicles_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.approx_distinct_vehicles_per_day(_trips(spark, data_dir))


def approx_trip_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.approx_trip_duration_quantiles(_deduped(spark, data_dir))


def validate_trips(spark: SparkSession, data_dir: str, side_table: str | None = None) -> DataFrame:
    """Quarantine broken trip rows into a side table (returned) and pass clean rows on.

    The clean rows are written next to the side table as ``clean``.
    """
    quarantined, clean = ops.validate_trips(_trips(spark, data_dir))
    base = side_table or work_dir(spark, "trip-validation")
    replace_table(clean, join_path(base, "clean"))
    return replace_table(quarantined, join_path(base, "quarantine"))


def validate_trip_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.validate_trip_days(_deduped(spark, data_dir))


# ---------------------------------------------------------------- exports

TRIP_PROPERTIES = T.StructType([T.StructField(n, T.LongType()) for n in ("tripId", "vehicleId", "t0", "t1", "points")])
LINESTRING = T.StructType([T.StructField("type", T.StringType()),
                           T.StructField("coordinates", T.ArrayType(T.ArrayType(T.DoubleType())))])
TRIP_ORDER = ["t0", "trip_id", "vehicle_id"]


def trip_file_name(day: dt.date | str) -> str:
    d = dt.date.fromisoformat(day) if isinstance(day, str) else day
    return f"trips_{d.isoformat()}.geojson"


def export_day(trips: DataFrame, directory: str, day: dt.date | str, zone: str = "UTC") -> tuple[str, int, str]:
    """Write ``trips_<day>.geojson``; returns (path, trip count, status text)."""
    spark = trips.sparkSession
    directory = require_dir(spark, directory)
    day = dt.date.fromisoformat(day) if isinstance(day, str) else day
    selected = ops.trips_within_day(trips, day, zone).select("trip_id")
    trip_count = selected.count()
    rows = trips.join(selected, "trip_id", "left_semi")
    groups = ops.export_groups(rows)
    feats = groups.select(*TRIP_ORDER, ops.feature_json(groups).alias("feature"))
    path, _ = write_feature_collection(feats, "feature", TRIP_ORDER, directory, trip_file_name(day))
    lo = dt.datetime(day.year, day.month, day.day)
    hi = lo + dt.timedelta(hours=23, minutes=59, seconds=59)
    status = f"Exported {trip_count} trips for date {day.isoformat()} (from {lo} to {hi}) to {path}"
    return path, trip_count, status


def read_trip_file(spark: SparkSession, path: str) -> DataFrame:
    """Features of a trip file as rows: position, ids, seconds, points, first and last lon/lat."""
    f = read_feature_lines(spark, path, TRIP_PROPERTIES, LINESTRING)
    c = F.col("geometry.coordinates")
    return f.select("position", F.col("properties.tripId").alias("trip_id"),
                    F.col("properties.vehicleId").alias("vehicle_id"), F.col("properties.t0").alias("t0"),
                    F.col("properties.t1").alias("t1"), F.col("properties.points").alias("points"),
                    F.element_at(c, 1)[0].alias("first_lon"), F.element_at(c, 1)[1].alias("first_lat"),
                    F.element_at(c, -1)[0].alias("last_lon"), F.element_at(c, -1)[1].alias("last_lat"))


def load_trip_files(spark: SparkSession, directory: str, out_dir: str | None = None) -> DataFrame:
    """Load the day files of trips in ``directory`` as a trip table, publish it under ``out_dir`` and return it.

    Files not named ``trips_<yyyy-MM-dd>.geojson`` are left alone. Each Feature becomes a row of the day in its
    file's name, with all positions in their order, in EPSG:3857. ``seq_no`` counts a vehicle's trips of a day by their
    start. No single task gets all trips of a busy vehicle.
    """
    found = read_features(spark, directory, TRIP_PROPERTIES, LINESTRING, "trips_????-??-??.geojson")
    day = F.expr("try_cast(substring(file_name, 7, 10) as date)")
    trip = F.transform("geometry.coordinates", lambda c: F.struct(
        F.timestamp_seconds(c[3].cast("long")).alias("t"), geo.mercator_x(c[0]).alias("x"), geo.mercator_y(c[1]).alias("y")))
    rows = found.select(F.col("properties.tripId").alias("trip_id"), F.col("properties.vehicleId").alias("vehicle_id"), day.alias("day"),
                        trip.alias("trip")).where("day is not null").withColumn("start", F.array_min("trip.t"))
    numbered = row_number_within(rows, ["vehicle_id", "day"], ["start", "trip_id"], "seq_no")
    store = TableSet(spark, out_dir or work_dir(spark, "trip-import"))
    store.publish({"trips": numbered.select("trip_id", "vehicle_id", "day", F.col("seq_no").cast("int").alias("seq_no"), "trip")})
    return store.read("trips")


def export_trips(spark: SparkSession, data_dir: str, directory: str | None = None, day: str = DEFAULT_DAY,
                 zone: str = "UTC") -> DataFrame:
    """Write one day's trip file and return its Features read back."""
    directory = directory or work_dir(spark, "trip-export")
    path, _, _ = export_day(_trips(spark, data_dir), directory, day, zone)
    return read_trip_file(spark, path)


def export_all_days(trips: DataFrame, directory: str, zone: str = "UTC", days: list[dt.date] | None = None,
                    only_days: list[dt.date] | None = None) -> dict[dt.date, tuple[str, int]]:
    """Write the file of every day with whole trips in one pass.

    With ``only_days`` only those days are considered. Days listed in
    ``days`` get a file even without whole trips (an empty collection).
    Returns {day: (path, features)}.
    """
    spark = trips.sparkSession
    wanted = sorted(set(days or []) | set(only_days or [])) if (days or only_days) else None
    day_frame = spark.createDataFrame([(d,) for d in wanted], "day date") if wanted is not None else None
    groups = ops.day_export_groups(trips, zone, day_frame)
    feats = groups.select("day", *TRIP_ORDER, ops.feature_json(groups).alias("feature"))
    return write_collections(feats, "feature", TRIP_ORDER, directory, trip_file_name, by="day", also=days)


def export_trips_all_days(spark: SparkSession, data_dir: str, directory: str | None = None,
                          zone: str = "UTC") -> DataFrame:
    """Write every day's trip file and return one summary row per file read back."""
    directory = directory or work_dir(spark, "trip-export-all")
    written = export_all_days(_trips(spark, data_dir), directory, zone)
    return summarise_files(spark, [(d, p) for d, (p, _) in written.items()])


def summarise_files(spark: SparkSession, written: list[tuple[dt.date, str]]) -> DataFrame:
    """One row per day file: day, file_name, and the Features and distinct trip ids read back."""
    schema = "day date, file_name string, features bigint, trips bigint"
    if not written:
        return spark.createDataFrame([], schema)
    names = spark.createDataFrame([(d, p.rsplit("/", 1)[-1]) for d, p in written], "day date, file_name string")
    found = read_features(spark, [p for _, p in written], T.StructType([T.StructField("tripId", T.LongType())]))
    counts = found.groupBy("file_name").agg(F.count("*").alias("features"), F.countDistinct("properties.tripId").alias("trips"))
    return (names.join(counts, "file_name", "left")
            .select("day", "file_name", F.coalesce("features", F.lit(0)).cast("long").alias("features"),
                    F.coalesce("trips", F.lit(0)).cast("long").alias("trips")))


# ---------------------------------------------------------------- reference SQL (DuckDB, session zone UTC)
# Each statement restates one job over the raw tables, registered as views under their names, with
# the default parameters (day 2025-09-03, zone UTC, gap 60 s, cell 500 m). Tests compare the jobs with them.

_BOUNDS = """SELECT trip_id, min(i.t) AS trip_start, max(i.t) AS trip_end
  FROM (SELECT trip_id, unnest(trip) AS i FROM trips) GROUP BY trip_id HAVING min(i.t) IS NOT NULL"""
_WITHIN = f"""SELECT trip_id, trip_start, trip_end FROM ({_BOUNDS})
  WHERE trip_start >= TIMESTAMPTZ '2025-09-03 00:00:00+00' AND trip_end <= TIMESTAMPTZ '2025-09-03 23:59:59+00'"""
_DEDUPED = "SELECT DISTINCT trip_id, vehicle_id, day, seq_no, trip FROM trips"
_ROUNDED_TS = """CAST(CASE WHEN epoch_us(i.t) >= 0 THEN (epoch_us(i.t) + 500000) // 1000000
  ELSE -((-epoch_us(i.t) + 500000) // 1000000) END AS BIGINT)"""
_POINTS = f"""SELECT trip_id, vehicle_id, i.t AS t, degrees(i.x / 6378137.0) AS lon,
  degrees(atan((exp(i.y / 6378137.0) - exp(-i.y / 6378137.0)) / 2)) AS lat, {_ROUNDED_TS} AS ts
  FROM (SELECT trip_id, vehicle_id, unnest(trip) AS i FROM trips WHERE trip_id IN (SELECT trip_id FROM ({_WITHIN})))"""
_METRICS = f"""SELECT trip_id, vehicle_id, day, CAST(len(trip) AS INTEGER) AS instants,
  coalesce(list_sum([sqrt((trip[k + 1].x - trip[k].x) * (trip[k + 1].x - trip[k].x)
                          + (trip[k + 1].y - trip[k].y) * (trip[k + 1].y - trip[k].y)) FOR k IN range(1, len(trip))]), 0.0)
    AS length_m,
  (epoch_us(trip[-1].t) - epoch_us(trip[1].t)) / 1e6 AS duration_s,
  list_min([i.t FOR i IN trip]) AS first_t, list_max([i.t FOR i IN trip]) AS last_t
  FROM ({_DEDUPED}) WHERE trip IS NOT NULL AND len(trip) > 0"""
_DAY_STATUS = f"""SELECT trip_id, CAST(trip_start AS DATE) AS start_day, trip_start, trip_end,
  trip_end <= CAST(CAST(trip_start AS DATE) AS TIMESTAMPTZ) + INTERVAL '23 hours 59 minutes 59 seconds' AS within
  FROM ({_BOUNDS})"""
_VEHICLE_DAYS = f"""SELECT vehicle_id, day, count(*) AS trips, CAST(sum(instants) AS BIGINT) AS instants,
  sum(length_m) AS distance_m, min(first_t) AS first_t, max(last_t) AS last_t FROM ({_METRICS}) GROUP BY vehicle_id, day"""
_CELLS = f"""SELECT trip_id, vehicle_id, i.t AS t, CAST(floor(i.x / 500.0) AS BIGINT) AS cell_x,
  CAST(floor(i.y / 500.0) AS BIGINT) AS cell_y FROM (SELECT trip_id, vehicle_id, unnest(trip) AS i FROM ({_DEDUPED}))"""

TRIP_BOUNDS_SQL = _BOUNDS
TRIPS_WITHIN_DAY_SQL = _WITHIN
TRIP_INSTANTS_SQL = """SELECT trip_id, vehicle_id, CAST(k AS INTEGER) AS idx, trip[k + 1].t AS t, trip[k + 1].x AS x,
  trip[k + 1].y AS y FROM (SELECT trip_id, vehicle_id, trip, unnest(range(len(trip))) AS k FROM trips
  WHERE trip IS NOT NULL)"""
TRIP_POINTS_SQL = _POINTS
TRIP_SUMMARY_SQL = f"""SELECT trip_id, vehicle_id, min(ts) AS t0, max(ts) AS t1, count(*) AS points
  FROM ({_POINTS}) GROUP BY trip_id, vehicle_id"""
DAILY_TRIP_COUNTS_SQL = f"""SELECT start_day AS day, count(*) AS trips_started,
  count(*) FILTER (WHERE within) AS trips_within, count(*) FILTER (WHERE NOT within) AS trips_spanning
  FROM ({_DAY_STATUS}) GROUP BY start_day"""
TRIPS_CROSSING_MIDNIGHT_SQL = f"""SELECT trip_id, start_day, trip_start, trip_end FROM ({_DAY_STATUS}) WHERE NOT within"""
DEDUPE_TRIPS_SQL = _DEDUPED
TRIP_LENGTHS_SQL = f"""SELECT trip_id, vehicle_id, instants, length_m, duration_s,
  CASE WHEN duration_s <> 0 THEN length_m / duration_s END AS mean_speed_ms FROM ({_METRICS})"""
TRIP_GAPS_SQL = f"""SELECT trip_id, vehicle_id, list_max(g) AS max_gap_s,
  CAST(len(list_filter(g, lambda d: d > 60)) AS INTEGER) AS gaps
  FROM (SELECT trip_id, vehicle_id,
          [(epoch_us(trip[k + 1].t) - epoch_us(trip[k].t)) / 1e6 FOR k IN range(1, len(trip))] AS g
        FROM ({_DEDUPED}) WHERE len(trip) >= 2) WHERE list_max(g) > 60"""
VEHICLE_DAY_SUMMARY_SQL = _VEHICLE_DAYS
TOP_VEHICLES_BY_DISTANCE_SQL = f"""SELECT CAST(row_number() OVER (ORDER BY distance_m DESC, vehicle_id) AS INTEGER) AS rank,
  vehicle_id, distance_m, trips FROM (SELECT vehicle_id, sum(distance_m) AS distance_m,
  CAST(sum(trips) AS BIGINT) AS trips FROM ({_VEHICLE_DAYS}) GROUP BY vehicle_id)
  QUALIFY row_number() OVER (ORDER BY distance_m DESC, vehicle_id) <= 10"""
TRIP_HEATMAP_SQL = f"""SELECT cell_x, cell_y, date_trunc('hour', t) AS hour, count(*) AS positions,
  count(DISTINCT vehicle_id) AS vehicles, count(DISTINCT trip_id) AS trips FROM ({_CELLS}) GROUP BY ALL"""
BUSIEST_CELLS_SQL = f"""SELECT CAST(row_number() OVER (ORDER BY positions DESC, cell_x, cell_y) AS INTEGER) AS rank,
  cell_x, cell_y, positions, vehicles FROM (SELECT cell_x, cell_y, count(*) AS positions,
  count(DISTINCT vehicle_id) AS vehicles FROM ({_CELLS}) GROUP BY cell_x, cell_y)
  QUALIFY row_number() OVER (ORDER BY positions DESC, cell_x, cell_y) <= 20"""
VALIDATE_TRIPS_SQL = """WITH c AS (SELECT trip_id, vehicle_id, day, seq_no, trip, count(*) AS copies FROM trips GROUP BY ALL),
shared AS (SELECT trip_id FROM (SELECT DISTINCT trip_id, vehicle_id FROM trips) GROUP BY trip_id HAVING count(*) > 1),
f AS (SELECT *, CASE WHEN trip IS NULL OR len(trip) = 0 THEN 'null_trip'
                     WHEN list_bool_or([trip[k] IS NULL OR trip[k].t IS NULL FOR k IN range(1, len(trip) + 1)])
                       OR coalesce(list_bool_or([coalesce(trip[k + 1].t <= trip[k].t, true) FOR k IN range(1, len(trip))]), false)
                     THEN 'unordered' END AS base,
             trip_id IN (SELECT trip_id FROM shared) AS is_shared FROM c)
SELECT trip_id, vehicle_id, day, seq_no, base AS reason FROM (SELECT *, unnest(range(copies)) FROM f) WHERE base IS NOT NULL
UNION ALL
SELECT trip_id, vehicle_id, day, seq_no, 'repeated_row' FROM (SELECT *, unnest(range(copies - 1)) FROM f) WHERE base IS NULL
UNION ALL
SELECT trip_id, vehicle_id, day, seq_no, 'shared_trip_id' FROM f WHERE base IS NULL AND is_shared"""
