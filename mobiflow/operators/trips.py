"""Trip operators: a trip row holds an ordered array of timestamped positions.

Per-trip work (bounds, lengths, gaps, rounding) is done on the array inside the
row, so most operators never explode instants and never shuffle more than one
small row per trip. Only operators that group instants by something other than
the trip (grid cells, hours, districts) explode the array.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from mobiflow.functions import geo, timefn
from mobiflow.operators.ranking import row_number_within

TRIP_COLUMNS = ["trip_id", "vehicle_id", "day", "seq_no", "trip"]


def dedupe_trips(trips: DataFrame) -> DataFrame:
    """Collapse rows equal in every column (including the whole trip array) to one."""
    return trips.select(*TRIP_COLUMNS).distinct()


def with_trip(trips: DataFrame) -> DataFrame:
    """Rows whose trip is neither NULL nor empty (tested on the time field alone, so a
    scan that needs nothing else reads only that nested column)."""
    return trips.filter(F.col("trip.t").isNotNull() & (F.size("trip.t") > 0))


def trip_instants(trips: DataFrame) -> DataFrame:
    """One row per array element: trip_id, vehicle_id, idx (0-based), t, x, y."""
    return (trips.select("trip_id", "vehicle_id", F.posexplode("trip").alias("idx", "i"))
            .select("trip_id", "vehicle_id", F.col("idx").cast("int").alias("idx"),
                    F.col("i.t").alias("t"), F.col("i.x").alias("x"), F.col("i.y").alias("y")))


def trip_bounds(trips: DataFrame) -> DataFrame:
    """Earliest and latest instant per trip id over all its rows and vehicles.

    The per-row minimum and maximum come from the array itself, so the shuffle
    carries one small row per trip row and aggregates partially map-side.
    """
    per_row = trips.select("trip_id", F.array_min("trip.t").alias("lo"), F.array_max("trip.t").alias("hi"))
    return (per_row.groupBy("trip_id").agg(F.min("lo").alias("trip_start"), F.max("hi").alias("trip_end"))
            .filter(F.col("trip_start").isNotNull()))


def trips_within_day(trips: DataFrame, day: dt.date | str, zone: str = "UTC") -> DataFrame:
    """Trip ids wholly inside [day 00:00:00, day 23:59:59.000000] in ``zone``, unrounded."""
    lo, hi = timefn.day_bounds(day, zone)
    return trip_bounds(trips).filter((F.col("trip_start") >= F.lit(lo)) & (F.col("trip_end") <= F.lit(hi)))


def with_day_status(bounds: DataFrame, zone: str = "UTC") -> DataFrame:
    """Adds start_day (local date of trip_start) and within (ends by 23:59:59 that day)."""
    start_day = timefn.local_date(F.col("trip_start"), zone)
    return (bounds.withColumn("start_day", start_day)
            .withColumn("within", timefn.local_wall_clock(F.col("trip_end"), zone)
                        <= timefn.end_of_local_day(F.col("start_day"))))


def daily_trip_counts(trips: DataFrame, zone: str = "UTC") -> DataFrame:
    """Per local start day: trip ids started, wholly within the day, and spanning past it."""
    return daily_counts_from_bounds(trip_bounds(trips), zone)


def daily_counts_from_bounds(bounds: DataFrame, zone: str = "UTC") -> DataFrame:
    status = with_day_status(bounds, zone)
    return (status.groupBy(F.col("start_day").alias("day"))
            .agg(F.count("*").alias("trips_started"),
                 F.count(F.when(F.col("within"), 1)).alias("trips_within"))
            .withColumn("trips_spanning", F.col("trips_started") - F.col("trips_within")))


def trips_crossing_midnight(trips: DataFrame, zone: str = "UTC") -> DataFrame:
    status = with_day_status(trip_bounds(trips), zone)
    return status.filter(~F.col("within")).select("trip_id", "start_day", "trip_start", "trip_end")


def selected_trips(trips: DataFrame, day: dt.date | str, zone: str = "UTC") -> DataFrame:
    """Rows of the trip ids that run wholly inside the day (a semi-join; ids never leave the cluster)."""
    ids = trips_within_day(trips, day, zone).select("trip_id")
    return trips.join(ids, "trip_id", "left_semi")


def _export_point(i: Column) -> Column:
    return F.struct(i["t"].alias("t"), geo.lon_from_x(i["x"]).alias("lon"), geo.lat_from_y(i["y"]).alias("lat"),
                    timefn.epoch_seconds_rounded(i["t"]).alias("ts"))


def trip_points(trips: DataFrame, day: dt.date | str, zone: str = "UTC") -> DataFrame:
    """Instants of the day's trips with longitude, latitude and the rounded epoch second."""
    inst = trip_instants(selected_trips(trips, day, zone))
    p = _export_point(F.struct("t", "x", "y"))
    return inst.select("trip_id", "vehicle_id", "t", p["lon"].alias("lon"), p["lat"].alias("lat"),
                       p["ts"].alias("ts"))


def export_groups(trips: DataFrame, day_col: Column | None = None) -> DataFrame:
    """One row per (trip_id, vehicle_id[, day]) with its instants merged and sorted by exact time.

    Repeated rows keep all their instants, as the export counts them. The
    instants already sit in arrays, so the shuffle moves whole rows once
    instead of exploded positions.
    """
    keys = ["trip_id", "vehicle_id"] + (["day"] if day_col is not None else [])
    src = trips if day_col is None else trips.withColumn("day", day_col)
    grouped = src.groupBy(*keys).agg(F.flatten(F.collect_list("trip")).alias("inst"))
    pts = F.transform(F.sort_array("inst"), _export_point)
    return (grouped.select(*keys, pts.alias("pts"))
            .filter(F.size("pts") > 0)
            .withColumn("t0", F.array_min("pts.ts"))
            .withColumn("t1", F.array_max("pts.ts"))
            .withColumn("points", F.size("pts").cast("long")))


def trip_summary(trips: DataFrame, day: dt.date | str, zone: str = "UTC") -> DataFrame:
    sel = selected_trips(trips, day, zone).select(
        "trip_id", "vehicle_id",
        F.transform("trip", lambda i: timefn.epoch_seconds_rounded(i["t"])).alias("ts"))
    return (sel.groupBy("trip_id", "vehicle_id")
            .agg(F.min(F.array_min("ts")).alias("t0"), F.max(F.array_max("ts")).alias("t1"),
                 F.sum(F.size("ts")).cast("long").alias("points"))
            .filter(F.col("points") > 0))


def _coordinates(pts: Column) -> Column:
    return F.transform(pts, lambda p: F.array(p["lon"], p["lat"], F.lit(0.0), p["ts"].cast("double")))


def trip_paths(trips: DataFrame, day: dt.date | str, zone: str = "UTC") -> DataFrame:
    g = export_groups(selected_trips(trips, day, zone))
    return g.select("trip_id", "vehicle_id", _coordinates(F.col("pts")).alias("coordinates"))


def feature_json(groups: DataFrame) -> Column:
    """GeoJSON LineString Feature text of an export group; integers print without a decimal point."""
    coords = F.transform("pts", lambda p: F.array(p["lon"].cast("variant"), p["lat"].cast("variant"),
                                                  F.lit(0).cast("variant"), p["ts"].cast("variant")))
    feature = F.struct(
        F.lit("Feature").alias("type"),
        F.struct(F.col("trip_id").alias("tripId"), F.col("vehicle_id").alias("vehicleId"),
                 F.col("t0").alias("t0"), F.col("t1").alias("t1"), F.col("points").alias("points")
                 ).alias("properties"),
        F.struct(F.lit("LineString").alias("type"), coords.alias("coordinates")).alias("geometry"))
    return F.to_json(feature, {"ignoreNullFields": "false"})


def trip_features(trips: DataFrame, day: dt.date | str, zone: str = "UTC") -> DataFrame:
    g = export_groups(selected_trips(trips, day, zone))
    return g.select("trip_id", "vehicle_id", "t0", feature_json(g).alias("feature"))


def day_export_groups(trips: DataFrame, zone: str = "UTC", days: DataFrame | None = None) -> DataFrame:
    """Export groups of every whole-day trip, tagged with its day (all days in one pass).

    With ``days`` (a one-column ``day`` frame) only those days are built.
    """
    status = with_day_status(trip_bounds(trips), zone).filter("within")
    if days is not None:
        status = status.join(days.select(F.col("day").alias("start_day")), "start_day", "left_semi")
    tagged = trips.join(status.select("trip_id", F.col("start_day").alias("export_day")), "trip_id")
    return export_groups(tagged, F.col("export_day"))


def trip_metrics(trips: DataFrame) -> DataFrame:
    """Per row with a trip: instants, planar length, duration and first/last times."""
    trip = F.col("trip")
    first_t = F.element_at(trip, 1)["t"]
    last_t = F.element_at(trip, -1)["t"]
    return (with_trip(trips)
            .withColumn("instants", F.size(trip))
            .withColumn("length_m", geo.line_length_planar(trip))
            .withColumn("duration_s", timefn.seconds_between(first_t, last_t))
            .withColumn("first_t", F.array_min("trip.t"))
            .withColumn("last_t", F.array_max("trip.t")))


def trip_lengths(deduped: DataFrame) -> DataFrame:
    m = trip_metrics(deduped)
    speed = F.when(F.col("duration_s") != 0, F.col("length_m") / F.col("duration_s"))
    return m.select("trip_id", "vehicle_id", F.col("instants").cast("int").alias("instants"), "length_m",
                    "duration_s", speed.alias("mean_speed_ms"))


def trip_gaps(deduped: DataFrame, gap_s: float = 60.0) -> DataFrame:
    dts = F.transform(geo.pairs(F.col("trip")), lambda e: timefn.seconds_between(e["a"]["t"], e["b"]["t"]))
    g = (deduped.filter(F.size("trip") >= 2)
         .select("trip_id", "vehicle_id", dts.alias("dts"))
         .withColumn("max_gap_s", F.array_max("dts"))
         .withColumn("gaps", F.size(F.filter("dts", lambda d: d > F.lit(gap_s))).cast("int")))
    return g.filter(F.col("max_gap_s") > F.lit(gap_s)).select("trip_id", "vehicle_id", "max_gap_s", "gaps")


def trip_speed_outliers(deduped: DataFrame, max_speed_ms: float = 50.0) -> DataFrame:
    steps = F.transform(geo.pairs(F.col("trip")), lambda e, k: F.struct(
        k.alias("idx"), e["a"]["t"].alias("t"), geo.planar_distance(e["a"], e["b"]).alias("distance_m"),
        timefn.seconds_between(e["a"]["t"], e["b"]["t"]).alias("seconds")))
    v = F.lit(max_speed_ms)
    bad = F.filter(steps, lambda s: ((s["seconds"] == 0) & (s["distance_m"] > 0))
                   | ((s["seconds"] != 0) & (s["distance_m"] / s["seconds"] > v)))
    return (deduped.select("trip_id", "vehicle_id", F.inline(bad))
            .select("trip_id", "vehicle_id", F.col("idx").cast("int").alias("idx"), "t", "distance_m", "seconds"))


def vehicle_day_summary(deduped: DataFrame) -> DataFrame:
    m = trip_metrics(deduped)
    return (m.groupBy("vehicle_id", "day")
            .agg(F.count("*").alias("trips"), F.sum("instants").cast("long").alias("instants"),
                 F.sum("length_m").alias("distance_m"), F.min("first_t").alias("first_t"),
                 F.max("last_t").alias("last_t")))


def ranked_top(df: DataFrame, order: list[Column], limit: int) -> DataFrame:
    """The first ``limit`` rows in ``order`` with a 1-based rank (a top-k report)."""
    top = df.orderBy(*order).limit(limit)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_vehicles_by_distance(deduped: DataFrame, limit: int = 10) -> DataFrame:
    per_vehicle = (vehicle_day_summary(deduped).groupBy("vehicle_id")
                   .agg(F.sum("distance_m").alias("distance_m"), F.sum("trips").cast("long").alias("trips")))
    top = ranked_top(per_vehicle, [F.col("distance_m").desc(), F.col("vehicle_id").asc()], limit)
    return top.select("rank", "vehicle_id", "distance_m", "trips")


def _cell_instants(deduped: DataFrame, cell_m: float) -> DataFrame:
    inst = trip_instants(deduped)
    return inst.select("trip_id", "vehicle_id", "t",
                       F.floor(F.col("x") / F.lit(cell_m)).cast("long").alias("cell_x"),
                       F.floor(F.col("y") / F.lit(cell_m)).cast("long").alias("cell_y"))


def trip_heatmap(deduped: DataFrame, cell_m: float = 500.0) -> DataFrame:
    cells = _cell_instants(deduped, cell_m).withColumn("hour", timefn.hour_floor_utc(F.col("t")))
    per_trip = cells.groupBy("cell_x", "cell_y", "hour", "vehicle_id", "trip_id").agg(F.count("*").alias("positions"))
    return (per_trip.groupBy("cell_x", "cell_y", "hour")
            .agg(F.sum("positions").alias("positions"), F.countDistinct("vehicle_id").alias("vehicles"),
                 F.countDistinct("trip_id").alias("trips")))


def busiest_cells(deduped: DataFrame, cell_m: float = 500.0, limit: int = 20) -> DataFrame:
    cells = _cell_instants(deduped, cell_m)
    per_cell = cells.groupBy("cell_x", "cell_y").agg(F.count("*").alias("positions"),
                                                    F.countDistinct("vehicle_id").alias("vehicles"))
    top = ranked_top(per_cell, [F.col("positions").desc(), F.col("cell_x").asc(), F.col("cell_y").asc()], limit)
    return top.select("rank", "cell_x", "cell_y", "positions", "vehicles")


def approx_distinct_vehicles_per_day(trips: DataFrame, lg_k: int = 16) -> DataFrame:
    """Rows and a sketch's estimate of distinct vehicles per day column value; small counts are exact."""
    return (with_trip(trips).groupBy("day")
            .agg(F.count("*").alias("rows"), F.hll_sketch_estimate(F.hll_sketch_agg("vehicle_id", lg_k)).alias("vehicles")))


def approx_trip_duration_quantiles(deduped: DataFrame, accuracy: int = 10000) -> DataFrame:
    m = trip_metrics(deduped)
    q = F.percentile_approx("duration_s", [0.5, 0.9, 0.99], accuracy)
    return (m.groupBy("day").agg(F.count("*").alias("trips"), q.alias("q"))
            .select("day", "trips", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                    F.col("q")[2].alias("p99")))


def validate_trips(trips: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split raw trip rows into (quarantined rows with a reason, clean rows).

    Rules, first broken one wins: null_trip, unordered, repeated_row (all but
    one copy of wholly equal rows), shared_trip_id (the id also occurs under
    another vehicle). Equal rows are grouped once, with their multiplicity.
    """
    counted = trips.groupBy(*TRIP_COLUMNS).agg(F.count("*").alias("copies"))
    shared = (trips.select("trip_id", "vehicle_id").distinct()
              .groupBy("trip_id").agg(F.count("*").alias("vehicles"))
              .filter(F.col("vehicles") > 1).select("trip_id", F.lit(True).alias("shared")))
    trip = F.col("trip")
    unordered = F.exists(geo.pairs(trip), lambda e: F.coalesce(e["b"]["t"] <= e["a"]["t"], F.lit(True))) \
        | F.exists(trip, lambda i: i.isNull() | i["t"].isNull())
    flagged = (counted.join(shared, "trip_id", "left")
               .withColumn("base_reason",
                           F.when(trip.isNull() | (F.size(trip) == 0), F.lit("null_trip"))
                           .when(unordered, F.lit("unordered")))
               .withColumn("shared", F.coalesce("shared", F.lit(False))))
    reasons = F.when(F.col("base_reason").isNotNull(), F.array_repeat(F.col("base_reason"), F.col("copies").cast("int"))) \
        .otherwise(F.concat(F.array_repeat(F.lit("repeated_row"), (F.col("copies") - 1).cast("int")),
                            F.when(F.col("shared"), F.array(F.lit("shared_trip_id")))
                            .otherwise(F.array().cast("array<string>"))))
    quarantined = flagged.select("trip_id", "vehicle_id", "day", "seq_no", F.explode(reasons).alias("reason"))
    clean = flagged.filter(F.col("base_reason").isNull() & ~F.col("shared")).select(*TRIP_COLUMNS)
    return quarantined, clean


def vehicle_trip_chains(deduped: DataFrame) -> DataFrame:
    """Each vehicle's trips in time order, with the gap and the distance to the next one's start."""
    first, last = F.element_at("trip", 1), F.element_at("trip", -1)
    trips = with_trip(deduped).select("vehicle_id", "trip_id", "day", first["t"].alias("start_t"), last["t"].alias("end_t"),
                                      first.alias("first"), last.alias("last"))
    # Numbering spreads a vehicle of very many trips over several tasks; ties must be numbered once.
    placed = row_number_within(trips, ["vehicle_id"], ["start_t", "trip_id", "end_t"], "place").checkpoint()
    following = placed.select("vehicle_id", (F.col("place") - 1).alias("place"), F.struct("trip_id", "start_t", "first").alias("next"))
    linked = placed.join(following, ["vehicle_id", "place"], "left")
    return linked.select(
        "vehicle_id", "place", "trip_id", "day", "start_t", "end_t", F.col("next.trip_id").alias("next_trip_id"),
        timefn.seconds_between(F.col("end_t"), F.col("next.start_t")).alias("gap_s"),
        F.hypot(F.col("next.first.x") - F.col("last.x"), F.col("next.first.y") - F.col("last.y")).alias("distance_m"))


LOCAL_DAY_ZONE = "+07:00"


def validate_trip_days(deduped: DataFrame, zone: str = LOCAL_DAY_ZONE) -> DataFrame:
    """Rows whose day or seq_no disagree with the first instant's local day and time order."""
    rows = (with_trip(deduped)
            .withColumn("first_t", F.element_at("trip", 1)["t"])
            .withColumn("first_local_day", timefn.local_date(F.col("first_t"), zone))
            .select("trip_id", "vehicle_id", "day", "seq_no", "first_t", "first_local_day"))
    ranked = row_number_within(rows, ["vehicle_id", "day"], ["first_t", "trip_id", "seq_no"], "expected_seq_no")
    return (ranked.filter((F.col("day") != F.col("first_local_day")) | (F.col("seq_no") != F.col("expected_seq_no")))
            .select("trip_id", "vehicle_id", "day", "first_local_day", "seq_no",
                    F.col("expected_seq_no").cast("int").alias("expected_seq_no")))
