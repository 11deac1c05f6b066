"""Trip selection, rounding, features and exports on small rows built here (all made up for the tests)."""

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from mobiflow.operators import trips as ops
from mobiflow.plans import trips as jobs
from mobiflow.sources.files import OutputDirectoryError
from mobiflow.sources.schemas import TRIPS

UTC = dt.timezone.utc


def ts(*a):
    return dt.datetime(*a, tzinfo=UTC)


def make_trips(spark, rows):
    """rows: (trip_id, vehicle_id, [(t, x, y), ...] or None)."""
    data = [(tid, vid, dt.date(2020, 6, 1), 1, None if inst is None else [{"t": t, "x": x, "y": y} for t, x, y in inst])
            for tid, vid, inst in rows]
    return spark.createDataFrame(data, TRIPS)


@pytest.fixture
def day_trips(spark):
    return make_trips(spark, [
        (1, 7, [(ts(2020, 6, 1, 0, 0, 0), 1.0, 2.0), (ts(2020, 6, 1, 23, 59, 59), 3.0, 4.0)]),
        (2, 7, [(ts(2020, 6, 1, 10), 1.0, 2.0), (ts(2020, 6, 1, 23, 59, 59, 500000), 3.0, 4.0)]),
        (3, 8, [(ts(2020, 6, 1, 23, 50), 1.0, 2.0), (ts(2020, 6, 2, 0, 10), 3.0, 4.0)]),
        (4, 8, [(ts(2020, 5, 31, 18), 1.0, 2.0), (ts(2020, 5, 31, 19), 3.0, 4.0)]),
        (5, 9, None),
    ])


def ids(df):
    return sorted(r["trip_id"] for r in df.collect())


def test_day_is_containment_up_to_23_59_59(day_trips):
    assert ids(ops.trips_within_day(day_trips, "2020-06-01")) == [1]
    assert ids(ops.trips_within_day(day_trips, "2020-06-02")) == []


def test_zone_decides_the_day(day_trips):
    assert ids(ops.trips_within_day(day_trips, "2020-05-31")) == [4]
    assert 4 in ids(ops.trips_within_day(day_trips, "2020-06-01", "Asia/Ho_Chi_Minh"))


def test_daily_counts_and_crossings(day_trips):
    counts = {r["day"]: (r["trips_started"], r["trips_within"], r["trips_spanning"])
              for r in ops.daily_trip_counts(day_trips).collect()}
    assert counts[dt.date(2020, 6, 1)] == (3, 1, 2)
    assert counts[dt.date(2020, 5, 31)] == (1, 1, 0)
    assert ids(ops.trips_crossing_midnight(day_trips)) == [2, 3]


def test_epoch_rounding_halves_go_up(spark):
    trips = make_trips(spark, [(1, 1, [(ts(2020, 6, 1, 0, 0, 0, 499999), 0.0, 0.0),
                                       (ts(2020, 6, 1, 0, 0, 0, 500000), 0.0, 0.0)])])
    got = sorted(r["ts"] for r in ops.trip_points(trips, "2020-06-01").collect())
    assert got == [1590969600, 1590969601]


def test_negative_epoch_rounds_away_from_zero(spark):
    df = spark.createDataFrame([(ts(1969, 12, 31, 23, 59, 59, 500000),)], "t timestamp")
    from mobiflow.functions.timefn import epoch_seconds_rounded
    assert df.select(epoch_seconds_rounded(F.col("t"))).first()[0] == -1


def test_paths_keep_same_second_points_and_single_instants(spark):
    trips = make_trips(spark, [
        (1, 1, [(ts(2020, 6, 1, 1, 0, 0, 200000), 2.0, 0.0), (ts(2020, 6, 1, 1, 0, 0, 100000), 1.0, 0.0)]),
        (2, 1, [(ts(2020, 6, 1, 2), 5.0, 5.0)]),
    ])
    paths = {r["trip_id"]: r["coordinates"] for r in ops.trip_paths(trips, "2020-06-01").collect()}
    assert [c[3] for c in paths[1]] == [1590973200.0, 1590973200.0]
    assert paths[1][0][0] < paths[1][1][0]          # ordered by exact time, not by input order
    assert len(paths[2]) == 1


def test_one_trip_id_under_two_vehicles_gives_two_features(spark):
    trips = make_trips(spark, [
        (1, 7, [(ts(2020, 6, 1, 1), 1.0, 1.0)]),
        (1, 8, [(ts(2020, 6, 1, 2), 2.0, 2.0)]),
        (2, 9, None),
    ])
    assert ops.trips_within_day(trips, "2020-06-01").count() == 1
    assert ops.trip_features(trips, "2020-06-01").count() == 2


def test_feature_json_prints_integers(spark, day_trips):
    feature = json.loads(ops.trip_features(day_trips, "2020-06-01").first()["feature"])
    first = feature["geometry"]["coordinates"][0]
    assert isinstance(first[2], int) and first[2] == 0
    assert isinstance(first[3], int)
    assert feature["properties"] == {"tripId": 1, "vehicleId": 7, "t0": 1590969600, "t1": 1591055999, "points": 2}


def test_export_writes_valid_ordered_collection(spark, day_trips, out_dir):
    path, count, status = jobs.export_day(day_trips, out_dir + "//", "2020-06-01")
    assert path == os.path.join(out_dir, "trips_2020-06-01.geojson")
    assert count == 1 and "Exported 1 trips for date 2020-06-01" in status
    doc = json.load(open(path))
    assert doc["type"] == "FeatureCollection" and len(doc["features"]) == 1
    back = jobs.read_trip_file(spark, path).collect()
    assert [(r["position"], r["trip_id"], r["points"]) for r in back] == [(0, 1, 2)]


def test_export_orders_features_by_start_second(spark, out_dir):
    trips = make_trips(spark, [(n, n % 3, [(ts(2020, 6, 1, 12 - n % 5, n), 1.0, 1.0)]) for n in range(1, 40)])
    path, _, _ = jobs.export_day(trips, out_dir, "2020-06-01")
    feats = json.load(open(path))["features"]
    keys = [(f["properties"]["t0"], f["properties"]["tripId"], f["properties"]["vehicleId"]) for f in feats]
    assert keys == sorted(keys) and len(keys) == 39


def test_export_of_an_empty_day(spark, day_trips, out_dir):
    path, count, _ = jobs.export_day(day_trips, out_dir, "2021-01-01")
    assert count == 0
    assert json.load(open(path)) == {"type": "FeatureCollection", "features": []}


def test_export_fails_before_writing_when_directory_is_missing(day_trips, out_dir):
    missing = os.path.join(out_dir, "absent")
    with pytest.raises(OutputDirectoryError):
        jobs.export_day(day_trips, missing, "2020-06-01")
    assert not os.path.exists(missing)


def test_export_all_days_rerun_overwrites(spark, day_trips, out_dir):
    first = jobs.export_all_days(day_trips, out_dir)
    second = jobs.export_all_days(day_trips, out_dir)
    assert sorted(first) == sorted(second) == [dt.date(2020, 5, 31), dt.date(2020, 6, 1)]
    names = sorted(n for n in os.listdir(out_dir) if not n.startswith("."))
    assert names == ["trips_2020-05-31.geojson", "trips_2020-06-01.geojson"]


def test_validate_trips_reasons_in_order(spark):
    good = [(ts(2020, 6, 1, 1), 1.0, 1.0), (ts(2020, 6, 1, 2), 1.0, 1.0)]
    backwards = [(ts(2020, 6, 1, 2), 1.0, 1.0), (ts(2020, 6, 1, 1), 1.0, 1.0)]
    trips = make_trips(spark, [(1, 1, None), (2, 1, backwards), (3, 1, good), (3, 1, good), (3, 1, good),
                               (4, 1, good), (4, 2, backwards), (5, 1, good)])
    quarantined, clean = ops.validate_trips(trips)
    reasons = sorted((r["trip_id"], r["reason"]) for r in quarantined.collect())
    assert reasons == [(1, "null_trip"), (2, "unordered"), (3, "repeated_row"), (3, "repeated_row"),
                       (4, "shared_trip_id"), (4, "unordered")]
    assert sorted(r["trip_id"] for r in clean.collect()) == [3, 5]


def test_dedupe_keeps_rows_that_differ_anywhere(spark):
    a = [(ts(2020, 6, 1, 1), 1.0, 1.0)]
    b = [(ts(2020, 6, 1, 1), 1.0, 1.000001)]
    trips = make_trips(spark, [(1, 1, a), (1, 1, a), (1, 1, b), (1, 2, a)])
    assert ops.dedupe_trips(trips).count() == 3


def test_trip_lengths_and_gaps(spark):
    trips = make_trips(spark, [(1, 1, [(ts(2020, 6, 1, 1, 0, 0), 0.0, 0.0), (ts(2020, 6, 1, 1, 0, 10), 3.0, 4.0),
                                       (ts(2020, 6, 1, 1, 2, 10), 3.0, 4.0)]),
                               (2, 1, [(ts(2020, 6, 1, 1), 0.0, 0.0)])])
    lengths = {r["trip_id"]: r for r in ops.trip_lengths(trips).collect()}
    assert lengths[1]["length_m"] == 5.0 and lengths[1]["duration_s"] == 130.0
    assert lengths[2]["mean_speed_ms"] is None
    gaps = ops.trip_gaps(trips).collect()
    assert [(r["trip_id"], r["max_gap_s"], r["gaps"]) for r in gaps] == [(1, 120.0, 1)]


def test_speed_outliers_flag_teleports_and_same_time_moves(spark):
    trips = make_trips(spark, [(1, 1, [(ts(2020, 6, 1, 1, 0, 0), 0.0, 0.0), (ts(2020, 6, 1, 1, 0, 0), 1.0, 0.0),
                                       (ts(2020, 6, 1, 1, 0, 10), 1000.0, 0.0), (ts(2020, 6, 1, 1, 1, 0), 1001.0, 0.0)])])
    got = [(r["idx"], r["distance_m"]) for r in ops.trip_speed_outliers(trips).orderBy("idx").collect()]
    assert got == [(0, 1.0), (1, 999.0)]


def test_validate_trip_days_expected_sequence(spark):
    rows = [(1, 5, dt.date(2020, 6, 1), 2, [{"t": ts(2020, 6, 1, 1), "x": 0.0, "y": 0.0}]),
            (2, 5, dt.date(2020, 6, 1), 1, [{"t": ts(2020, 6, 1, 2), "x": 0.0, "y": 0.0}]),
            (3, 5, dt.date(2020, 6, 3), 3, [{"t": ts(2020, 6, 1, 20), "x": 0.0, "y": 0.0}])]
    got = sorted((r["trip_id"], r["first_local_day"], r["expected_seq_no"])
                 for r in ops.validate_trip_days(spark.createDataFrame(rows, TRIPS)).collect())
    assert got == [(1, dt.date(2020, 6, 1), 1), (2, dt.date(2020, 6, 1), 2), (3, dt.date(2020, 6, 2), 1)]


def test_approximations_are_within_their_bounds(spark, sf001):
    exact = {r["day"]: r["n"] for r in spark.read.parquet(f"{sf001}/trips.parquet")
             .filter(F.size("trip") > 0).groupBy("day").agg(F.countDistinct("vehicle_id").alias("n")).collect()}
    for r in jobs.approx_distinct_vehicles_per_day(spark, sf001).collect():
        assert abs(r["vehicles"] - exact[r["day"]]) <= max(0.02 * exact[r["day"]], 0 if exact[r["day"]] <= 100 else 1)
    q = jobs.approx_trip_duration_quantiles(spark, sf001).collect()
    assert all(r["p50"] <= r["p90"] <= r["p99"] for r in q)


def test_day_files_are_loaded_whatever_their_layout(spark, day_trips, out_dir):
    jobs.export_all_days(day_trips, out_dir)
    feature = ('{"type" : "Feature", "properties" : {"tripId" : %d, "vehicleId" : 7, "t0" : 5, "t1" : 9, "points" : 2}, "geometry" : '
               '{"type" : "LineString", "coordinates" : [[180, 0.0, 0, %d], [0.0, 0, 0, 9], [0.0, 0, 0, 9]]}}')
    collection = lambda *features: '{"type" : "FeatureCollection", "features" : [' + ", \\n ".join(features) + "]}"
    for name, text in {"trips_2020-06-02.geojson": collection(feature % (3, 6), feature % (1, 5), feature % (2, 5)),
                       "trips_2020-06-03.geojson": '{"type" : "FeatureCollection", "features" : null}',
                       "trips_2020-13-02.geojson": collection(feature % (8, 5)), "notes.geojson": collection(feature % (9, 5))}.items():
        with open(os.path.join(out_dir, name), "w") as f:
            f.write(text)
    rows = jobs.load_trip_files(spark, out_dir).collect()
    late = {r.trip_id: r for r in rows if r.day == dt.date(2020, 6, 2)}
    assert {i: r.seq_no for i, r in late.items()} == {1: 1, 2: 2, 3: 3}
    assert [(round(p.x, 3), round(p.y, 3), p.t.timestamp()) for p in late[3].trip] == [(20037508.343, 0, 6), (0, 0, 9), (0, 0, 9)]
    exported = ops.day_export_groups(day_trips).select("trip_id", "vehicle_id", "day", "points").collect()
    assert sorted((r.trip_id, r.vehicle_id, r.day, len(r.trip)) for r in rows if r.day < dt.date(2020, 6, 2)) == sorted(map(tuple, exported))
