"""Time zones, distinct counts, trip chains, road pieces and chosen junctions on small made-up rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from mobiflow.functions import timefn
from mobiflow.operators import osm, regions
from mobiflow.operators import trips as ops
from mobiflow.sources.schemas import TRIPS

UTC = dt.timezone.utc


@pytest.mark.parametrize("session", ["UTC", "Europe/Brussels"])
def test_local_hour_does_not_depend_on_the_session(spark, session):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", session)
    try:
        rows = spark.createDataFrame([(dt.datetime(2025, 10, 26, h, 30, tzinfo=UTC),) for h in (0, 1, 2)], "t timestamp")
        for zone, hours in (("UTC", [0, 1, 2]), ("+07:00", [7, 8, 9]), ("Europe/Brussels", [2, 2, 3])):
            assert [r[0].hour for r in rows.select(timefn.local_hour(F.col("t"), zone)).collect()] == hours
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_day_bounds_take_offsets():
    assert timefn.day_bounds("2025-09-03", "+07:00") == timefn.day_bounds("2025-09-03", "Asia/Ho_Chi_Minh")
    assert timefn.day_bounds("2025-09-03", "-03:30")[0] == dt.datetime(2025, 9, 3, 3, 30, tzinfo=UTC)


def test_a_hundred_vehicles_are_counted_exactly(spark):
    rows = spark.range(20_000).select(
        F.col("id").alias("trip_id"), F.xxhash64("id").alias("vehicle_id"),
        F.date_add(F.lit(dt.date(2025, 1, 1)), (F.col("id") % 200).cast("int")).alias("day"), F.lit(1).alias("seq_no"),
        F.array(F.struct(F.current_timestamp().alias("t"), F.lit(0.0).alias("x"), F.lit(0.0).alias("y"))).alias("trip"))
    assert {r.vehicles for r in ops.approx_distinct_vehicles_per_day(rows).collect()} == {100}


def test_trip_chain(spark):
    at = lambda s, x: (dt.datetime(2025, 9, 3, tzinfo=UTC) + dt.timedelta(seconds=s), float(x), 0.0)
    day = dt.date(2025, 9, 3)
    rows = [(9, 1, day, 1, [at(0, 0), at(10, 5)]), (8, 1, day, 2, [at(25.5, 9), at(30, 9)]), (7, 1, day, 3, [at(20, 1), at(28, 2)]),
            (6, 2, day, 1, [at(0, 0)]), (5, 2, day, 2, None)]
    found = ops.vehicle_trip_chains(spark.createDataFrame(rows, TRIPS)).collect()
    assert sorted((r.vehicle_id, r.place, r.trip_id, r.next_trip_id, r.gap_s, r.distance_m) for r in found) == [
        (1, 1, 9, 7, 10.0, 4.0), (1, 2, 7, 8, -2.5, 7.0), (1, 3, 8, None, None, None), (2, 1, 6, None, None, None)]


def test_a_road_without_two_nodes_makes_no_junction(spark):
    nodes = spark.createDataFrame([(i, 105.0 + i / 1000, 21.0) for i in (1, 2, 3)], "id long, lon double, lat double")
    ways = spark.createDataFrame([(10, [1, 2, 3], {"highway": "primary"}), (11, [2, 99], {"highway": "primary"})],
                                 "id long, refs array<long>, tags map<string,string>")
    classes = spark.createDataFrame([("highway", "primary", 1)], "tag_key string, tag_value string, tag_id int")
    found = osm.road_topology(nodes, ways, classes).collect()
    assert [(r.way_id, r.piece, r.source_osm, r.target_osm, r.points) for r in found] == [(10, 1, 1, 3, 3)]


def test_draws_choose_regions_and_junctions(spark):
    intervals = spark.createDataFrame([("home", 1, 0.0, 0.5), ("home", 2, 0.5, 0.9), ("work", 1, 0.0, 1.0)],
                                      "kind string, region_id int, lower double, upper double")
    nodes = spark.createDataFrame([(1, 30), (1, 10), (1, 20), (1, 10)], "region_id int, node_id long")
    draws = [(1, 0.0, 0.0), (2, 0.49, 0.34), (3, 0.0, 0.999), (4, 0.5, 0.1), (5, 0.95, 0.1), (6, None, 0.1), (7, 0.1, None), (8, 1.0, 0.0), (9, 0.1, 1.0)]
    found = regions.chosen_nodes(spark.createDataFrame(draws, "draw_id long, u_region double, u_node double"), intervals, nodes, "home")
    assert sorted(map(tuple, found.collect())) == [
        (1, 1, 10), (2, 1, 20), (3, 1, 30), (4, 2, None), (5, None, None), (6, None, None), (7, 1, None), (8, None, None), (9, 1, None)]
