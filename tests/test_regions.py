"""Districts on hand-made areas: containment, boundaries, Features, files and counts, with worked answers."""

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from mobiflow.functions import geo
from mobiflow.operators import regions as reg
from mobiflow.operators import spatial
from mobiflow.plans.regions import read_municipality_file, write_municipalities
from mobiflow.sources.schemas import AREA, DISTRICT_STATS, MAP_POLYGONS, TRIPS


def ring(x, y, size, clockwise=False):
    corners = [(x, y), (x + size, y), (x + size, y + size), (x, y + size), (x, y)]
    return [{"x": float(a), "y": float(b)} for a, b in (corners[::-1] if clockwise else corners)]


#: 1 and 2 share a border, 3 has a hole with a part of its own in it, 4 has no area, 5 covers 1 and 2, 6 is a small triangle.
SHAPES = {1: [[ring(0, 0, 10)]], 2: [[ring(10, 0, 10)]], 3: [[ring(100, 0, 30), ring(110, 10, 10, True)], [ring(114, 14, 2)]], 4: None,
          5: [[ring(-5, -5, 40)]], 6: [[[{"x": 200.0, "y": 0.0}, {"x": 203.0, "y": 0.0}, {"x": 200.0, "y": 3.0}, {"x": 200.0, "y": 0.0}]]]}
PLACES = {(5, 5): [1, 5], (10, 5): [1, 2, 5], (0, 0): [1, 5], (10, 10): [1, 2, 5], (20.0001, 5): [5], (105, 5): [3], (112, 12): [], (110, 15): [3],
          (115, 15): [3], (116, 14): [3], (130, 30): [3], (99.9, 5): [], (201, 1): [6], (201.5, 1.5): [6], (202, 2): [], (1e6, 1e6): []}


@pytest.fixture
def regions(spark):
    return spark.createDataFrame(list(SHAPES.items()), "region_id int, geom " + AREA.simpleString())


@pytest.mark.parametrize("cell, small", [(2000.0, True), (3.0, True), (10.0, False), (0.001, True)])
def test_points_in_areas(spark, regions, monkeypatch, cell, small):
    if not small:
        monkeypatch.setattr(spatial, "BROADCAST_LIMIT_BYTES", 0)
    points = spark.createDataFrame([(float(x), float(y)) for x, y in PLACES], "x double, y double")
    cells = spatial.region_cells(regions, cell)
    found = {}
    for r in spatial.containing_pairs(points, F.col("x"), F.col("y"), cells).collect():
        found.setdefault((r.x, r.y), []).append(r.region_id)
    assert {p: sorted(r) for p, r in found.items()} == {p: r for p, r in PLACES.items() if r}
    first = spatial.first_region(points, F.col("x"), F.col("y"), cells, "first")
    assert {(r.x, r.y): r["first"] for r in first.collect()} == {p: min(r, default=None) for p, r in PLACES.items()}
    assert cells.small == small


STATS = [(2, "East", 40, 0.8, 400, 1, 0.1), (1, "West", 10, 0.2, 100, 9, 0.9), (3, "Lost", 0, 0.0, 0, 0, 0.0), (4, "Isles", 5, 0.0, 7, 0, 0.0)]


@pytest.fixture
def municipalities(spark):
    """West has a park of its name, and East a boundary spelt with a blank; Isles have two parts."""
    polygons = [(1, "West", [[ring(0, 0, 3)]]), (2, "West", [[ring(0, 0, 10)]]), (3, "West", [[ring(50, 0, 5)]]), (4, "East ", [[ring(0, 0, 99)]]),
                (5, "East", [[ring(10, 0, 10)]]), (6, "Isles", [[ring(30, 0, 1)], [ring(40, 0, 1)]]), (7, None, [[ring(0, 0, 1)]])]
    table = spark.createDataFrame([(i, name, None, None, None, None, way) for i, name, way in polygons], MAP_POLYGONS)
    return reg.municipalities(spark.createDataFrame(STATS, DISTRICT_STATS), table)


def test_the_largest_polygon_of_a_name_is_the_boundary(municipalities):
    sizes = municipalities.select("municipality_id", geo.area_planar(F.col("municipality_geo")).alias("size"))
    assert {r.municipality_id: r.size for r in sizes.collect()} == {1: 100, 2: 100, 3: None, 4: 2}
    lonlat = reg.district_boundaries_lonlat(municipalities).where("municipality_id = 1").first().geo
    assert [(round(p.x, 12), round(p.y, 12)) for p in lonlat[0][0][:2]] == [(0, 0), (round(10 / 6378137 * 57.29577951308232, 12), 0)]


def test_features_of_each_shape(municipalities):
    found = {r.municipality_id: json.loads(r.feature) for r in reg.municipality_features(municipalities).collect()}
    assert found[2]["properties"] == {"MunicipalityName": "East", "Population": 40, "PopDensityKm2": 400}
    assert {i: f["geometry"] and (f["geometry"]["type"], len(f["geometry"]["coordinates"])) for i, f in found.items()} == {
        1: ("Polygon", 1), 2: ("Polygon", 1), 3: None, 4: ("MultiPolygon", 2)}
    assert len(found[2]["geometry"]["coordinates"][0]) == 5 and len(found[4]["geometry"]["coordinates"][0][0]) == 5


def test_the_district_file(spark, municipalities, out_dir):
    path, _ = write_municipalities(municipalities, out_dir + "/")
    with open(path) as f:
        assert [x["properties"]["MunicipalityName"] for x in json.load(f)["features"]] == ["West", "East", "Lost", "Isles"]
    rows = [tuple(r) for r in read_municipality_file(spark, path).orderBy("position").collect()]
    assert rows == [(0, "West", 10, 100, "Polygon", 1), (1, "East", 40, 400, "Polygon", 1), (2, "Lost", 0, 0, None, 0), (3, "Isles", 5, 7, "MultiPolygon", 2)]
    write_municipalities(municipalities.limit(0), out_dir)
    with open(path) as f:
        assert json.load(f) == {"type": "FeatureCollection", "features": []}
    assert read_municipality_file(spark, path).count() == 0
    assert [n for n in os.listdir(out_dir) if not n.endswith(".crc")] == ["municipalities.geojson"]


def test_nodes_of_districts(spark, municipalities):
    nodes = spark.createDataFrame([(i, 10 * i, {"x": float(x), "y": 5.0}) for i, x in enumerate([1, 10, 12, 25, 11], 1)],
                                  "node_id long, osm_id long, geom struct<x:double,y:double>")
    home, work = reg.home_regions(municipalities), reg.work_regions(municipalities)
    pairs = reg.region_nodes(nodes, work)
    assert sorted((r.node_id, r.region_id) for r in pairs.collect()) == [(1, 1), (2, 1), (2, 2), (3, 2), (5, 2)]
    shares = {(r.node_id, r.region_id): round(r.cumul_prob, 9) for r in reg.with_cumulated_share(pairs, home).collect()}
    assert shares == {(1, 1): 0.2, (2, 1): 0.2, (2, 2): 1, (3, 2): 1, (5, 2): 1}
    counts = reg.nodes_per_district(municipalities, pairs)
    assert {r.municipality_id: (r.has_geometry, r.nodes) for r in counts.collect()} == {1: (True, 2), 2: (True, 3), 3: (False, 0), 4: (True, 0)}
    assert [r.node_id for r in reg.unassigned_nodes(nodes, pairs).collect()] == [4]
    density = {r.municipality_id: r.nodes_per_km2 for r in reg.district_node_density(municipalities, counts).collect()}
    assert density == pytest.approx({1: 20_000, 2: 30_000, 4: 0})


def test_trips_of_districts(spark, municipalities):
    at = lambda hour, minute=0: dt.datetime(2020, 1, 1, hour, minute, tzinfo=dt.timezone.utc)
    trip = lambda *points: [{"t": t, "x": float(x), "y": 5.0} for t, x in points]
    day = dt.date(2020, 1, 1)
    trips = spark.createDataFrame([(1, 7, day, 1, trip((at(8), 1), (at(8, 30), 10), (at(9), 15))), (2, 7, day, 2, trip((at(9, 5), 15), (at(9, 9), 25))),
                                   (3, 8, day, 1, trip((at(9, 59), 12))), (4, 8, day, 2, None)], TRIPS)
    home = reg.home_regions(municipalities)
    origins = reg.trip_origin_districts(trips, home)
    assert sorted(map(tuple, origins.collect())) == [(1, 7, 1, 2), (2, 7, 2, None), (3, 8, 2, 2)]
    flows = {(r.origin_region, r.destination_region): (r.trips, r.vehicles) for r in reg.district_od_matrix(origins.union(origins.limit(0))).collect()}
    assert flows == {(1, 2): (1, 1), (2, None): (1, 1), (2, 2): (1, 1)}
    hours = {(r.region_id, r.hour.hour): (r.positions, r.vehicles) for r in reg.district_hourly_presence(trips, home).collect()}
    assert hours == {(1, 8): (2, 1), (2, 9): (3, 2)}
