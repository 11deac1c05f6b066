"""Areas of hand-made relations, in squares of 1,000 m."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from mobiflow.functions import geo
from mobiflow.operators import boundaries, outlines

R = geo.WEB_MERCATOR_RADIUS_M
BOUNDARY = {"type": "boundary", "admin_level": "6"}


def node(x, y):
    return 100 * x + y


@pytest.fixture
def areas(spark):
    """Areas and composed boundaries of relations {id: ([(role, corners or id)], tags)}; each run of corners is a way."""
    places = [(node(x, y), math.degrees(1000 * x / R), math.degrees(2 * math.atan(math.exp(1000 * y / R)) - math.pi / 2))
              for x in range(13) for y in range(13)]
    nodes = spark.createDataFrame(places, "id long, lon double, lat double")

    def make(relations):
        ways, rows = {}, []
        for i, (members, tags) in relations.items():
            listed = []
            for role, what in members:
                if role == "subarea":
                    listed.append(("relation", what, role))
                else:
                    refs = tuple(node(*p) for p in what)
                    listed.append(("way", ways.setdefault(refs, len(ways) + 1), role))
            rows.append((i, listed, tags))
        way_rows = spark.createDataFrame([(w, list(refs)) for refs, w in ways.items()] or [(0, [])], "id long, refs array<long>")
        table = spark.createDataFrame(rows, "id long, members array<struct<type:string,ref:long,role:string>>, tags map<string,string>")
        found = boundaries.relation_areas(nodes, way_rows, table)
        sizes = found.select("relation_id", "unused_ways", "way", (geo.area_planar(F.col("way")) / 1e6).alias("km2"))
        return ({r.relation_id: r for r in sizes.collect()},
                {r.relation_id: r for r in boundaries.composed_boundaries(table, found).collect()},
                {r.relation_id: r for r in boundaries.boundary_polygons(table, found).collect()})
    return make


def square(x, y, size=1):
    return [(x, y), (x + size, y), (x + size, y + size), (x, y + size), (x, y)]


def test_open_rings_holes_and_loose_ways(areas):
    got, _, named = areas({
        1: ([("outer", [(0, 0), (2, 0), (2, 2)]), ("outer", [(0, 0), (0, 2), (2, 2)])], BOUNDARY | {"name": "Two ways"}),
        2: ([("outer", square(0, 0, 4)), ("inner", square(1, 1)), ("inner", square(8, 8))], BOUNDARY | {"name": "One hole"}),
        3: ([("outer", [(0, 0), (2, 0), (2, 2)])], BOUNDARY | {"name": "Open"}),
        4: ([("outer", square(0, 0)), ("outer", square(4, 4)), ("outer", square(5, 5)), ("outer", [(1, 1), (3, 3)])], BOUNDARY),
        5: ([("outer", square(0, 0))], {"type": "multipolygon"}),
        6: ([("outer", square(0, 0, 4)), ("outer", square(1, 1))], BOUNDARY),
        7: ([], BOUNDARY | {"name": "Nothing"})})
    assert {i: (r.km2 and round(r.km2, 6), r.unused_ways) for i, r in got.items()} == {
        1: (4, 0), 2: (15, 1), 3: (None, 1), 4: (3, 1), 6: (16, 1)}
    assert len(got[4].way) == 3 and [len(part) for part in got[2].way] == [2]
    assert {i: (r.way is None, r.unused_ways) for i, r in named.items()} == {1: (False, 0), 2: (False, 1), 3: (True, 1), 7: (True, 0)}


def test_a_union_has_no_inner_borders(areas):
    shared = [(1, 0), (1, 1)]
    got, composed, _ = areas({
        1: ([("outer", [(0, 0), *shared]), ("outer", [(1, 1), (0, 1), (0, 0)])], BOUNDARY),
        2: ([("outer", shared), ("outer", [(1, 1), (2, 1), (2, 0), (1, 0)])], BOUNDARY),
        3: ([("outer", square(2, 2))], BOUNDARY),
        9: ([("subarea", 1), ("subarea", 2), ("subarea", 3), ("subarea", 1), ("subarea", 77)], BOUNDARY | {"name": "City"})})
    city = composed[9]
    assert (city.name, city.admin_level, city.subareas, city.missing, round(city.area_km2, 6)) == ("City", "6", 4, 1, 3)
    assert set(composed) == {9} and len(city.way) == 2
    assert sorted(len(ring) for part in city.way for ring in part) == [5, 7]
    assert got[9].unused_ways == 0


def test_unions_at_any_depth_overlap_and_loop(areas):
    ring = [(x, y) for x in range(3) for y in range(3) if (x, y) != (1, 1)]
    relations = {i: ([("outer", square(x, y))], {"type": "multipolygon"}) for i, (x, y) in enumerate(ring, 1)}
    relations |= {
        20: ([("subarea", i) for i in range(1, 5)] + [("subarea", 30)], BOUNDARY),
        21: ([("subarea", i) for i in range(4, 9)], BOUNDARY),
        30: ([("subarea", 20), ("subarea", 21)], BOUNDARY),                                        # 20 and 30 list each other
        31: ([("outer", square(0, 0, 2)), ("subarea", 8)], BOUNDARY),                              # has an area of its own
        32: ([("subarea", 31), ("subarea", 1), ("subarea", 33)], BOUNDARY),                        # 1 lies within 31
        33: ([("outer", [(1, 1), (4, 1), (4, 4), (1, 4), (1, 1)])], BOUNDARY),                     # crosses 31
        34: ([("subarea", 99), ("outer", [(0, 0), (1, 0)])], BOUNDARY)}
    _, composed, _ = areas(relations)
    assert {i: (r.subareas, r.missing, r.area_km2 and round(r.area_km2, 6)) for i, r in composed.items()} == {
        20: (5, 0, 8), 21: (5, 0, 5), 30: (2, 0, 8), 31: (1, 0, 4), 32: (3, 0, 12), 34: (1, 1, None)}
    assert [len(part) for part in composed[30].way] == [2]  # a ring of squares has a hole


def test_unions_of_random_triangles():
    rng = random.Random(2)
    inside = outlines._within
    for _ in range(25):
        shapes = []
        for _ in range(7):
            corners = np.array([complex(rng.random(), rng.random()) * 10 for _ in range(3)])
            shapes.append(corners if outlines.signed_area(corners) > 0 else corners[::-1])
        a, b = np.concatenate(shapes), np.concatenate([np.roll(s, -1) for s in shapes])
        parts = outlines.parts_of(outlines.outline(a, b, np.ones(len(a), int)))
        for _ in range(150):
            p = complex(rng.random(), rng.random()) * 10
            found = any(inside(p, part[0]) and not any(inside(p, hole) for hole in part[1:]) for part in parts)
            assert found == any(inside(p, np.append(s, s[0])) for s in shapes)
