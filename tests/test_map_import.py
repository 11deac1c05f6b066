import pytest

from mobiflow.operators import osm


@pytest.fixture
def roads(spark):
    """Routable pieces of ways given as (id, refs, tags), over nodes 1 to 5 in a row along the equator."""
    nodes = spark.createDataFrame([(i, i / 1000, 0.0) for i in range(1, 6)], "id long, lon double, lat double")
    classes = spark.createDataFrame([(1, "highway", "primary", 1.5, 36.0), (2, "highway", "path", 3.0, 18.0)],
                                    "tag_id int, tag_key string, tag_value string, priority double, maxspeed double")

    def make(rows):
        ways = spark.createDataFrame(rows, "id long, refs array<long>, tags map<string,string>")
        return sorted(osm.routable_ways(nodes, ways, classes).collect(), key=lambda r: (r.osm_id, r.piece))
    return make


def test_pieces_have_ends_geometry_and_own_keys(roads):
    found = roads([(10, [1, 2, 3], {"highway": "primary", "name": "Long"}), (11, [2, 4], {"highway": "path"}), (12, [4, 5], {})])
    assert [(r.osm_id, r.piece, r.name, r.source, r.target, r.source_osm, r.target_osm, r.priority) for r in found] == [
        (10, 1, "Long", 1, 2, 1, 2, 1.5), (10, 2, "Long", 2, 3, 2, 3, 1.5), (11, 1, None, 2, 4, 2, 4, 3.0)]
    assert [(p.x, p.y) for p in found[2].the_geom] == [(0.002, 0.0), (0.004, 0.0)]
    assert len({r.gid for r in found}) == 3


@pytest.mark.parametrize("tags, one_way, signs", [
    ({}, 0, (1, 1)), ({"oneway": "yes"}, 1, (1, -1)), ({"oneway": "-1"}, -1, (-1, 1)), ({"oneway": "no"}, 2, (1, 1)),
    ({"junction": "roundabout"}, 1, (1, -1)), ({"junction": "roundabout", "oneway": "no"}, 2, (1, 1)), ({"oneway": "YES"}, 0, (1, 1))])
def test_direction(roads, tags, one_way, signs):
    row, = roads([(10, [1, 2], {"highway": "primary"} | tags)])
    # A thousandth of a degree is 111.195 m, which takes 11.1195 s at 36 km/h.
    assert row.one_way == one_way
    assert (row.cost_s, row.reverse_cost_s) == pytest.approx([11.1195 * s for s in signs], abs=1e-3)


def test_speed(roads):
    stated = ["50", "30 mph", "62.5", "signals", "0", "0 mph", "-5", "30mph", "50\n", "", None]
    found = roads([(i, [1, 2], {"highway": "path", "maxspeed": s}) for i, s in enumerate(stated)])
    assert [r.maxspeed_forward for r in found] == pytest.approx([50, 48.28032, 62.5] + [18] * 8)
    assert [r.maxspeed_backward for r in found] == [r.maxspeed_forward for r in found]
