"""Map files in XML: every element with its text intact, and the whole way from small hand-written maps to the network."""

import os

import pytest

from mobiflow.plans.prepare import TABLES
from mobiflow.sources.map_files import map_elements, read_map_files

AWKWARD = """<?xml version="1.0" encoding="UTF-8"?>
<osm version="0.6"><bounds minlat="1" minlon="2" maxlat="3" maxlon="4"/>
  <node id="1" version="1" lat="21.0" lon="105.80000000000001"/>
  <node id="2" version="3" lat="21.5"><tag k="name" v=" a&amp;b &lt;x> &quot;q&quot;&#10;&#9;'s' "/><tag k="e" v=""/><tag k="n"/>
    <tag k="nfd" v="Hà"/><tag k="e" v="again"/><tag k="null" v="null"/><tag v="no key"/></node>
  <node id="2" version="3" lat="21.5"/>
  <way id="5" version="2"><nd ref="1"/><nd ref="2"/><nd ref="1"/></way><way id="6"/>
  <relation id="9" version="1"><member type="way" ref="5" role=""/><member type="node" ref="1" role=" stop "/><member ref="2"/></relation>
</osm>"""


def write(folder, **files):
    for name, text in files.items():
        with open(os.path.join(folder, f"{name}.osm"), "w", encoding="utf-8") as f:
            f.write(text)
    return folder


def test_elements_come_back_to_the_character(spark, out_dir):
    rows = map_elements(*read_map_files(spark, write(out_dir, a=AWKWARD))).collect()
    found = sorted(((r.element_type, r.id, str(r.version), r.lon, r.lat, r.refs, r.members and [tuple(m) for m in r.members], r.tags) for r in rows), key=str)
    tags = {"name": " a&b <x> \"q\"\n\t's' ", "e": "", "n": None, "nfd": "Hà", "null": "null"}
    assert found[0] == ("node", 1, "1", 105.80000000000001, 21.0, None, None, {})
    assert sorted(found[1:3], key=lambda r: len(r[-1])) == [("node", 2, "3", None, 21.5, None, None, t) for t in ({}, tags)]
    assert found[3:] == [("relation", 9, "1", None, None, None, [("way", 5, ""), ("node", 1, " stop "), (None, 2, None)], {}),
                         ("way", 5, "2", None, None, [1, 2, 1], None, {}), ("way", 6, "None", None, None, [], None, {})]


def test_a_broken_file_stops_the_job(spark, out_dir):
    with pytest.raises(Exception):
        read_map_files(spark, write(out_dir, a=AWKWARD.replace('ref="1"/><nd', 'ref="one"/><nd')))[1].collect()


def element(kind, i, inside="", version=1, **attributes):
    given = "".join(f' {k}="{v}"' for k, v in attributes.items())
    return f'<{kind} id="{i}" version="{version}"{given}>{inside}</{kind}>'


def way(i, refs, version=1, **tags):
    return element("way", i, "".join(f'<nd ref="{r}"/>' for r in refs) + "".join(f'<tag k="{k}" v="{v}"/>' for k, v in tags.items()), version)


def relation(i, members, **tags):
    listed = "".join(f'<member type="{t}" ref="{r}" role="{role}"/>' for t, r, role in members)
    return element("relation", i, listed + "".join(f'<tag k="{k}" v="{v}"/>' for k, v in tags.items()))


@pytest.fixture
def town():
    """Two districts side by side. A two-way road leads from node 1 over 2 to 3; a one-way road leads from 3 out to 4."""
    corners = {11: (0, 0), 12: (1, 0), 13: (2, 0), 14: (2, 1), 15: (1, 1), 16: (0, 1)}
    roads = {1: (0.5, 0.5), 2: (1, 0.5), 3: (1.5, 0.5), 4: (1.6, 0.9)}
    nodes = [element("node", i, lon=x / 100, lat=y / 100) for i, (x, y) in (corners | roads).items()]
    ways = [way(50, [1, 2], highway="primary"), way(50, [1, 2, 3], version=2, highway="primary"), way(51, [3, 4], highway="primary", oneway="yes"),
            way(60, [12, 15]), way(61, [15, 16, 11, 12]), way(62, [12, 13, 14, 15])]
    kind = {"type": "boundary", "admin_level": "6"}
    relations = [relation(70, [("way", 60, "outer"), ("way", 61, "outer")], name="West", **kind),
                 relation(71, [("way", 60, "outer"), ("way", 62, "outer")], name="East", **kind),
                 relation(72, [("relation", 70, "subarea"), ("relation", 71, "subarea")], name="Town", **kind)]
    return nodes, ways, relations
