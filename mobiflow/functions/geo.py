"""Geometry as column expressions over nested Point / Line / Area columns.

Everything here is a built-in Spark expression (arithmetic and higher-order
array functions), so it runs inside the JVM next to the scan with no Python
round trip.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sphere radius of web Mercator (EPSG:3857), the WGS84 semi-major axis, in metres.
WEB_MERCATOR_RADIUS_M = 6378137.0
# Mean Earth radius used for great-circle (haversine) lengths, in metres.
MEAN_EARTH_RADIUS_M = 6371008.8


def mercator_x(lon: Column) -> Column:
    return F.lit(WEB_MERCATOR_RADIUS_M) * F.radians(lon)


def mercator_y(lat: Column) -> Column:
    return F.lit(WEB_MERCATOR_RADIUS_M) * F.log(F.tan(F.lit(math.pi / 4) + F.radians(lat) / 2))


def lon_from_x(x: Column) -> Column:
    return F.degrees(x / F.lit(WEB_MERCATOR_RADIUS_M))


def lat_from_y(y: Column) -> Column:
    return F.degrees(F.atan(F.sinh(y / F.lit(WEB_MERCATOR_RADIUS_M))))


def point_to_mercator(p: Column) -> Column:
    """Point in lon/lat degrees to EPSG:3857 metres; a NULL point stays NULL."""
    return F.when(p.isNotNull(), F.struct(mercator_x(p["x"]).alias("x"), mercator_y(p["y"]).alias("y")))


def point_to_lonlat(p: Column) -> Column:
    """Point in EPSG:3857 metres to lon/lat degrees; a NULL point stays NULL."""
    return F.when(p.isNotNull(), F.struct(lon_from_x(p["x"]).alias("x"), lat_from_y(p["y"]).alias("y")))


def line_to_mercator(line: Column) -> Column:
    return F.transform(line, point_to_mercator)


def area_to_lonlat(area: Column) -> Column:
    return F.transform(area, lambda part: F.transform(part, lambda ring: F.transform(ring, point_to_lonlat)))


def pairs(arr: Column) -> Column:
    """Consecutive element pairs of an array as array<struct<a, b>> (empty below two elements)."""
    n = F.greatest(F.size(arr) - 1, F.lit(0))
    return F.zip_with(F.slice(arr, F.lit(1), n), F.slice(arr, F.lit(2), n),
                      lambda a, b: F.struct(a.alias("a"), b.alias("b")))


def planar_distance(a: Column, b: Column) -> Column:
    """Straight-line distance between two points with x and y fields (projected units)."""
    dx = b["x"] - a["x"]
    dy = b["y"] - a["y"]
    return F.sqrt(dx * dx + dy * dy)


def haversine_m(a: Column, b: Column) -> Column:
    """Great-circle metres between two lon/lat points (fields x = lon, y = lat)."""
    lat1, lat2 = F.radians(a["y"]), F.radians(b["y"])
    dlat = lat2 - lat1
    dlon = F.radians(b["x"]) - F.radians(a["x"])
    h = F.pow(F.sin(dlat / 2), 2) + F.cos(lat1) * F.cos(lat2) * F.pow(F.sin(dlon / 2), 2)
    return F.lit(2 * MEAN_EARTH_RADIUS_M) * F.asin(F.sqrt(F.least(h, F.lit(1.0))))


def sum_array(arr: Column) -> Column:
    """Left-to-right sum of a numeric array; 0.0 for an empty array."""
    return F.aggregate(arr, F.lit(0.0), lambda acc, v: acc + v)


def line_length_planar(points: Column) -> Column:
    return sum_array(F.transform(pairs(points), lambda e: planar_distance(e["a"], e["b"])))


def line_length_haversine(points: Column) -> Column:
    return sum_array(F.transform(pairs(points), lambda e: haversine_m(e["a"], e["b"])))


def ring_area(ring: Column) -> Column:
    """Unsigned planar area of a closed ring (shoelace formula), relative to its first point."""
    o = F.element_at(ring, 1)
    terms = F.transform(pairs(ring), lambda e: (e["a"]["x"] - o["x"]) * (e["b"]["y"] - o["y"])
                        - (e["b"]["x"] - o["x"]) * (e["a"]["y"] - o["y"]))
    return F.abs(sum_array(terms)) / 2


def area_planar(area: Column) -> Column:
    """Planar area of an Area: per part, shell minus holes; summed over parts."""
    def part_area(part: Column) -> Column:
        holes = F.slice(part, F.lit(2), F.greatest(F.size(part) - 1, F.lit(0)))
        return F.when(F.size(part) > 0, ring_area(F.element_at(part, 1))).otherwise(F.lit(0.0)) \
            - sum_array(F.transform(holes, ring_area))
    return sum_array(F.transform(area, part_area))


def area_points(area: Column) -> Column:
    """All points of an Area as one array."""
    return F.flatten(F.flatten(area))


def area_bbox(area: Column) -> Column:
    """struct<minx, miny, maxx, maxy> of an Area (NULL fields for NULL or empty areas)."""
    pts = area_points(area)
    xs, ys = pts["x"], pts["y"]
    return F.struct(F.array_min(xs).alias("minx"), F.array_min(ys).alias("miny"),
                    F.array_max(xs).alias("maxx"), F.array_max(ys).alias("maxy"))


def area_borders(area: Column) -> Column:
    """Parts, rings and edges (struct<a, b>) of an Area; an open ring is closed with its first point."""
    def edges(ring: Column) -> Column:
        first = F.try_element_at(ring, F.lit(1))
        return pairs(F.when(F.try_element_at(ring, F.lit(-1)) == first, ring).otherwise(F.concat(ring, F.array(first))))
    return F.transform(area, lambda part: F.transform(part, edges))


def _probe(edges: Column, px: Column, py: Column) -> Column:
    """struct<crossings:int, touches:boolean> of a point against the edges of one ring.

    crossings counts the edges crossed by a ray from the point towards +x
    (tested with cross products, no division); touches is true when the point
    lies on an edge.
    """
    def step(acc: Column, e: Column) -> Column:
        ax, ay, bx, by = e["a"]["x"], e["a"]["y"], e["b"]["x"], e["b"]["y"]
        cross = (bx - ax) * (py - ay) - (px - ax) * (by - ay)
        straddles = (ay > py) != (by > py)
        crosses = straddles & (cross != 0) & ((cross > 0) == (by > ay))
        on_edge = (cross == 0) & (px >= F.least(ax, bx)) & (px <= F.greatest(ax, bx)) \
            & (py >= F.least(ay, by)) & (py <= F.greatest(ay, by))
        return F.struct((acc["crossings"] + F.when(crosses, 1).otherwise(0)).alias("crossings"),
                        (acc["touches"] | F.coalesce(on_edge, F.lit(False))).alias("touches"))

    return F.aggregate(edges, F.struct(F.lit(0).alias("crossings"), F.lit(False).alias("touches")), step)


def within_borders(px: Column, py: Column, borders: Column) -> Column:
    """Closed containment: inside a part's shell and not strictly inside one of its holes, or on any edge.

    ``borders`` is that of :func:`area_borders`, or those of its edges that a ray from the point towards +x can meet.
    """
    def in_part(part: Column) -> Column:
        probes = F.transform(part, lambda ring: _probe(ring, px, py))
        shell = F.element_at(probes, 1)
        holes = F.slice(probes, F.lit(2), F.greatest(F.size(probes) - 1, F.lit(0)))
        on_boundary = F.exists(probes, lambda p: p["touches"])
        in_shell = (shell["crossings"] % 2) == 1
        in_hole = F.exists(holes, lambda h: ((h["crossings"] % 2) == 1) & ~h["touches"])
        return F.when(F.size(part) == 0, F.lit(False)).otherwise(on_boundary | (in_shell & ~in_hole))

    return F.coalesce(F.exists(borders, in_part), F.lit(False))


def point_in_area(px: Column, py: Column, area: Column) -> Column:
    """Closed containment in an Area. A NULL area contains nothing."""
    return within_borders(px, py, area_borders(area))
