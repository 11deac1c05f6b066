"""Declared schemas of the input tables and the shared geometry types.

Geometry is held in plain nested columns so that every spatial operation stays
a built-in expression:

* Point   = struct<x:double, y:double>
* Line    = array<Point>
* Area    = array<array<array<Point>>>  (parts, rings, points; rings closed, shell first)
* Instant = struct<t:timestamp, x:double, y:double>
* Tags    = map<string, string>
"""

from __future__ import annotations

from pyspark.sql import types as T

POINT = T.StructType([T.StructField("x", T.DoubleType()), T.StructField("y", T.DoubleType())])
LINE = T.ArrayType(POINT)
AREA = T.ArrayType(T.ArrayType(T.ArrayType(POINT)))
INSTANT = T.StructType([T.StructField("t", T.TimestampType()),
                        T.StructField("x", T.DoubleType()),
                        T.StructField("y", T.DoubleType())])
TRIP = T.ArrayType(INSTANT)
TAGS = T.MapType(T.StringType(), T.StringType())
MEMBER = T.StructType([T.StructField("type", T.StringType()),
                       T.StructField("ref", T.LongType()),
                       T.StructField("role", T.StringType())])


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


L, I, D, S = T.LongType(), T.IntegerType(), T.DoubleType(), T.StringType()

ROAD_WAYS = _schema(
    ("gid", L), ("name", S), ("osm_id", L), ("tag_id", I), ("length_m", D),
    ("source", L), ("target", L), ("source_osm", L), ("target_osm", L),
    ("cost_s", D), ("reverse_cost_s", D), ("one_way", I),
    ("maxspeed_forward", D), ("maxspeed_backward", D), ("priority", D), ("the_geom", LINE))

ROAD_VERTICES = _schema(("id", L), ("osm_id", L), ("the_geom", POINT))

ROAD_CLASSES = _schema(("tag_id", I), ("tag_key", S), ("tag_value", S), ("priority", D), ("maxspeed", D))

DISTRICT_STATS = _schema(
    ("municipality_id", I), ("municipality_name", S), ("population", I), ("perc_pop", D),
    ("pop_density_km2", I), ("no_enterp", I), ("perc_enterp", D))

MAP_POLYGONS = _schema(
    ("osm_id", L), ("name", S), ("admin_level", S), ("boundary", S), ("building", S),
    ("landuse", S), ("way", AREA))

TRIPS = _schema(("trip_id", L), ("vehicle_id", L), ("day", T.DateType()), ("seq_no", I), ("trip", TRIP))

OSM_NODES = _schema(("id", L), ("version", I), ("lon", D), ("lat", D), ("tags", TAGS))
OSM_WAYS = _schema(("id", L), ("version", I), ("refs", T.ArrayType(L)), ("tags", TAGS))
OSM_RELATIONS = _schema(("id", L), ("version", I), ("members", T.ArrayType(MEMBER)), ("tags", TAGS))

DECLARED: dict[str, T.StructType] = {
    "road_ways": ROAD_WAYS,
    "road_vertices": ROAD_VERTICES,
    "road_classes": ROAD_CLASSES,
    "district_stats": DISTRICT_STATS,
    "map_polygons": MAP_POLYGONS,
    "trips": TRIPS,
    "osm_nodes": OSM_NODES,
    "osm_ways": OSM_WAYS,
    "osm_relations": OSM_RELATIONS,
}

# Columns a job cannot do without; a NULL in one of them is a rule break.
REQUIRED_COLUMNS: dict[str, tuple[str, ...]] = {
    "road_ways": ("gid", "source", "target", "length_m", "reverse_cost_s", "the_geom"),
    "road_vertices": ("id", "the_geom"),
    "map_polygons": ("way",),
    "district_stats": ("municipality_id", "municipality_name"),
    "trips": ("trip_id", "vehicle_id", "trip"),
}
