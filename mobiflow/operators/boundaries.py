"""Areas of map relations: what their ways enclose, or the union of the smaller areas that they list.

Joins collect each relation's lines and subareas and cancel the borders that two subareas share. Only the
outline of one area is traced in Python, from the lines that border it.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mobiflow.functions import geo
from mobiflow.operators import outlines
from mobiflow.session import checkpoint_root

# Python functions of these modules run on executors; ship them by value so
# executors need not have this package installed.
cloudpickle.register_pickle_by_value(outlines)
cloudpickle.register_pickle_by_value(sys.modules[__name__])

POINT_SQL = "struct<x:double,y:double>"
AREA_SQL = f"array<array<array<{POINT_SQL}>>>"
#: What an 'inner' way takes away outweighs any number of areas around it.
HOLE = 1 << 20


def _area(rings: list[np.ndarray]) -> list | None:
    parts = outlines.parts_of(rings)
    return [[[{"x": p.real, "y": p.imag} for p in ring.tolist()] for ring in part] for part in parts] or None


def _from_ways(rows: pd.DataFrame) -> pd.DataFrame:
    """The area of one relation from its member ways, and how many of them border nothing."""
    lines = [np.asarray(x) + 1j * np.asarray(y) for x, y in zip(rows["xs"], rows["ys"])]
    borders = []
    for role, weight in (("outer", 1), ("inner", -HOLE)):
        some = [line for line, r in zip(lines, rows["role"]) if r == role]
        if some:
            a, b = outlines.enclosed(np.concatenate([p[:-1] for p in some]), np.concatenate([p[1:] for p in some]))
            borders.append((a, b, np.full(len(a), weight)))
    rings = outlines.outline(*(np.concatenate(x) for x in zip(*borders)))
    corners = np.concatenate([np.zeros(0, complex), *rings])
    unused = sum(np.isin(line, corners).sum() < 2 for line in lines)
    return pd.DataFrame([{"relation_id": rows["relation_id"].iloc[0], "way": _area(rings), "unused_ways": int(unused)}])


def _from_borders(rows: pd.DataFrame) -> pd.DataFrame:
    """The union of areas from the borders that they don't share."""
    a, b = (rows[x].to_numpy() + 1j * rows[y].to_numpy() for x, y in (("ax", "ay"), ("bx", "by")))
    return pd.DataFrame([{"relation_id": rows["relation_id"].iloc[0], "way": _area(outlines.outline(a, b, rows["weight"].to_numpy()))}])


def enclosed_areas(nodes: DataFrame, ways: DataFrame, relations: DataFrame) -> DataFrame:
    """(relation_id, way, unused_ways): what each relation's 'outer' ways enclose, less what its 'inner' ones do.

    Ways run straight between their nodes in EPSG:3857; nodes missing from the extract are skipped. ``way`` is NULL
    where nothing is enclosed. ``unused_ways`` counts member ways that don't border the area, such as those of open rings.
    """
    members = (relations.select(F.col("id").alias("relation_id"), F.explode("members").alias("m"))
               .where((F.col("m.type") == "way") & F.col("m.role").isin("outer", "inner"))
               .select("relation_id", F.col("m.role").alias("role"), F.col("m.ref").alias("way_id")).distinct())
    wanted = ways.join(members.select(F.col("way_id").alias("id")).distinct(), "id", "left_semi")
    points = nodes.select(F.col("id").alias("node"), geo.mercator_x(F.col("lon")).alias("x"), geo.mercator_y(F.col("lat")).alias("y"))
    lines = (wanted.select(F.col("id").alias("way_id"), F.posexplode("refs").alias("pos", "node")).join(points, "node")
             .groupBy("way_id").agg(F.sort_array(F.collect_list(F.struct("pos", "x", "y"))).alias("ps")))
    return (members.join(lines, "way_id").select("relation_id", "role", F.col("ps.x").alias("xs"), F.col("ps.y").alias("ys"))
            .groupBy("relation_id").applyInPandas(_from_ways, f"relation_id long, way {AREA_SQL}, unused_ways int"))


def parts_at_any_depth(links: DataFrame, whole: DataFrame) -> DataFrame:
    """(relation_id, part): all parts of each relation in ``links`` (relation_id, part), through parts that aren't ``whole``.

    ``whole`` (relation_id) has areas of its own, so its parts don't matter. Relations that contain
    each other end the search like any others. There is one round for each level.
    """
    inner = links.join(whole, "relation_id", "left_anti").checkpoint()
    found = new = inner
    while not new.isEmpty():
        deeper = new.join(inner.select(F.col("relation_id").alias("part"), F.col("part").alias("next")), "part")
        new = (deeper.select("relation_id", F.col("next").alias("part")).distinct()
               .join(found, ["relation_id", "part"], "left_anti").checkpoint())
        found = found.unionByName(new)
    return found


def _borders(areas: DataFrame) -> DataFrame:
    """(relation_id, ax, ay, bx, by, weight): the borders of each relation's ``areas`` (relation_id, way), each once.

    A border that two areas have on different sides is left out. The sum runs before the shuffle too.
    """
    edges = F.flatten(F.flatten(F.transform("way", lambda part: F.transform(part, geo.pairs))))
    ends = areas.select("relation_id", F.explode(edges).alias("e")).select("relation_id", "e.a", "e.b")
    ahead = F.col("a") < F.col("b")
    summed = (ends.groupBy("relation_id", F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
              .agg(F.sum(F.when(ahead, 1).otherwise(-1)).alias("weight")).where(F.col("weight") != 0))
    return summed.select("relation_id", F.col("a.x").alias("ax"), F.col("a.y").alias("ay"),
                         F.col("b.x").alias("bx"), F.col("b.y").alias("by"), "weight")


def subareas(relations: DataFrame) -> DataFrame:
    """(relation_id, part): the relations that each relation lists as its subareas, once."""
    return (relations.select(F.col("id").alias("relation_id"), F.explode("members").alias("m"))
            .where((F.col("m.type") == "relation") & (F.col("m.role") == "subarea"))
            .select("relation_id", F.col("m.ref").alias("part")).distinct())


def relation_areas(nodes: DataFrame, ways: DataFrame, relations: DataFrame) -> DataFrame:
    """(relation_id, way, unused_ways) for each boundary relation, or subarea of one, that has an area or ways.

    The area is what the relation's ways enclose. If that is nothing, it is the union of its subareas at any depth.
    """
    checkpoint_root(relations.sparkSession)
    links = subareas(relations).checkpoint()
    boundary = F.col("tags")["type"] == "boundary"
    listed = relations.join(links.select(F.col("part").alias("id")).distinct(), "id", "left_semi")
    own = enclosed_areas(nodes, ways, relations.where(boundary).unionByName(listed.where(~F.coalesce(boundary, F.lit(False))))).checkpoint()
    whole = own.where("way is not null").select("relation_id", "way")
    joined = (parts_at_any_depth(links, whole.select("relation_id"))
              .join(whole.select(F.col("relation_id").alias("part"), "way"), "part").select("relation_id", "way"))
    unions = _borders(joined).groupBy("relation_id").applyInPandas(_from_borders, f"relation_id long, way {AREA_SQL}")
    both = own.select("relation_id", "way", "unused_ways").unionByName(unions.withColumn("unused_ways", F.lit(0)))
    return both.groupBy("relation_id").agg(F.first("way", ignorenulls=True).alias("way"), F.max("unused_ways").alias("unused_ways")).checkpoint()


def boundary_polygons(relations: DataFrame, areas: DataFrame) -> DataFrame:
    """Named administrative areas with ``areas`` from :func:`relation_areas`; ``way`` is NULL for one without an area."""
    tags = F.col("tags")
    named = relations.where((tags["type"] == "boundary") & tags["admin_level"].isNotNull() & tags["name"].isNotNull())
    return (named.select(F.col("id").alias("relation_id"), tags["name"].alias("name"), tags["admin_level"].alias("admin_level"))
            .join(areas, "relation_id", "left")
            .select("relation_id", "name", "admin_level", "way", F.coalesce("unused_ways", F.lit(0)).alias("unused_ways")))


def composed_boundaries(relations: DataFrame, areas: DataFrame) -> DataFrame:
    """Boundary relations that list subareas, with the number of those and of the ones without an area.

    ``areas`` comes from :func:`relation_areas`. ``area_km2`` is the planar area of ``way``.
    """
    with_area = areas.where("way is not null")
    parts = (subareas(relations).join(with_area.select(F.col("relation_id").alias("part"), F.lit(1).alias("found")), "part", "left")
             .groupBy("relation_id").agg(F.count("*").cast("int").alias("subareas"), F.count_if(F.col("found").isNull()).cast("int").alias("missing")))
    tags = F.col("tags")
    return (relations.where(tags["type"] == "boundary")
            .select(F.col("id").alias("relation_id"), tags["name"].alias("name"), tags["admin_level"].alias("admin_level"))
            .join(parts, "relation_id").join(with_area, "relation_id", "left")
            .select("relation_id", "name", "admin_level", "subareas", "missing", (geo.area_planar(F.col("way")) / 1e6).alias("area_km2"), "way"))
