"""Point-in-area matching as an equi-join on grid cells.

Spark has no spatial index, and a theta join would compare every point with
every area. Instead each area is cut into grid cells, and a point falls in exactly one cell. A
cell that no border passes lies wholly inside an area or outside, so its points need no further test. Any
other cell keeps just those pieces of the border that decide about its points, for the
exact closed test (boundary included, holes excluded).
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from mobiflow.functions import geo
from mobiflow.session import checkpoint_root

DEFAULT_CELL_M = 2000.0
MAX_CELLS_PER_SIDE = 256
BROADCAST_LIMIT_BYTES = 64 * 1024 * 1024
#: Rounding may put a point into the cell next to its own, by this share of a cell.
MARGIN = 1e-9


def _span(low: Column, high: Column, cell: float) -> Column:
    """The cells from ``low`` to ``high`` in one direction."""
    margin = F.lit(cell * MARGIN)
    return F.sequence(F.floor((low - margin) / F.lit(cell)).cast("long"), F.floor((high + margin) / F.lit(cell)).cast("long"))


class RegionCells(NamedTuple):
    """Cells (cell_x, cell_y, areas), their size, and whether they are few enough to broadcast."""

    cells: DataFrame
    size: float
    small: bool


def region_cells(regions: DataFrame, cell_m: float = DEFAULT_CELL_M) -> RegionCells:
    """Cells of ``regions``, which have region_id and geom (Area, EPSG:3857, may be NULL).

    ``areas`` lists the regions of a cell by region_id; ``borders`` is NULL where the whole cell is inside. The size grows so
    that no region spans more than MAX_CELLS_PER_SIDE cells per side.
    """
    checkpoint_root(regions.sparkSession)
    shapes = regions.filter(F.col("geom").isNotNull()).select("region_id", "geom", geo.area_bbox(F.col("geom")).alias("bb")).checkpoint()
    side = F.greatest(F.col("bb.maxx") - F.col("bb.minx"), F.col("bb.maxy") - F.col("bb.miny"))
    cell = max(cell_m, (shapes.agg(F.max(side)).first()[0] or 0.0) / MAX_CELLS_PER_SIDE)
    c = F.lit(cell)
    box = (shapes.filter(F.col("bb.minx").isNotNull())
           .withColumn("cell_x", F.explode(_span(F.col("bb.minx"), F.col("bb.maxx"), cell)))
           .withColumn("cell_y", F.explode(_span(F.col("bb.miny"), F.col("bb.maxy"), cell))))
    edge = F.col("e")
    passed = (shapes.select("region_id", F.explode(F.flatten(F.flatten(geo.area_borders(F.col("geom"))))).alias("e"))
              .withColumn("cell_x", F.explode(_span(F.least(edge["a"]["x"], edge["b"]["x"]), F.greatest(edge["a"]["x"], edge["b"]["x"]), cell)))
              .withColumn("cell_y", F.explode(_span(F.least(edge["a"]["y"], edge["b"]["y"]), F.greatest(edge["a"]["y"], edge["b"]["y"]), cell)))
              .select("region_id", "cell_x", "cell_y", F.lit(True).alias("passed")).distinct())
    x0, y0, margin = F.col("cell_x") * c, F.col("cell_y") * c, c * MARGIN

    def decides(e: Column) -> Column:
        """Whether a ray from a point of the cell towards larger x can meet the edge."""
        return ((F.greatest(e["a"]["y"], e["b"]["y"]) >= y0 - margin) & (F.least(e["a"]["y"], e["b"]["y"]) <= y0 + c + margin)
                & (F.greatest(e["a"]["x"], e["b"]["x"]) >= x0 - margin))

    near = F.transform(geo.area_borders(F.col("geom")), lambda part: F.transform(part, lambda ring: F.filter(ring, decides)))
    held = (box.join(passed, ["region_id", "cell_x", "cell_y"], "left")
            .filter(F.col("passed") | geo.point_in_area(x0 + c / 2, y0 + c / 2, F.col("geom")))
            .select("cell_x", "cell_y", F.struct("region_id", F.when(F.col("passed"), near).alias("borders")).alias("area"))
            .groupBy("cell_x", "cell_y").agg(F.sort_array(F.collect_list("area")).alias("areas")))
    edges = F.aggregate("areas", F.lit(0), lambda n, a: n + F.coalesce(F.size(F.flatten(F.flatten(a["borders"]))), F.lit(0)))
    size = Observation()
    stored = held.observe(size, F.sum(F.lit(64) + 32 * F.size("areas") + 48 * edges).alias("bytes")).checkpoint()
    return RegionCells(stored, cell, (size.get["bytes"] or 0) < BROADCAST_LIMIT_BYTES)


def _located(points: DataFrame, x: Column, y: Column, regions: RegionCells, how: str) -> DataFrame:
    """``points`` with ``_hits``, the ids of all regions that contain each, in order."""
    placed = (points.withColumn("_px", x).withColumn("_py", y)
              .withColumn("cell_x", F.floor(F.col("_px") / F.lit(regions.size)).cast("long"))
              .withColumn("cell_y", F.floor(F.col("_py") / F.lit(regions.size)).cast("long"))
              .join(F.broadcast(regions.cells) if regions.small else regions.cells, ["cell_x", "cell_y"], how))
    inside = F.filter("areas", lambda a: a["borders"].isNull() | geo.within_borders(F.col("_px"), F.col("_py"), a["borders"]))
    return placed.withColumn("_hits", F.transform(inside, lambda a: a["region_id"])).drop("cell_x", "cell_y", "areas", "_px", "_py")


def containing_pairs(points: DataFrame, x: Column, y: Column, regions: RegionCells) -> DataFrame:
    """Input rows paired with the ``region_id`` of every area that contains them (rows in no area are dropped)."""
    return _located(points, x, y, regions, "inner").withColumn("region_id", F.explode("_hits")).drop("_hits")


def first_region(points: DataFrame, x: Column, y: Column, regions: RegionCells, out: str = "region_id") -> DataFrame:
    """Every input row once, with the smallest region_id of the areas that contain it, or NULL.

    The points themselves aren't shuffled as long as the regions' cells are few enough to broadcast.
    """
    return _located(points, x, y, regions, "left").withColumn(out, F.try_element_at("_hits", F.lit(1))).drop("_hits")
