"""Districts: statistics, boundaries, home and work distributions, and assignments to districts.

The statistics table has one row per district, so it stays small whatever the
size of the map or the trips; the map polygons and trips are the large inputs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from mobiflow.functions import geo, timefn
from mobiflow.operators import spatial, trips as trip_ops
from mobiflow.operators.ranking import row_number_within

STAT_COLUMNS = ["municipality_id", "municipality_name", "population", "perc_pop", "pop_density_km2", "no_enterp",
                "perc_enterp"]
REGION_COLUMNS = ["region_id", "priority", "weight", "prob", "cumul_prob", "geom"]


def load_district_stats(stats: DataFrame) -> DataFrame:
    """Statistics with a ``valid`` flag: keys present and unique, counts non-negative, shares in [0, 1]."""
    ids = stats.groupBy("municipality_id").agg(F.count("*").alias("_id_n"))
    names = stats.groupBy("municipality_name").agg(F.count("*").alias("_name_n"))
    j = stats.join(ids, "municipality_id", "left").join(names, "municipality_name", "left")

    def share_ok(c: str) -> Column:
        return F.col(c).isNotNull() & (F.col(c) >= 0) & (F.col(c) <= 1)

    valid = (F.col("municipality_id").isNotNull() & F.col("municipality_name").isNotNull()
             & (F.col("_id_n") == 1) & (F.col("_name_n") == 1)
             & (F.col("population") >= 0) & (F.col("pop_density_km2") >= 0) & (F.col("no_enterp") >= 0)
             & share_ok("perc_pop") & share_ok("perc_enterp"))
    return j.select(*STAT_COLUMNS, F.coalesce(valid, F.lit(False)).alias("valid"))


def named_polygons(stats: DataFrame, polygons: DataFrame) -> DataFrame:
    """Map polygons whose name equals a district name exactly, with their planar area."""
    names = stats.select(F.col("municipality_name").alias("name")).filter(F.col("name").isNotNull()).distinct()
    return (polygons.join(names, "name", "left_semi")
            .select("name", "way", geo.area_planar(F.col("way")).alias("area")))


def chosen_polygons(stats: DataFrame, polygons: DataFrame) -> DataFrame:
    """Per district name: number of exact-name polygons and the largest one (ties: any)."""
    return (named_polygons(stats, polygons).groupBy("name")
            .agg(F.count("*").alias("matches"), F.max_by("way", "area").alias("way"),
                 F.max("area").alias("chosen_area")))


def municipalities(stats: DataFrame, polygons: DataFrame) -> DataFrame:
    chosen = chosen_polygons(stats, polygons).select(F.col("name").alias("municipality_name"),
                                                     F.col("way").alias("municipality_geo"))
    return stats.join(chosen, "municipality_name", "left").select(*STAT_COLUMNS, "municipality_geo")


def district_polygon_matches(stats: DataFrame, polygons: DataFrame) -> DataFrame:
    chosen = chosen_polygons(stats, polygons).withColumnRenamed("name", "municipality_name")
    return (stats.join(chosen, "municipality_name", "left")
            .select("municipality_id", "municipality_name",
                    F.coalesce("matches", F.lit(0)).cast("long").alias("matches"), "chosen_area"))


def _regions(munis: DataFrame, weight: str, share: str) -> DataFrame:
    # one row per district: a whole-table window over a table of district size
    running = Window.orderBy("municipality_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return munis.select(
        F.col("municipality_id").alias("region_id"), F.col("municipality_id").alias("priority"),
        F.col(weight).alias("weight"), F.col(share).alias("prob"),
        F.sum(F.coalesce(F.col(share), F.lit(0.0))).over(running).alias("cumul_prob"),
        F.col("municipality_geo").alias("geom"))


def home_regions(munis: DataFrame) -> DataFrame:
    return _regions(munis, "population", "perc_pop")


def work_regions(munis: DataFrame) -> DataFrame:
    return _regions(munis, "no_enterp", "perc_enterp")


def region_draw_intervals(home: DataFrame, work: DataFrame) -> DataFrame:
    w = Window.orderBy("region_id")

    def intervals(regions: DataFrame, kind: str) -> DataFrame:
        return regions.select(F.lit(kind).alias("kind"), "region_id",
                              F.coalesce(F.lag("cumul_prob").over(w), F.lit(0.0)).alias("lower"),
                              F.col("cumul_prob").alias("upper"), "geom")
    both = intervals(home, "home").unionByName(intervals(work, "work"))
    drawable = F.coalesce((F.col("upper") > F.col("lower")) & F.col("geom").isNotNull(), F.lit(False))
    return both.select("kind", "region_id", "lower", "upper", drawable.alias("drawable"))


def district_share_totals(stats: DataFrame) -> DataFrame:
    def totals(kind: str, weight: str, share: str) -> DataFrame:
        total = stats.agg(F.count("*").alias("districts"), F.sum(weight).cast("long").alias("total_weight"),
                          F.sum(share).alias("total_prob"))
        everything = Window.partitionBy()
        gap = F.abs(F.col(share) - F.col(weight) / F.sum(weight).over(everything))
        worst = stats.select(gap.alias("gap")).agg(F.max("gap").alias("max_share_gap"))
        return (total.withColumn("_k", F.lit(1)).join(worst.withColumn("_k", F.lit(1)), "_k")
                .select(F.lit(kind).alias("kind"), "districts", "total_weight", "total_prob", "max_share_gap"))
    return totals("home", "population", "perc_pop").unionByName(totals("work", "no_enterp", "perc_enterp"))


def district_boundaries_lonlat(munis: DataFrame) -> DataFrame:
    return munis.select("municipality_id", geo.area_to_lonlat(F.col("municipality_geo")).alias("geo"))


def _geojson_coordinates(area: Column) -> Column:
    lonlat = F.transform(area, lambda part: F.transform(
        part, lambda ring: F.transform(ring, lambda p: F.array(geo.lon_from_x(p["x"]), geo.lat_from_y(p["y"])))))
    polygon = F.element_at(lonlat, 1).cast("variant")
    return F.when(F.size(area) == 1, polygon).otherwise(lonlat.cast("variant"))


def municipality_feature(munis: DataFrame) -> Column:
    geo_col = F.col("municipality_geo")
    geometry = F.when(geo_col.isNotNull(), F.struct(
        F.when(F.size(geo_col) == 1, F.lit("Polygon")).otherwise(F.lit("MultiPolygon")).alias("type"),
        _geojson_coordinates(geo_col).alias("coordinates")))
    feature = F.struct(
        F.lit("Feature").alias("type"),
        F.struct(F.col("municipality_name").alias("MunicipalityName"), F.col("population").alias("Population"),
                 F.col("pop_density_km2").alias("PopDensityKm2")).alias("properties"),
        geometry.alias("geometry"))
    return F.to_json(feature, {"ignoreNullFields": "false"})


def municipality_features(munis: DataFrame) -> DataFrame:
    return munis.select("municipality_id", municipality_feature(munis).alias("feature"))


def region_nodes(nodes: DataFrame, regions: DataFrame) -> DataFrame:
    """Each junction paired with every region whose area contains it, boundary included."""
    return spatial.containing_pairs(nodes.select("node_id", "osm_id", "geom"), F.col("geom.x"), F.col("geom.y"),
                                    spatial.region_cells(regions)).select("node_id", "osm_id", "geom", "region_id")


def with_cumulated_share(pairs: DataFrame, regions: DataFrame) -> DataFrame:
    """Pairs of junctions and regions with the region's ``cumul_prob``."""
    return pairs.join(regions.select("region_id", "cumul_prob"), "region_id").select(*pairs.columns, "cumul_prob")


def nodes_per_district(munis: DataFrame, home_nodes: DataFrame) -> DataFrame:
    counts = home_nodes.groupBy(F.col("region_id").alias("municipality_id")).agg(
        F.countDistinct("node_id").alias("nodes"))
    return (munis.join(counts, "municipality_id", "left")
            .select("municipality_id", "municipality_name", F.col("municipality_geo").isNotNull().alias("has_geometry"),
                    F.coalesce("nodes", F.lit(0)).cast("long").alias("nodes")))


def unassigned_nodes(nodes: DataFrame, home_nodes: DataFrame) -> DataFrame:
    return nodes.join(home_nodes.select("node_id"), "node_id", "left_anti").select("node_id", "osm_id", "geom")


def district_node_density(munis: DataFrame, per_district: DataFrame) -> DataFrame:
    m = munis.filter(F.col("municipality_geo").isNotNull()).select(
        "municipality_id", (geo.area_planar(F.col("municipality_geo")) / 1e6).alias("area_km2"))
    j = m.join(per_district.select("municipality_id", "nodes"), "municipality_id", "left") \
        .withColumn("nodes", F.coalesce("nodes", F.lit(0)).cast("long"))
    return j.select("municipality_id", "area_km2", "nodes",
                    F.when(F.col("area_km2") != 0, F.col("nodes") / F.col("area_km2")).alias("nodes_per_km2"))


def chosen_nodes(draws: DataFrame, intervals: DataFrame, nodes: DataFrame, kind: str) -> DataFrame:
    """(draw_id, region, node) that each row of ``draws`` (draw_id, u_region, u_node) selects; both may be null.

    ``intervals`` has one row for each district, ``nodes`` the (region_id, node_id) pairs to choose from.
    """
    inside = lambda u: (u >= 0) & (u < 1)
    regions = F.broadcast(intervals.where(F.col("kind") == kind).select("region_id", "lower", "upper"))
    u = F.col("u_region")
    placed = draws.join(regions, inside(u) & (u >= F.col("lower")) & (u < F.col("upper")), "left")
    numbered = row_number_within(nodes.select("region_id", "node_id").distinct(), ["region_id"], ["node_id"], "number")
    sizes = F.broadcast(numbered.groupBy("region_id").agg(F.max("number").alias("n")))
    wanted = placed.join(sizes, "region_id", "left").withColumn(
        "number", F.when(inside(F.col("u_node")), F.floor(F.col("u_node") * F.col("n")) + 1))
    return wanted.join(numbered, ["region_id", "number"], "left").select(
        "draw_id", F.col("region_id").alias("region"), F.col("node_id").alias("node"))


def trip_origin_districts(deduped: DataFrame, regions: DataFrame) -> DataFrame:
    """Smallest home region containing the first and the last instant of each trip row."""
    first, last = F.element_at("trip", 1), F.element_at("trip", -1)
    ends = trip_ops.with_trip(deduped).select("trip_id", "vehicle_id", *[p[c].alias(f"{n}{c}") for n, p in (("o", first), ("d", last)) for c in "xy"])
    areas = spatial.region_cells(regions)
    starts = spatial.first_region(ends, F.col("ox"), F.col("oy"), areas, "origin_region")
    return (spatial.first_region(starts, F.col("dx"), F.col("dy"), areas, "destination_region")
            .select("trip_id", "vehicle_id", "origin_region", "destination_region"))


def district_od_matrix(origins: DataFrame) -> DataFrame:
    return (origins.groupBy("origin_region", "destination_region")
            .agg(F.count("*").alias("trips"), F.countDistinct("vehicle_id").alias("vehicles")))


def district_hourly_presence(deduped: DataFrame, regions: DataFrame, zone: str = "UTC") -> DataFrame:
    """Positions and distinct vehicles per (smallest containing district, local hour)."""
    inst = trip_ops.trip_instants(deduped).filter(F.col("t").isNotNull()).select("vehicle_id", "t", "x", "y")
    placed = spatial.first_region(inst, F.col("x"), F.col("y"), spatial.region_cells(regions)).filter(F.col("region_id").isNotNull())
    return (placed.groupBy("region_id", timefn.local_hour(F.col("t"), zone).alias("hour"))
            .agg(F.count("*").alias("positions"), F.countDistinct("vehicle_id").alias("vehicles")))


def polygon_validity(polygons: DataFrame) -> DataFrame:
    """Map polygon rows unusable for containment: NULL or empty areas, empty parts, or bad rings.

    A ring is bad with fewer than four points, a NULL point, or different first and last points.
    """
    way = F.col("way")
    rings = F.flatten(way)

    def bad(ring: Column) -> Column:
        open_ring = F.coalesce(F.element_at(ring, 1) != F.element_at(ring, -1), F.lit(True))
        return (F.size(ring) < 4) | F.exists(ring, lambda p: p.isNull()) | open_ring

    counted = polygons.select(
        "osm_id", "name", way.isNull().alias("null_way"),
        F.coalesce(F.size(way), F.lit(0)).cast("int").alias("parts"),
        F.coalesce(F.size(rings), F.lit(0)).cast("int").alias("rings"),
        F.coalesce(F.size(F.filter(rings, bad)), F.lit(0)).cast("int").alias("bad_rings"),
        F.coalesce(F.exists(way, lambda part: F.size(part) == 0), F.lit(False)).alias("empty_part"))
    broken = F.col("null_way") | (F.col("parts") == 0) | F.col("empty_part") | (F.col("bad_rings") > 0)
    return counted.filter(broken).select("osm_id", "name", "parts", "rings", "bad_rings")
