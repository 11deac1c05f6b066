"""The network preparation job: seven tables computed from the four inputs and published together.

The inputs can be tables, or a map extract from which the job first makes them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mobiflow.operators import boundaries, graph, osm
from mobiflow.operators import network as net
from mobiflow.operators import regions as reg
from mobiflow.plans.common import load, work_dir
from mobiflow.sources.map_files import read_map_files
from mobiflow.sources.schemas import DECLARED
from mobiflow.sources.stores import TableSet
from mobiflow.sources.tables import table_path

TABLES = ["nodes", "road_segments", "municipalities", "home_regions", "work_regions", "home_nodes", "work_nodes"]


def build_network(ways: DataFrame, vertices: DataFrame, polygons: DataFrame, stats: DataFrame,
                  check: bool = True) -> dict[str, DataFrame]:
    """The seven output tables. With ``check`` the key checks and the map-id check run first
    and raise instead of producing tables."""
    if check:
        net.assert_keys(net.key_violations(ways, vertices, stats))
    labels = graph.strong_components(graph.directed_arcs(ways), graph.road_vertex_ids(ways))
    nodes = net.network_nodes(net.kept_vertices(ways, vertices, labels)).checkpoint()
    segments = net.road_segments(net.road_segments_projected(ways), nodes, check=check)
    munis = reg.municipalities(stats, polygons).checkpoint()
    home = reg.home_regions(munis)
    work = reg.work_regions(munis)
    # people live and work in the same districts, so junctions are matched with areas once
    placed = reg.region_nodes(nodes, home).checkpoint()
    return {
        "nodes": nodes,
        "road_segments": segments,
        "municipalities": munis,
        "home_regions": home,
        "work_regions": work,
        "home_nodes": reg.with_cumulated_share(placed, home),
        "work_nodes": placed,
    }


def prepare_network(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the preparation and publish its tables under ``out_dir``; returns (table_name, row_count)
    as read back from the published version."""
    inputs = {n: load(spark, data_dir, n, verify=True)
              for n in ("road_ways", "road_vertices", "map_polygons", "district_stats")}
    tables = build_network(inputs["road_ways"], inputs["road_vertices"], inputs["map_polygons"],
                           inputs["district_stats"])
    store = TableSet(spark, out_dir or work_dir(spark, "network"))
    store.publish(tables)
    out = None
    for name in TABLES:
        part = store.read(name).agg(F.count("*").alias("row_count")).select(F.lit(name).alias("table_name"),
                                                                           "row_count")
        out = part if out is None else out.unionByName(part)
    return out


def network_inputs(nodes: DataFrame, ways: DataFrame, relations: DataFrame, classes: DataFrame) -> dict[str, DataFrame]:
    """The preparation's map tables, from the current elements of a map extract.

    Map node ids serve as vertex keys. The polygons are the areas of boundary relations, whose ids are
    negative there, as usual for relations among ways.
    """
    roads = osm.routable_ways(nodes, ways, classes)
    vertices = osm.topology_vertices(roads, nodes)
    tags = F.col("tags")
    areas = boundaries.relation_areas(nodes, ways, relations).where("way is not null").select(F.col("relation_id").alias("id"), "way")
    polygons = relations.where(tags["type"] == "boundary").join(areas, "id").select(
        (-F.col("id")).alias("osm_id"), tags["name"].alias("name"), tags["admin_level"].alias("admin_level"), tags["boundary"].alias("boundary"),
        tags["building"].alias("building"), tags["landuse"].alias("landuse"), "way")
    return {"road_ways": roads,
            "road_vertices": vertices.select(F.col("osm_id").alias("id"), "osm_id", F.struct(F.col("lon").alias("x"), F.col("lat").alias("y")).alias("the_geom")),
            "map_polygons": polygons}


def prepare_from_map(spark: SparkSession, map_files: str | list[str], classes: DataFrame, stats: DataFrame,
                     out_dir: str | None = None) -> DataFrame:
    """Run :func:`prepare_network` on map files in XML, with the road classes and district statistics given.

    An element that several files hold counts once, in its newest version. The elements and the tables made
    of them are written to the shared work folder first, because the preparation reads them many times.
    """
    folder = work_dir(spark, "map-import")

    def stored(name: str, table: DataFrame) -> DataFrame:
        if name in DECLARED:
            table = table.select(*DECLARED[name].names)
        table.write.parquet(table_path(folder, name))
        return load(spark, folder, name)

    nodes, ways, relations = read_map_files(spark, map_files)
    current = [stored("osm_nodes", osm.latest_nodes(nodes)), stored("osm_ways", osm.latest_ways(ways)),
               stored("osm_relations", osm.latest_relations(relations))]
    for name, table in (network_inputs(*current, classes) | {"district_stats": stats}).items():
        stored(name, table)
    return prepare_network(spark, folder, out_dir)
