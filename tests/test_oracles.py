"""Jobs compared with reference SQL run by DuckDB over the same Parquet tables."""

import pytest

from mobiflow.plans import network, osm, regions, trips
from tests.helpers import assert_same_rows, duckdb_rows, spark_rows

CASES = [
    (trips.trip_bounds, trips.TRIP_BOUNDS_SQL),
    (trips.trips_within_day, trips.TRIPS_WITHIN_DAY_SQL),
    (trips.trip_instants, trips.TRIP_INSTANTS_SQL),
    (trips.trip_points, trips.TRIP_POINTS_SQL),
    (trips.trip_summary, trips.TRIP_SUMMARY_SQL),
    (trips.daily_trip_counts, trips.DAILY_TRIP_COUNTS_SQL),
    (trips.trips_crossing_midnight, trips.TRIPS_CROSSING_MIDNIGHT_SQL),
    (trips.dedupe_trips, trips.DEDUPE_TRIPS_SQL),
    (trips.trip_lengths, trips.TRIP_LENGTHS_SQL),
    (trips.trip_gaps, trips.TRIP_GAPS_SQL),
    (trips.vehicle_day_summary, trips.VEHICLE_DAY_SUMMARY_SQL),
    (trips.top_vehicles_by_distance, trips.TOP_VEHICLES_BY_DISTANCE_SQL),
    (trips.trip_heatmap, trips.TRIP_HEATMAP_SQL),
    (trips.busiest_cells, trips.BUSIEST_CELLS_SQL),
    (trips.validate_trips, trips.VALIDATE_TRIPS_SQL),
    (network.directed_arcs, network.DIRECTED_ARCS_SQL),
    (network.node_degree, network.NODE_DEGREE_SQL),
    (network.road_segments_projected, network.ROAD_SEGMENTS_PROJECTED_SQL),
    (network.key_violations, network.KEY_VIOLATIONS_SQL),
    (network.input_schema_check, network.INPUT_SCHEMA_CHECK_SQL),
    (regions.district_polygon_matches, regions.DISTRICT_POLYGON_MATCHES_SQL),
    (regions.load_district_stats, regions.LOAD_DISTRICT_STATS_SQL),
    (regions.district_share_totals, regions.DISTRICT_SHARE_TOTALS_SQL),
    (regions.region_draw_intervals, regions.REGION_DRAW_INTERVALS_SQL),
    (regions.polygon_validity, regions.POLYGON_VALIDITY_SQL),
    (osm.osm_latest_nodes, osm.OSM_LATEST_NODES_SQL),
    (osm.osm_latest_ways, osm.OSM_LATEST_WAYS_SQL),
    (osm.osm_latest_relations, osm.OSM_LATEST_RELATIONS_SQL),
    (osm.osm_highway_counts, osm.OSM_HIGHWAY_COUNTS_SQL),
    (osm.osm_missing_refs, osm.OSM_MISSING_REFS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_job_matches_reference_sql(spark, data_root, job, sql, scale):
    data_dir = f"{data_root}/{scale}"
    assert_same_rows(spark_rows(job(spark, data_dir)), duckdb_rows(data_dir, sql))
