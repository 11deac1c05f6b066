"""mobiflow: Spark-native preparation and export of urban mobility data.

The package turns map extracts into a routable road network cut to its largest
strongly connected component, weights a city's districts by population and
enterprises, assigns junctions and trip positions to districts, and exports
vehicle trips and district boundaries as GeoJSON for map viewers.

Layout:

* ``sources``   - declared table schemas, table readers, stores and the GeoJSON sink
* ``functions`` - column expressions: projections, distances, areas, containment, time
* ``operators`` - DataFrame-to-DataFrame building blocks (trips, graph, network, regions, map import)
* ``plans``     - whole jobs over a data directory: the network preparation and the exports
* ``streaming`` - Structured Streaming jobs over a trip stream
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
