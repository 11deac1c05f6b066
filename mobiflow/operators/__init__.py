"""DataFrame-to-DataFrame operators: trips, road graph, network, regions, map import."""
