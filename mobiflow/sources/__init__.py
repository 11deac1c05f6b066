"""Table schemas, readers and writers, stores and the GeoJSON sink."""
