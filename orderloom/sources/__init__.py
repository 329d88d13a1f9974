"""Data sources and sinks: input tables, CSV, JDBC, manifests and atomic commits."""
