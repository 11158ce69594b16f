"""Table sources and sinks: Parquet folders, JDBC databases, warehouse connectors and the snapshot store."""
