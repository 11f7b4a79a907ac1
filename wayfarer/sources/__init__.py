"""Connectors that read: Parquet tables, Avro files, JDBC queries and id ranges, message and topic streams."""
