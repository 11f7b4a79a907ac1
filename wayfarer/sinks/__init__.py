"""Connectors that write: Avro files, catalog tables under write policies, JDBC inserts, topics, counted writes."""
