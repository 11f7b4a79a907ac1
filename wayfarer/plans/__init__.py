"""Queries over stored tables, each a function of (spark, tables_dir), and end-to-end jobs."""
