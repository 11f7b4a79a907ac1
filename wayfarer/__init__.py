"""Batch and streaming jobs for hotel-search records on Spark DataFrames, SQL and Structured Streaming."""
