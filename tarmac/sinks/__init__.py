"""Sinks: raw Parquet tables with bounded file counts, and compressed text archives."""
