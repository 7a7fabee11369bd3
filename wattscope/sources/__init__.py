"""Readers and sinks: the Parquet tables, delivered reading files, CSV files bound by header name."""
