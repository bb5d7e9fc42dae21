"""Readers and writers: Parquet tables, CSV roster exports, CSV sinks and JSON records."""
