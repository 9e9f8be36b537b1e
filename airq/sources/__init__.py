"""Declared-schema readers, keyed parquet tables and CSV export."""
