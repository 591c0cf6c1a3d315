"""Readers for Parquet tables, CSV exports and JSON document dumps."""
