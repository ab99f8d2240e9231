"""Readers and writers: Parquet tables, CSV exports, GeoJSON boundaries, map layers."""
