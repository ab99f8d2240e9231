"""Structured Streaming jobs that keep the clean tables and counts current as rows arrive."""
