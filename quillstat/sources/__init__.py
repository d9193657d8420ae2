"""Readers and writers: Parquet tables by name, CSV scans, ingest with quarantine."""

from quillstat.sources.tables import read_table

__all__ = ["read_table"]
