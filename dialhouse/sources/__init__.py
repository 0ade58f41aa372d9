"""Data sources: landing folders, partitioned Parquet folders, catalog tables and snapshots."""
