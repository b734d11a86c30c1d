"""Reading and writing tables: Parquet and CSV scans, typed ingest, window storage."""
