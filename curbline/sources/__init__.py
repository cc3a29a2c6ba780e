"""Data sources: Parquet tables, CSV exports, SQL views and in-memory values."""
