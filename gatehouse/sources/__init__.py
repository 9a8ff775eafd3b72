"""Login data sources: Parquet tables, CSV exports and message topics."""
