"""Read raw tables, import and export CSV files, and publish Parquet tables."""
