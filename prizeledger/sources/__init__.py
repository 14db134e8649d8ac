"""I/O for Parquet tables, stored JSON responses, CSV files and shared folders."""
