"""Data sources and sinks: Parquet and CSV files, writable tables, and file streams."""
