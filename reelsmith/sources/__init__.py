"""Data sources and sinks: tables, files, raw deliveries, Parquet directories and databases."""
