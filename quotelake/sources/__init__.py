"""Data sources and sinks: input tables, CSV files, Parquet layers and the warehouse."""
