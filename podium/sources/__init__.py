"""Data sources and sinks: Parquet, CSV and log files, topics and persisted tables."""
