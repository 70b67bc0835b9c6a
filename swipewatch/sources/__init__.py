"""Data sources and sinks: Parquet tables, JSON Lines folders and Kafka topics."""
