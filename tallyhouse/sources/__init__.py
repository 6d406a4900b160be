"""Data sources and sinks: Parquet datasets and tables, file drops, databases and Kafka topics."""
