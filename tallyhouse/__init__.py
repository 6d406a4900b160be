"""E-commerce analytics on Apache Spark: ingestion, cleaning, data marts, data quality checks and reports."""

__version__ = "0.1.0"
