"""Streaming ingestion, versioned Parquet tables and table maintenance on stock Apache Spark."""

__version__ = "0.1.0"
