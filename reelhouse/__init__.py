"""Snapshot ETL and content-based movie recommendations on Apache Spark."""

__version__ = "0.1.0"
