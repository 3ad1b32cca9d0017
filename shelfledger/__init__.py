"""Retail profit and stock analytics on Apache Spark, from raw extracts to dashboard tables."""

__version__ = "0.1.0"
