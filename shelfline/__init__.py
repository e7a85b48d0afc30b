"""Daily retail sales analytics on Spark: feed loading, enrichment, staging, marts, checks and reports."""

__version__ = "0.1.0"
