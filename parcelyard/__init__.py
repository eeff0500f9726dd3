"""Spark jobs that turn a parcel carrier's raw extracts into bronze, silver and gold tables."""

__version__ = "0.1.0"
