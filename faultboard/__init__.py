"""Spark jobs for fault reporting and analytics on production lines."""

__version__ = "0.1.0"
