"""Batch and streaming analytics for a business-review site, built on PySpark."""

__version__ = "0.1.0"
