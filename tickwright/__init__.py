"""Batch and streaming analytics for price ticks on Apache Spark."""

__version__ = "0.1.0"
