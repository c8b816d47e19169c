"""Batch and streaming e-commerce clickstream analytics with PySpark."""

__version__ = "0.1.0"
