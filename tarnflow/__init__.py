"""Batch and streaming jobs for a customer data lake, built on Spark's DataFrame API."""

__version__ = "0.1.0"
