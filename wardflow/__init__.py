"""Batch and streaming analytics for hospital admission records, built on PySpark."""
