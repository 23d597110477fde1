"""Queries over the scraped metrics of the brokers, the Spark cluster and the file system."""
