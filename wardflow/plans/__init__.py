"""Batch jobs that move admissions from the raw table through the archive to the serving tables."""
