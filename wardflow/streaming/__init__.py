"""Structured Streaming jobs for the event topic. Each takes a streaming DataFrame and returns a running query."""
