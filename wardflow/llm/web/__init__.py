"""Executor-side web page processing: HTML parsing, page alignment and WARC serialization."""
