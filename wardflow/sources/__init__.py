"""Data sources and sinks: the raw table, the topic, the archive and the serving tables."""
