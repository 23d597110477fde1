"""Executor-side steps of near-duplicate detection: computing MinHash sketches and comparing rows within a tile."""
