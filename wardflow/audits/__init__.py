"""Read-only reconciliation checks across the raw table, the topic, the archive and the views."""
