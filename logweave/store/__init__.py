"""Stored tables: the shard tables, dead letters, the raw archive and their housekeeping."""
