"""Readers and writers: raw files, keyed tables, topics and the daily archive."""
