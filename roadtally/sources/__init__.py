"""Readers and writers: raw files, landed tables, summaries, boundaries."""
