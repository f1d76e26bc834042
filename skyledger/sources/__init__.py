"""Readers: stored tables, landed documents, files with their metadata, CSV."""
