"""Readers and writers for the edit log, catalog, term counts, views and results."""
