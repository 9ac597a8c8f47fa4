"""Structured Streaming forms of the import and of running daily totals."""
