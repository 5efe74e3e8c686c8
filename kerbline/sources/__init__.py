"""Data sources: stored tables, landed pages, saved documents and the read service."""
