"""Data sinks: write-once outputs, export formats, keyed tables and the write service."""
