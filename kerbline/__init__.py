"""Spark jobs for a road-object registry: downloads, feature tables, change sets and geometry."""

__version__ = "0.1.0"
