"""Spark jobs that process a bike fleet's position reports, from raw feed ingestion to the map."""

__version__ = "0.1.0"
