"""Ingestion, retention and analytics for real-estate listing feeds on Apache Spark."""

__version__ = "0.1.0"
