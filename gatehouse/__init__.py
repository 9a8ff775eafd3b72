"""Ingest, clean, store and analyse login attempts with Apache Spark."""

__version__ = "0.1.0"
