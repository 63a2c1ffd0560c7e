"""Spark jobs that load, validate, seed, maintain and analyse data for a live-streaming service."""

__version__ = "0.1.0"
