"""Touchline: load, validate and analyse football results and team ratings with PySpark."""

__version__ = "0.1.0"
