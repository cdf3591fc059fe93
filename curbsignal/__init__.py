"""Spark jobs that link a city's service requests to its businesses and their reviews."""

__version__ = "0.1.0"
