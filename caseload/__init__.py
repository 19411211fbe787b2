"""Spark jobs that transform raw disease surveillance reports into analytics-ready tables."""

__version__ = "0.1.0"
