"""Sync curated tables from overlapping operational feeds using Spark."""

__version__ = "0.1.0"
