"""Cleaning, warehousing, auditing and analysis of music playback logs on Apache Spark."""

__version__ = "0.1.0"
