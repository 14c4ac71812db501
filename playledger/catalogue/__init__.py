"""Catalogue analytics: play enrichment, coverage, actual track lengths and release impact."""
