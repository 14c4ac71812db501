"""Incremental ingestion of play deliveries, without rebuilding existing tables."""
