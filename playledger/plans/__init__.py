"""Batch jobs that clean raw exports, build and audit the warehouse, and publish chart datasets."""
