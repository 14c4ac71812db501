"""Data quality checks for missing, duplicate, inconsistent or malformed raw data."""
