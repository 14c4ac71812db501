"""I/O for input tables, raw CSV exports, stored tables and working directories."""
