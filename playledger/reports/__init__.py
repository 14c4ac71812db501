"""Listening reports: the eight chart datasets, the findings drawn from them, and time trends."""
