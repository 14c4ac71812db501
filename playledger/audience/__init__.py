"""Audience analytics: listener profiles, sessionization, and listener and artist similarity."""
