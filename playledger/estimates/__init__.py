"""Approximate aggregations using mergeable sketches, whose size is bounded for any input."""
