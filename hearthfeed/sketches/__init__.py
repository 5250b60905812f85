"""Approximate aggregations using mergeable sketches, whose size does not grow with the data."""
