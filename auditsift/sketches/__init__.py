"""Approximate aggregations using bounded-size sketches for low-cost monitoring."""
