"""Intermediate hunt steps, exposed as standalone views.

Use them to debug why a hunt did or didn't flag an event, or as starting points for a new hunt.
"""
