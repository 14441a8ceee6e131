"""Detect log visibility gaps: trail outages, late-arriving events and accounts with no logs."""
