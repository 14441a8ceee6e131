"""Pipelines: the daily hunt run, backfill, raw logs to reports, and ad hoc SQL."""
