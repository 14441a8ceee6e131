"""Incremental log ingestion and threat hunting with Structured Streaming."""
