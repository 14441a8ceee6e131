"""Readers for delivered log files and stored tables."""
