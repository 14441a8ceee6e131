"""Triage findings for analysts: suppression, correlation and prioritisation."""
