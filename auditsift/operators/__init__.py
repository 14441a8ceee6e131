"""Generic DataFrame operators, independent of the audit log schema.

Each handles data skew, keeping tasks small when a single key accounts for a large share of the rows.
"""
