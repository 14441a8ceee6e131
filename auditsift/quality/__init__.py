"""Data quality checks on the logs: file integrity, and validation of the record contents that hunts rely on."""
