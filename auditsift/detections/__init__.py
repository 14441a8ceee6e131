"""Multi-day and cross-account detections that the daily hunts don't cover."""
