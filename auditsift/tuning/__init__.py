"""Tune hunts against real traffic: noise analysis, threshold calibration and validation."""
