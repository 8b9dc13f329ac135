"""Whole jobs composed from operators: cleaning, period reports, anomaly review."""
