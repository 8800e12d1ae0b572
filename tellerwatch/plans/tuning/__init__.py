"""Metrics for tuning rule thresholds and allowed lateness."""
