"""Structured Streaming jobs: the detector and the monitors that run alongside it."""
