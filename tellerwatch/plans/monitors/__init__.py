"""Streaming monitors that run alongside the detector."""
