"""Tests for the corpus operators. All texts, addresses and notices are synthetic test data."""
