"""Maintenance of the transaction archive."""
