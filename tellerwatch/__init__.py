"""Detect suspicious ATM activity in batch and streaming data with Spark."""

from tellerwatch.config import RuleSettings

__all__ = ["RuleSettings"]
