"""Thresholds and window settings for the detection rules."""

from dataclasses import dataclass


@dataclass(frozen=True)
class RuleSettings:
    """Detection rule settings. A rule fires only when its threshold is strictly exceeded.

    Attributes:
        max_amount: Maximum amount of a single withdrawal, in rupees.
        max_withdrawals: Maximum withdrawals per account and window.
        max_cities: Maximum distinct cities per account and window.
        max_failed_pins: Maximum failed PIN attempts per account and window.
        window_seconds: Window duration. Windows are aligned to the Unix epoch (UTC).
        lateness_seconds: How long a stream waits for late events before closing a window.
        estimate_cities: Use an approximate distinct city count instead of the exact count.
    """

    max_amount: float = 50_000.0
    max_withdrawals: int = 3
    max_cities: int = 3
    max_failed_pins: int = 3
    window_seconds: int = 300
    lateness_seconds: int = 120
    estimate_cities: bool = False

    def __post_init__(self) -> None:
        if self.window_seconds <= 0:
            raise ValueError("window_seconds must be positive")
        for name in (
            "max_withdrawals",
            "max_cities",
            "max_failed_pins",
            "lateness_seconds",
        ):
            if getattr(self, name) < 0:
                raise ValueError(f"{name} must not be negative")


DEFAULTS = RuleSettings()
