"""Deficit round-robin over token queues, in closed form so that a task can start at any window.

Each window is filled by visiting the queues in turn. A queue is credited with its share of the
remaining capacity, emits the whole tokens its credit covers, and carries the fraction over to the
next window. Its cumulative output is therefore the floor of its share of all capacity offered to
it so far. The deficits at any window depend only on the window index, so partitions line up
exactly without coordination.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np

# Fixed-point scale for weights, chosen so that all products fit in 64-bit integers.
_PARTS = 1 << 30


@dataclass(frozen=True)
class RoundRobinSchedule:
    """A schedule for queues of known length, listed in the order they are exhausted.

    This order redistributes an exhausted queue's capacity proportionally among the others, so
    every window except the last is full.

    Attributes:
        queues: The original index of each queue in the caller's input.
        tokens: The number of tokens in each queue.
        weights: The target proportion of each queue, as an integer.
        window: The window size in tokens.
    """

    queues: tuple[int, ...]
    tokens: tuple[int, ...]
    weights: tuple[int, ...]
    window: int

    @classmethod
    def of(
        cls, token_counts: Sequence[int], proportions: Sequence[float], window_size: int
    ) -> RoundRobinSchedule:
        total = sum(proportions) or 1
        weights = [max(1, round(_PARTS * share / total)) for share in proportions]
        order = sorted(
            range(len(token_counts)),
            key=lambda i: Fraction(token_counts[i], weights[i]),
        )
        return cls(
            tuple(order),
            tuple(token_counts[i] for i in order),
            tuple(weights[i] for i in order),
            window_size,
        )

    def turns(
        self, queue: int, start: int, stop: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Compute the turns in which the queue emits its tokens in the range ``[start, stop)``.

        Returns each turn's window index, its starting offset in the queue, and its offset in the
        window. A turn is empty while the queue's credit is below one token.
        """
        windows = np.arange(
            self._window_of(queue, start), self._window_of(queue, stop - 1) + 2
        )
        emitted, emitted_by_preceding = self._served(queue, windows)
        return windows[:-1], emitted[:-1], np.diff(emitted_by_preceding)

    def _window_of(self, queue: int, offset: int) -> int:
        windows = range(sum(self.tokens) // self.window + 1)
        return (
            bisect_right(windows, offset, key=lambda i: self._served(queue, i)[0]) - 1
        )

    def _served(self, queue: int, num_windows: np.ndarray | int) -> tuple:
        """Count tokens emitted in ``num_windows`` by this queue and by all preceding queues."""
        minimum = np.minimum if isinstance(num_windows, np.ndarray) else min
        total_emitted = minimum(num_windows * self.window, sum(self.tokens))
        capacity = total_emitted
        remaining_weight = sum(self.weights)
        for queue_id, token_count, weight in zip(
            self.queues, self.tokens, self.weights
        ):
            rounds, remainder = divmod(capacity, remaining_weight)
            emitted = minimum(
                rounds * weight + remainder * weight // remaining_weight, token_count
            )
            if queue_id == queue:
                return emitted, total_emitted - capacity
            capacity = capacity - emitted
            remaining_weight = remaining_weight - weight
        raise KeyError(queue)
