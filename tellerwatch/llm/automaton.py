"""An n-gram model as a weighted automaton with failure arcs (Allauzen, Mohri and Roark 2003).

Each state is a context seen in training. It has an arc for each word observed after that context,
and a failure arc that backs off by dropping the oldest word. The root has an arc for every word.

Smoothing is hierarchical Dirichlet (MacKay and Peto 1995):
``P(w | h) = (c(hw) + m P(w | h')) / (c(h) + m)``, so the failure arc has weight ``m / (c(h) + m)``.
The root uses add-one smoothing, with one pseudocount reserved for out-of-vocabulary words. These
weights depend only on the counts of an n-gram and its context, so the subgraph reachable from a
set of texts can be built exactly without building the full automaton.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd

ROOT_STATE = 0

# End-of-text token. It also serves as the start context for the next text.
END_TOKEN_ID = 0

_LANE_TOKENS = 128


class Ngrams(NamedTuple):
    """The distinct n-grams of one order. Prefixes and suffixes are indices into the (n-1)-grams.

    Attributes:
        counts: Training count of each n-gram. A count of 0 produces no arc, except for unigrams.
        words: Last word id of each n-gram. Unigrams are ordered by word id.
        contexts: Prefix of each n-gram (all but its last word).
        tails: Suffix of each n-gram (all but its first word).
    """

    counts: np.ndarray
    words: np.ndarray
    contexts: np.ndarray
    tails: np.ndarray


def add_one_smoothing(
    counts: np.ndarray, num_tokens: int, vocab_size: int
) -> np.ndarray:
    """Return unigram probabilities with add-one (Laplace) smoothing."""
    return (counts + 1) / (num_tokens + vocab_size + 1)


@dataclass(frozen=True)
class BackoffAutomaton:
    """A backoff n-gram automaton with log10 weights and arcs keyed by ``state * words + word``."""

    order: int
    words: int
    arcs: pd.Index
    arc_weights: np.ndarray
    arc_targets: np.ndarray
    failure_weights: np.ndarray
    failure_targets: np.ndarray

    @classmethod
    def of(
        cls,
        ngrams: Sequence[Ngrams],
        num_tokens: int,
        vocab_size: int,
        prior_tokens: float,
    ) -> BackoffAutomaton:
        """Build from n-grams of orders 1 to n. ``prior_tokens`` is the Dirichlet strength ``m``."""
        num_words = len(ngrams[0].words)
        start_state = 1 + END_TOKEN_ID if len(ngrams) > 1 else ROOT_STATE
        keys, weights, targets = [], [], []
        failure_weights = [np.zeros(1)]
        failure_targets = [np.array([ROOT_STATE])]
        lower_order_states = np.array([ROOT_STATE])
        next_state_id = 1
        for order_index, (counts, last_words, contexts, suffixes) in enumerate(ngrams):
            if order_index == 0:
                probs = add_one_smoothing(counts, num_tokens, vocab_size)
            else:
                context_counts = ngrams[order_index - 1].counts[contexts]
                probs = (counts + prior_tokens * probs[suffixes]) / (
                    context_counts + prior_tokens
                )
            states = lower_order_states[suffixes]
            if order_index < len(ngrams) - 1:
                failure_weights.append(np.log10(prior_tokens / (counts + prior_tokens)))
                failure_targets.append(states)
                states = np.where(
                    counts > 0, next_state_id + np.arange(len(counts)), states
                )
                next_state_id += len(counts)
            arc_indices = np.flatnonzero((counts > 0) | (order_index == 0))
            keys.append(
                lower_order_states[contexts[arc_indices]] * num_words
                + last_words[arc_indices]
            )
            weights.append(np.log10(probs[arc_indices]))
            targets.append(
                np.where(last_words == END_TOKEN_ID, start_state, states)[arc_indices]
            )
            lower_order_states = states
        arc_arrays = map(
            np.concatenate, (weights, targets, failure_weights, failure_targets)
        )
        return cls(len(ngrams), num_words, pd.Index(np.concatenate(keys)), *arc_arrays)

    def step(
        self, states: np.ndarray, word_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Advance each state by one word, following failure arcs until an arc matches."""
        states, weights = states.copy(), np.zeros(len(states))
        pending = np.arange(len(states))
        while len(pending):
            arcs = self.arcs.get_indexer(
                states[pending] * self.words + word_ids[pending]
            )
            matched = pending[arcs >= 0]
            pending = pending[arcs < 0]
            arcs = arcs[arcs >= 0]
            weights[matched] += self.arc_weights[arcs]
            states[matched] = self.arc_targets[arcs]
            weights[pending] += self.failure_weights[states[pending]]
            states[pending] = self.failure_targets[states[pending]]
        return states, weights

    def traverse(self, token_ids: np.ndarray) -> np.ndarray:
        """Return the log-probability of each token in concatenated texts, scored left to right.

        The input is split into lanes that are processed in lockstep. A state depends on at most
        ``order - 1`` words, so each lane first reads that many preceding tokens to reach the same
        state as a sequential traversal.
        """
        overlap = self.order - 1
        num_lanes = -(-len(token_ids) // _LANE_TOKENS)
        padded = np.full(overlap + num_lanes * _LANE_TOKENS, END_TOKEN_ID)
        padded[overlap : overlap + len(token_ids)] = token_ids
        states = np.full(num_lanes, ROOT_STATE)
        weights = np.empty((overlap + _LANE_TOKENS, num_lanes))
        for pos in range(overlap + _LANE_TOKENS):
            states, weights[pos] = self.step(
                states, padded[pos::_LANE_TOKENS][:num_lanes]
            )
        return weights[overlap:].T.ravel()[: len(token_ids)]
