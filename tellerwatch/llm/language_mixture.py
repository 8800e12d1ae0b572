"""Estimate the languages in a text and their proportions from per-word likelihoods.

Each word is assumed to come from one language. Expectation-maximisation (EM) fits the mixture
proportions, and a language is added only if its log-likelihood gain exceeds a penalty. Likelihoods
have shape (languages, words); proportions have shape (languages, texts).
"""

import numpy as np

from tellerwatch.llm.arrays import lengths_to_offsets, row_sums, concat_ranges


def fit_proportions(
    likelihoods: np.ndarray,
    offsets: np.ndarray,
    initial_weights: np.ndarray,
    steps: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Run EM and return the proportions and log-likelihoods. Zero initial weights stay zero."""
    word_counts = np.diff(offsets)
    proportions = (initial_weights / initial_weights.sum(axis=0)).astype(np.float32)
    for _ in range(steps):
        responsibilities = likelihoods * np.repeat(proportions, word_counts, axis=1)
        responsibilities /= responsibilities.sum(axis=0)
        proportions = row_sums(
            responsibilities, offsets, np.float32
        ) / word_counts.astype(np.float32)
        # Flush negligible proportions to zero to avoid very slow arithmetic on subnormal floats.
        proportions[proportions < 1e-12] = 0
    mixture_likelihoods = (
        likelihoods * np.repeat(proportions, word_counts, axis=1)
    ).sum(axis=0)
    return proportions, row_sums(np.log(mixture_likelihoods), offsets, np.float64)


def select_languages(
    likelihoods: np.ndarray,
    offsets: np.ndarray,
    log_priors: np.ndarray,
    penalty: float,
    steps: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Greedily select each text's languages and return their proportions and a confidence.

    Selection starts with the most probable single language. The others are tried in descending
    order of their proportion in the full mixture, and each is accepted if it raises the
    log-likelihood by more than ``penalty * log(1 + word count)``. The search stops early for a
    text once even the full mixture cannot provide that gain.

    The confidence is the total posterior of the selected languages under a single-language model.
    """
    word_counts = np.diff(offsets)
    text_indices = np.arange(len(offsets) - 1)
    monolingual_loglik = row_sums(np.log(likelihoods), offsets, np.float64)
    log_joint = monolingual_loglik + log_priors[:, None]
    initial_language = log_joint.argmax(axis=0)
    best_loglik = monolingual_loglik[initial_language, text_indices]
    weights = np.zeros(monolingual_loglik.shape)
    weights[initial_language, text_indices] = 1

    full_weights, full_loglik = fit_proportions(
        likelihoods, offsets, np.ones(monolingual_loglik.shape), steps
    )
    min_gain = penalty * np.log1p(word_counts)
    for candidates in np.argsort(2 * weights - full_weights, axis=0, kind="stable")[
        :-1
    ]:
        active = np.flatnonzero(full_loglik - best_loglik > min_gain)
        if not len(active):
            break
        initial_weights = weights[:, active]
        initial_weights[candidates[active], np.arange(len(active))] = full_weights[
            candidates[active], active
        ]
        words = concat_ranges(offsets[active], word_counts[active])
        active_offsets = lengths_to_offsets(word_counts[active])
        new_weights, loglik = fit_proportions(
            likelihoods.take(words, axis=1), active_offsets, initial_weights, steps
        )
        accepted = loglik - best_loglik[active] > min_gain[active]
        weights[:, active[accepted]], best_loglik[active[accepted]] = (
            new_weights[:, accepted],
            loglik[accepted],
        )

    posterior = np.exp(log_joint - log_joint.max(axis=0))
    return weights, (posterior * (weights > 0)).sum(axis=0) / posterior.sum(axis=0)
