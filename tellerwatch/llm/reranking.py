"""Exact Euclidean reranking of the candidates retrieved for a block of queries.

One matrix product estimates all distances in the block. Exact distances are computed only for
pairs that cannot be pruned after allowing for rounding error. The result is the same as scoring
every candidate exactly, and a pair's score does not depend on which block it appears in.
"""

import numpy as np

from tellerwatch.llm.arrays import lengths_to_offsets, get_positions_in_row

# Duplicate vectors all tie, so a shortlist can be long. Score it in batches of this many pairs.
_PAIR_BATCH_SIZE = 4096


def find_nearest_candidates(
    queries: np.ndarray,
    points: np.ndarray,
    ids: np.ndarray,
    met: np.ndarray,
    bounds: np.ndarray,
    k: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the query index, point id and distance of each query's ``k`` nearest candidates.

    ``met`` is the candidate mask, shape (queries, points). Candidates beyond the query's distance
    bound are excluded, and ties go to the smaller id.
    """
    rows, columns = np.divmod(
        np.flatnonzero(_shortlist_candidates(queries, points, met, bounds, k)), len(ids)
    )
    distances = np.empty(len(rows))
    for start in range(0, len(rows), _PAIR_BATCH_SIZE):
        batch = slice(start, start + _PAIR_BATCH_SIZE)
        distances[batch] = np.sqrt(
            np.square(points[columns[batch]] - queries[rows[batch]]).sum(axis=1)
        )
    order = np.lexsort((ids[columns], distances, rows))
    top_k = order[get_positions_in_row(lengths_to_offsets(np.bincount(rows))) < k]
    top_k = top_k[distances[top_k] <= bounds[rows[top_k]]]
    return rows[top_k], ids[columns[top_k]], distances[top_k]


@np.errstate(over="ignore", invalid="ignore")
def _shortlist_candidates(
    queries: np.ndarray, points: np.ndarray, met: np.ndarray, bounds: np.ndarray, k: int
) -> np.ndarray:
    """Flag candidates that may be in bounds and in the top ``k``. Overflow never prunes one."""
    query_sq_norms, point_sq_norms = (
        np.einsum("ij,ij->i", x, x) for x in (queries, points)
    )
    relative_error = 4 * (points.shape[1] + 4) * np.finfo(float).eps
    tolerance = relative_error * (4 * (query_sq_norms + point_sq_norms.max(initial=0)))

    # Squared distances minus the query's squared norm, which does not affect order within a row.
    estimates = (-2 * queries) @ points.T
    estimates += point_sq_norms
    shortlist = met & ~(
        estimates
        > (bounds**2 * (1 + relative_error) - query_sq_norms + tolerance)[:, None]
    )

    rows_over_k = np.flatnonzero(np.count_nonzero(shortlist, axis=1) > k)
    if len(rows_over_k):
        masked_estimates = np.where(
            shortlist[rows_over_k], estimates[rows_over_k], np.inf
        )
        kth_estimate = np.partition(masked_estimates, k - 1, axis=1)[:, k - 1]
        shortlist[rows_over_k] &= ~(
            masked_estimates > (kth_estimate + tolerance[rows_over_k])[:, None]
        )
    return shortlist
