"""Test multi-probe LSH search against a brute-force baseline."""

from itertools import product

import numpy as np
import pytest

from tellerwatch.llm import jobs
from tellerwatch.llm.neighbours import VectorIndex
from tellerwatch.llm.probing import HashTables
from tellerwatch.llm.reranking import find_nearest_candidates
from tests.comparing import assert_same_rows
from tests.llm.corpus import table, with_clashing_columns
from tests.making import create_df


def make_vectors(spark, rows: list[tuple]):
    records = [{"vec_id": vec_id, "embedding": vector} for vec_id, vector in rows]
    return with_clashing_columns(
        create_df(spark, records, "vec_id bigint, embedding array<float>")
    )


def brute_force_neighbours(
    vectors: dict[int, list], query_id: int, k: int
) -> list[tuple]:
    scores = sorted(
        (float(np.linalg.norm(np.subtract(vector, vectors[query_id]))), vec_id)
        for vec_id, vector in vectors.items()
        if vec_id != query_id
    )
    return [
        (query_id, rank, vec_id, score)
        for rank, (score, vec_id) in enumerate(scores[:k], 1)
    ]


def test_sample_search_has_exact_scores_and_high_recall(spark, sample_dir):
    vectors = {
        row["vec_id"]: row["embedding"] for row in table(sample_dir, "embeddings")
    }
    query_ids = range(0, len(vectors), 100)
    all_pairs = [
        row
        for query_id in query_ids
        for row in brute_force_neighbours(vectors, query_id, len(vectors))
    ]
    ground_truth = {
        (query_id, vec_id): (rank, score) for query_id, rank, vec_id, score in all_pairs
    }
    result_df = jobs.nearest_embeddings(spark, sample_dir)
    assert [dtype for _, dtype in result_df.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "double",
    ]
    actual = sorted(result_df.collect())
    assert [row[:2] for row in actual] == [row[:2] for row in all_pairs if row[1] <= 10]
    assert actual == sorted(actual, key=lambda row: (row.query_id, row.score))
    true_ranks, scores = zip(
        *(ground_truth[row.query_id, row.vec_id] for row in actual)
    )
    assert [row.score for row in actual] == pytest.approx(scores, rel=1e-12)
    assert np.mean(np.array(true_ranks) <= 10) >= 0.9


def test_clustered_search_prunes_candidates_and_breaks_ties_by_id(spark):
    rng = np.random.default_rng(0)
    matrix = np.repeat(rng.normal(size=(60, 16)), 25, axis=0) + rng.normal(
        0, 0.1, (1500, 16)
    )
    matrix[1000:] = matrix[1000]
    df = make_vectors(spark, list(enumerate(matrix.tolist())))
    index = VectorIndex.fit(df, 5, block_rows=200)
    assert (
        index.measure_recall(df.filter("vec_id < 1000 AND vec_id % 20 = 0"), 5) >= 0.9
    )
    probe_hits = (
        index.tables.probe_sequences(matrix[:1])
        == index.tables.buckets(matrix)[:, :, None]
    )
    assert probe_hits.any(axis=(1, 2)).mean() < 0.1
    actual = sorted(index.search(df.filter("vec_id >= 1005"), 5).collect())
    expected = [
        (query_id, n + 1, 1000 + n, 0.0)
        for query_id in range(1005, 1500)
        for n in range(5)
    ]
    assert list(map(tuple, actual)) == expected


def test_search_returns_top_k_candidates_across_hash_tables(spark):
    matrix = (
        np.random.default_rng(1).normal(size=(600, 8)).astype(np.float32).astype(float)
    )
    df = make_vectors(spark, list(enumerate(matrix.tolist()))).select(
        "vec_id", "embedding"
    )
    tables = HashTables.draw(8, 3, 5, 3.0, probes=4)
    actual = (
        VectorIndex(df, len(matrix), tables, block_rows=100).search(df, 3).collect()
    )
    expected = []
    for query_id, probes in enumerate(tables.probe_sequences(matrix)):
        hit_ids = np.flatnonzero(
            (probes == tables.buckets(matrix)[:, :, None]).any(axis=(1, 2))
        )
        candidate_ids = hit_ids.tolist() if len(hit_ids) > 3 else range(len(matrix))
        expected += brute_force_neighbours(
            {vec_id: matrix[vec_id] for vec_id in candidate_ids}, query_id, 3
        )
    assert_same_rows(map(tuple, actual), expected)


def test_search_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(
    spark,
):
    vectors = {0: [1.0, 0.0], 1: [1.0, 1.0], 2: [1.0, -1.0], 3: [2.0**120, 0.5]}
    invalid = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [np.nan, 1.0],
        [1.0, -np.inf],
        [1.0, 2.0, 3.0],
    ]
    duplicates = [(1, [1.0, 1.0]), (1, [5.0, 5.0]), (None, [1.0, 0.0])]
    df = make_vectors(spark, [*vectors.items(), *enumerate(invalid, 10), *duplicates])
    actual = VectorIndex.fit(df, 10).search(df, 10).collect()
    assert_same_rows(
        map(tuple, actual),
        [row for n in vectors for row in brute_force_neighbours(vectors, n, 10)],
    )


def test_empty_input_returns_no_neighbours(spark):
    df = make_vectors(spark, [])
    assert VectorIndex.fit(df, 10).search(df, 10).count() == 0


def test_probe_sequence_covers_all_adjacent_buckets_in_cost_order():
    tables = HashTables.draw(4, 1, 3, 1.0, probes=27)
    vector = np.array([[0.3, -1.0, 2.0, 0.5]])
    projection = tables.directions[0] @ vector[0] + tables.shifts[0]
    slots = np.floor(projection).astype(np.int64)
    offsets = projection % 1
    perturbations = np.array(list(product((-1, 0, 1), repeat=3)))
    costs = (
        (perturbations < 0) * offsets**2 + (perturbations > 0) * (1 - offsets) ** 2
    ).sum(axis=1)
    expected = ((slots + perturbations) * tables.weights[0]).sum(axis=1)[
        np.argsort(costs)
    ]
    assert tables.probe_sequences(vector)[0, 0].tolist() == expected.tolist()


@pytest.mark.parametrize(
    "centre, spread", [(0, 1), (1e8, 1), (1, 1e-9), (1e155, 1e150), (1, 0)]
)
def test_reranking_matches_brute_force_despite_dot_product_rounding(centre, spread):
    rng = np.random.default_rng(2)
    vectors = centre + spread * rng.integers(-2, 3, (400, 6)).astype(float)
    queries = vectors[:30]
    ids = rng.permutation(400)
    candidate_mask = rng.random((30, 400)) < 0.5
    candidate_mask[0] = False
    scores = np.sqrt(np.square(vectors - queries[:, None]).sum(axis=2))
    bounds = np.where(np.arange(30) % 2, np.sort(scores)[:, 6], np.inf)
    within_bounds = candidate_mask & (scores <= bounds[:, None])
    expected = [
        (row, vec_id, score)
        for row, mask in enumerate(within_bounds)
        for score, vec_id in sorted(zip(scores[row, mask], ids[mask]))[:5]
    ]
    assert (
        list(
            zip(
                *find_nearest_candidates(
                    queries, vectors, ids, candidate_mask, bounds, 5
                )
            )
        )
        == expected
    )
