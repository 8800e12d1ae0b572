"""Validate models against NumPy reference implementations and held-out labels."""

from datetime import datetime

import numpy as np
import pytest

from tellerwatch.models.segments import FEATURES
from tellerwatch.plans.examples import jobs as examples
from tellerwatch.plans.scoring import jobs
from tests.awkward import make_edge_case_tables
from tests.comparing import assert_same_rows, collect_sorted_rows, select
from tests.making import make_message, transaction, write_tables

SCORING_START_TIME = datetime(2025, 3, 8)
SCORED_TRANSACTIONS_SQL = f"""SELECT transaction_id, min(event_time) AS first FROM withdrawals
    GROUP BY ALL HAVING first >= '{SCORING_START_TIME}'"""
STREAM_FEATURES = (
    "ln(1 + greatest(amount, 0)) / 10, failed::INT, (hour(event_time) < 6)::INT, 1"
)


def test_holdout_auc_meets_threshold_and_metrics_are_saved(spark, sample_dir, output):
    scored_rows = collect_sorted_rows(
        examples.fraud_score_model(spark, sample_dir, output=output)
    )
    assert_same_rows(
        [row[:2] for row in scored_rows], select(sample_dir, SCORED_TRANSACTIONS_SQL)
    )
    labels_by_id = dict(select(sample_dir, "FROM fraud_verdicts"))
    fraud_scores, non_fraud_scores = (
        np.array(
            [
                score
                for transaction_id, _, score in scored_rows
                if labels_by_id.get(transaction_id) is label
            ]
        )
        for label in (True, False)
    )
    roc_auc = np.mean(np.sign(fraud_scores[:, None] - non_fraud_scores) + 1) / 2
    assert roc_auc >= 0.8
    metrics = spark.read.parquet(f"{output}/quality").first()
    assert (metrics.frauds, metrics.roc_auc) == (
        len(fraud_scores),
        pytest.approx(roc_auc),
    )


def test_scores_have_no_future_data_or_label_leakage(spark, awkward_dir, tmp_path):
    before = collect_sorted_rows(examples.fraud_score_model(spark, awkward_dir))
    assert_same_rows(
        [row[:2] for row in before], select(awkward_dir, SCORED_TRANSACTIONS_SQL)
    )
    assert all(0 <= score <= 1 for _, _, score in before)

    tables = make_edge_case_tables()
    scored_ids = {row[0] for row in before}
    for verdict in tables["fraud_verdicts"]:
        if verdict["transaction_id"] in scored_ids:
            verdict["is_fraud"] = not verdict["is_fraud"]
    cutoff = datetime(2025, 3, 9, 5, 35)
    future_overrides = {
        "txn_time": f"{cutoff}.001",
        "amount": 9e4,
        "pin_status": "FAILED",
    }
    tables["bank_transactions"] += [
        row | future_overrides for row in tables["bank_transactions"]
    ]
    after = collect_sorted_rows(
        examples.fraud_score_model(spark, write_tables(tmp_path, **tables))
    )
    assert [row for row in after if row[1] <= cutoff] == [
        row for row in before if row[1] <= cutoff
    ]


@pytest.mark.parametrize("data_dir", ["sample", "awkward"], indirect=True)
def test_stream_scores_match_reference_logistic_regression(spark, data_dir):
    training_query = f"""SELECT {STREAM_FEATURES}, is_fraud::INT FROM withdrawals
        JOIN fraud_verdicts USING (transaction_id)
        WHERE isfinite(amount) AND is_fraud IS NOT NULL"""
    training_data = np.array(select(data_dir, training_query))
    features = training_data[:, :-1]
    labels = training_data[:, -1]
    weights, penalty = np.zeros(4), np.diag([0.001, 0.001, 0.001, 0])
    for _ in range(50):
        probabilities = 1 / (1 + np.exp(-features @ weights))
        gradient = (
            features.T @ (probabilities - labels) / len(labels) + penalty @ weights
        )
        hessian = (features.T * probabilities * (1 - probabilities)) @ features / len(
            labels
        ) + penalty
        weights -= np.linalg.solve(hessian, gradient)

    scoring_query = f"""SELECT partition_no, msg_offset, {STREAM_FEATURES}
        FROM topic_withdrawals WHERE isfinite(amount)"""
    expected = {
        row[:2]: 1 / (1 + np.exp(-weights @ row[2:]))
        for row in select(data_dir, scoring_query)
    }
    rows = jobs.stream_model_scores(spark, data_dir).collect()
    assert len(rows) == len(expected)
    assert {row[:2]: row.score for row in rows} == pytest.approx(expected, rel=1e-6)


def test_single_class_training_gives_null_scores_and_restart_is_idempotent(
    spark, tmp_path, output
):
    input_dir = write_tables(
        tmp_path / "data",
        bank_transactions=[transaction()],
        fraud_verdicts=[{"transaction_id": "T0", "is_fraud": True}],
        topic_messages=[make_message(transaction(), 5)],
    )
    for _ in range(2):
        assert collect_sorted_rows(
            jobs.stream_model_scores(spark, input_dir, output=output)
        ) == [(0, 5, "T0", None)]


@pytest.mark.parametrize("data_dir", ["sample", "awkward"], indirect=True)
def test_segments_are_compact_and_deterministic(spark, data_dir):
    accounts_df = jobs.account_segments(spark, data_dir)
    query = """SELECT account_id, ln(1 + count(*)),
        ln(1 + coalesce(avg(amount) FILTER (amount > 0 AND isfinite(amount)), 0)),
        ln(1 + count(DISTINCT city)), avg(failed::INT) FROM withdrawals GROUP BY account_id"""
    assert_same_rows(
        collect_sorted_rows(accounts_df.drop("segment")), select(data_dir, query)
    )

    matrix = np.array(accounts_df.select(*FEATURES, "segment").collect())
    points = matrix[:, :-1] / matrix[:, :-1].std(axis=0)
    segments = matrix[:, -1]
    segment_ids, assignments = np.unique(segments, return_inverse=True)
    centroids = np.array(
        [points[segments == segment_id].mean(axis=0) for segment_id in segment_ids]
    )
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert set(segment_ids) <= set(range(6))
    assert np.mean(squared_distances.argmin(axis=1) == assignments) >= 0.95
    assert ((points - centroids[assignments]) ** 2).sum() <= (
        (points - points.mean(axis=0)) ** 2
    ).sum() / 2

    rerun_df = jobs.account_segments(spark, data_dir)
    assert collect_sorted_rows(rerun_df.drop(*FEATURES)) == collect_sorted_rows(
        accounts_df.drop(*FEATURES)
    )


@pytest.mark.parametrize("data_dir", ["sample", "awkward"], indirect=True)
def test_anomaly_scores_are_squared_mahalanobis_distances(spark, data_dir):
    query = """SELECT account_id, window_start, count(*), count(DISTINCT city),
        count_if(failed), coalesce(sum(amount) FILTER (amount > 0 AND isfinite(amount)), 0)
        FROM withdrawals GROUP BY ALL"""
    windows = select(data_dir, query)
    features = np.log1p([row[2:] for row in windows])
    centered = features - features.mean(axis=0)
    scores = (centered @ np.linalg.inv(np.cov(features.T, bias=True)) * centered).sum(
        axis=1
    )
    expected = [(*row[:2], score) for row, score in zip(windows, scores)]
    assert_same_rows(
        collect_sorted_rows(jobs.window_anomaly_scores(spark, data_dir)), expected
    )


def test_identical_accounts_share_a_segment_and_have_null_anomaly_scores(
    spark, tmp_path
):
    records = [transaction(account_id=account_id) for account_id in "ABC"]
    input_dir = write_tables(tmp_path, bank_transactions=records)
    assert (
        collect_sorted_rows(jobs.account_segments(spark, input_dir).select("segment"))
        == [(0,)] * 3
    )
    assert (
        collect_sorted_rows(
            jobs.window_anomaly_scores(spark, input_dir).select("score")
        )
        == [(None,)] * 3
    )


@pytest.mark.parametrize(
    "job",
    [
        examples.fraud_score_model,
        jobs.stream_model_scores,
        jobs.account_segments,
        jobs.window_anomaly_scores,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, job):
    assert job(spark, empty_dir).count() == 0
