"""Jobs that fit a model, save it under ``output`` and score with the reloaded model."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tellerwatch.config import DEFAULTS, RuleSettings
from tellerwatch.functions.times import timestamp_literal
from tellerwatch.models import anomalies, logistic, saving, scorecard, segments
from tellerwatch.operators.transactions import filter_valid_withdrawals, with_verdict
from tellerwatch.plans.inputs import (
    read_archived_withdrawals,
    is_hot_account,
    stream_topic_backlog,
)
from tellerwatch.sources.folders import ScratchSpace, materialize, resolve_output_folder
from tellerwatch.sources.tables import BatchTable, read_table, write_table
from tellerwatch.streaming.runs import Sink

log = logging.getLogger(__name__)


def fraud_score_model(
    spark: SparkSession,
    data_dir: str,
    train_until: datetime,
    *,
    output: str | None = None,
) -> DataFrame:
    """Train a fraud model on labeled cases before ``train_until`` and score all later cases.

    Also logs and saves ranking metrics for the later cases that have a verdict.
    """
    folder = resolve_output_folder(spark, output)
    verdicts = read_table(spark, data_dir, "fraud_verdicts")
    withdrawals = read_archived_withdrawals(spark, data_dir)
    is_hot = is_hot_account(spark, data_dir)
    is_train = F.col("event_time") < timestamp_literal(train_until)
    with ScratchSpace(spark) as scratch:
        cases = scratch.store(scorecard.build_cases(withdrawals, is_hot))
        model = scorecard.fit(with_verdict(cases.filter(is_train), verdicts))
        saving.save_regression(model, folder / "model")
        scored = scorecard.score(
            saving.load_regression(folder / "model"), cases.filter(~is_train)
        )
        scores = write_table(scored.drop(*scorecard.BANDS), (folder / "scores").path)

    metrics = scorecard.evaluate_scores(with_verdict(scores, verdicts))
    log.info(
        "quality on later cases: %s",
        write_table(metrics, (folder / "quality").path).first(),
    )
    return scores


def stream_model_scores(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Fit a small fraud model on the archive and score each streamed withdrawal exactly once."""
    folder = resolve_output_folder(spark, output)
    verdicts = read_table(spark, data_dir, "fraud_verdicts")
    model = logistic.fit(
        with_verdict(read_archived_withdrawals(spark, data_dir), verdicts)
    )
    if model is not None:
        saving.save_regression(model, folder / "model")
        model = saving.load_regression(folder / "model")

    messages = stream_topic_backlog(spark, data_dir)
    scored = logistic.score(model, filter_valid_withdrawals(messages.decoded())).select(
        "partition_no", "msg_offset", "transaction_id", "score"
    )
    scores_table = BatchTable(folder / "scores", scored.schema.toDDL())
    messages.run([Sink("scores", scored, scores_table)])
    return scores_table.read().drop("batch_id")


def account_segments(
    spark: SparkSession, data_dir: str, *, output: str | None = None, count: int = 6
) -> DataFrame:
    """Cluster accounts by withdrawal behavior so that thresholds can be set per segment."""
    folder = resolve_output_folder(spark, output)
    features = materialize(
        segments.build_account_features(read_archived_withdrawals(spark, data_dir))
    )
    saving.save_model_params(segments.Segmentation.fit(features, count), folder)
    return saving.load_model_params(segments.Segmentation, folder).assign(features)


def window_anomaly_scores(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    settings: RuleSettings = DEFAULTS,
) -> DataFrame:
    """Fit a baseline on account windows and score each window by its deviation from it."""
    folder = resolve_output_folder(spark, output)
    withdrawals = read_archived_withdrawals(spark, data_dir)
    features = materialize(anomalies.build_window_features(withdrawals, settings))
    saving.save_model_params(anomalies.WindowBaseline.fit(features), folder)
    scored = saving.load_model_params(anomalies.WindowBaseline, folder).score(features)
    return scored.select("account_id", "window_start", "score")
