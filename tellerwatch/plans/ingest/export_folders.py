"""Jobs that process a folder of branch export files."""

from pyspark.sql import DataFrame, SparkSession

from tellerwatch.config import DEFAULTS, RuleSettings
from tellerwatch.operators.alerts import ALERT_KEY_COLUMNS
from tellerwatch.operators.rules import RULES, alert_measure
from tellerwatch.operators.transactions import is_withdrawal
from tellerwatch.sources.exports import read_exports, stream_exports
from tellerwatch.sources.folders import resolve_output_folder
from tellerwatch.sources.tables import write_table
from tellerwatch.streaming.recounts import run_with_recompute
from tellerwatch.streaming.runs import Backlog, LiveSource


def load_export_folder(
    spark: SparkSession, path: str, *, output: str | None = None
) -> DataFrame:
    """Load the valid records from all export files into a typed transaction table.

    Each load overwrites the table, so reruns do not create duplicates.
    """
    return write_table(read_exports(spark, path), output)


def watch_export_folder(
    spark: SparkSession,
    path: str,
    *,
    output: str | None = None,
    follow: bool = False,
    settings: RuleSettings = DEFAULTS,
) -> DataFrame:
    """Run the rules across export files, processing each file once, and return the current alerts.

    Late-arriving files are always included. If ``follow`` is set, keep polling for new files.
    The failed-PIN rule is skipped because exports have no PIN status.
    """
    withdrawals = stream_exports(spark, path).filter(is_withdrawal())
    alert_table = run_with_recompute(
        LiveSource(withdrawals) if follow else Backlog(withdrawals),
        [rule for rule in RULES if not rule.failed_only],
        resolve_output_folder(spark, output),
        settings,
    )
    return alert_table.current().select(
        *ALERT_KEY_COLUMNS, alert_measure().alias("measure")
    )
