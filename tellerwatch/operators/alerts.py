"""Row keys, audit timestamps and versioning for alerts."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tellerwatch.functions.text import comma_list
from tellerwatch.functions.times import timestamp_literal, format_key_timestamp
from tellerwatch.operators.rules import HIGH_VALUE, alert_measure
from tellerwatch.operators.skew import last_per_key

UNKNOWN = "UNKNOWN"
KEY_SEPARATOR = "_"

# Columns that identify a window alert across its versions.
ALERT_KEY_COLUMNS = ("account_id", "reason", "alert_time")


def row_key_account() -> Column:
    """Return the row key's account component."""
    return F.coalesce("account_id", F.lit(UNKNOWN))


def row_key_time() -> Column:
    """Return the row key's time component: the raw terminal timestamp or the window start."""
    is_high_value = F.col("reason") == HIGH_VALUE.reason
    text = F.when(is_high_value, F.col("txn_time")).otherwise(
        format_key_timestamp("alert_time")
    )
    return F.coalesce(text, F.lit(UNKNOWN))


def row_key_prefix() -> Column:
    """Build the row key prefix shared by alerts with the same account and reason."""
    return F.concat_ws(KEY_SEPARATOR, row_key_account(), "reason", F.lit(""))


def row_key() -> Column:
    """Build the row key from account, reason, time and batch ID, so alerts sort by account.

    The key omits the transaction ID, so an account's high-value alerts in the same second and
    batch collide.
    """
    suffix = F.concat_ws(
        KEY_SEPARATOR, row_key_time(), F.col("batch_id").cast("string")
    )
    return F.concat(row_key_prefix(), suffix)


def detection_time(detected_at: datetime | None = None) -> Column:
    """Return ``detected_at`` as a timestamp column, defaulting to the current timestamp."""
    return timestamp_literal(detected_at) if detected_at else F.current_timestamp()


def alert_summary_columns() -> list[Column | str]:
    """Return the columns that summarize an alert from any rule."""
    measure = alert_measure().alias("measure")
    cities = comma_list("cities").alias("cities")
    return [*ALERT_KEY_COLUMNS, measure, "transaction_id", "total_amount", cities]


def get_latest_alerts(history: DataFrame) -> DataFrame:
    """Return all high-value alerts and the latest version of each window alert by batch ID."""
    is_high_value = F.col("reason") == HIGH_VALUE.reason
    window_alerts = last_per_key(
        history.filter(~is_high_value), ALERT_KEY_COLUMNS, ["batch_id"]
    )
    return history.filter(is_high_value).unionByName(window_alerts)
