"""Feed quality checks: offset gaps, partition skew, ordering, schema drift and invalid values."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tellerwatch.functions.json_text import STRING_BODY, STRING_MARK, mark_strings
from tellerwatch.functions.numbers import is_finite, sum_or_zero
from tellerwatch.functions.times import parse_instant, seconds_between, utc_date
from tellerwatch.operators.messages import payload_text, with_payload
from tellerwatch.operators.skew import (
    filter_with_previous_row,
    with_preceding_aggregates,
)
from tellerwatch.schemas import TRANSACTION_COLUMNS, WIRE_FIELDS

# Matches a plain string value, any other string, or a run of digits. The capture groups hold the
# parts retained in the normalised payload shape.
_JSON_VALUE_PATTERN = (
    rf'(")[^"\\\x00-\x1f]*+(")(?!\s*+:)|("{STRING_BODY}"?)|([1-9])\d*+'
)


def _offset_block() -> Column:
    """Bucket offsets into blocks of 16,384 to avoid sorting a whole partition in one task."""
    return F.shiftright("msg_offset", 14)


def find_offset_gaps(messages: DataFrame) -> DataFrame:
    """Find ranges of missing offsets between consecutive messages in each partition."""
    after_gaps = filter_with_previous_row(
        messages.select("partition_no", "msg_offset", "broker_time"),
        ["partition_no"],
        ["msg_offset"],
        _offset_block(),
        F.expr("previous.msg_offset + 1 < msg_offset"),
    )
    return after_gaps.selectExpr(
        "partition_no",
        "previous.msg_offset + 1 AS first_missing",
        "msg_offset - 1 AS last_missing",
        "msg_offset - previous.msg_offset - 1 AS lost_messages",
        "previous.broker_time AS time_before",
        "broker_time AS time_after",
    )


def compute_partition_load(messages: DataFrame) -> DataFrame:
    """Compute each partition's daily volume, key count, top key and load relative to the day's mean."""
    key = F.col("msg_key")
    top_key = F.min(
        F.when(key.isNotNull(), F.struct((-F.col("messages")).alias("rank"), key))
    )
    daily_mean = F.avg("messages").over(Window.partitionBy("broker_date"))
    return (
        messages.groupBy(
            "partition_no", utc_date("broker_time").alias("broker_date"), key
        )
        .agg(
            F.count("*").alias("messages"),
            sum_or_zero(F.length("msg_value")).alias("payload_bytes"),
        )
        .groupBy("partition_no", "broker_date")
        .agg(
            F.sum("messages").alias("messages"),
            F.sum("payload_bytes").alias("payload_bytes"),
            F.count(key).alias("distinct_keys"),
            top_key.alias("top"),
        )
        .withColumns(
            {
                "top_key": F.make_valid_utf8(F.col("top.msg_key").cast("string")),
                "top_key_messages": F.zeroifnull(-F.col("top.rank")),
                "load_ratio": F.col("messages") / daily_mean,
            }
        )
        .drop("top")
    )


def find_out_of_order_messages(messages: DataFrame, lateness_seconds: int) -> DataFrame:
    """Find messages whose event time is ``AHEAD`` of broker time or too far ``BEHIND`` the partition.

    Future-dated events are excluded from the partition's high-water mark, so clock skew does not
    make subsequent messages look late. The input is read twice.
    """
    is_ahead = F.col("event_time") > F.col("broker_time")
    with_high_water_mark = with_preceding_aggregates(
        messages,
        ["partition_no"],
        ["msg_offset"],
        _offset_block(),
        maxima={"reached": F.when(~is_ahead, F.col("event_time"))},
    )
    lead_seconds = seconds_between("broker_time", "event_time")
    lag_seconds = seconds_between("event_time", "reached")
    return with_high_water_mark.filter(
        is_ahead | (lag_seconds > lateness_seconds)
    ).select(
        "partition_no",
        "msg_offset",
        "event_time",
        F.when(is_ahead, "AHEAD").otherwise("BEHIND").alias("finding"),
        F.when(is_ahead, lead_seconds).otherwise(lag_seconds).alias("off_seconds"),
    )


def profile_schema_drift(messages: DataFrame) -> DataFrame:
    """Report message counts and first and last occurrence per top-level field and JSON type.

    Payloads are first normalised by emptying plain strings and truncating numbers, which does not
    affect JSON validity. Payloads of the same shape are then grouped and parsed once.
    """
    shape = F.regexp_replace(payload_text(), _JSON_VALUE_PATTERN, "$1$2$3$4")
    shape_stats = messages.groupBy(shape.alias("shape")).agg(
        F.count("*").alias("messages"),
        F.min("broker_time").alias("first_seen"),
        F.max("broker_time").alias("last_seen"),
    )
    return (
        _explode_json_fields(shape_stats, "shape")
        .groupBy("field_name", "json_type")
        .agg(
            F.sum("messages").alias("messages"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
        .withColumn("declared", F.col("field_name").isin(*WIRE_FIELDS.values()))
    )


def _explode_json_fields(df: DataFrame, json_column: str) -> DataFrame:
    """Explode each JSON object into one row per field, adding ``field_name`` and ``json_type``.

    Parsing an object as a string map drops the quotes that distinguish ``"5"`` from ``5``, so
    every string is first prefixed with a marker. For duplicate keys, the last value is used.
    """
    names = F.reverse(F.map_keys("payload"))
    values = F.reverse(F.map_values("payload"))
    last_value = F.element_at(
        values, F.array_position(names, F.col("name")).cast("int")
    )
    first_char = F.col("initial")
    json_type = (
        F.when(first_char.isNull(), "null")
        .when(first_char == STRING_MARK, "string")
        .when(first_char == "{", "object")
        .when(first_char == "[", "array")
        .when(first_char.isin("t", "f"), "boolean")
        .otherwise("number")
    )
    return (
        with_payload(df, mark_strings(json_column), "map<string, string>")
        .withColumn("name", F.explode(F.array_distinct(names)))
        .withColumn("initial", last_value.substr(1, 1))
        .withColumns({"field_name": F.substr("name", F.lit(2)), "json_type": json_type})
    )


def profile_field_quality(archive: DataFrame) -> DataFrame:
    """Count null, unreadable, empty, padded and distinct values per arrival date and field.

    Rows are grouped by value first, so each value is checked once and distinct counts need no
    extra aggregation.
    """
    text = F.col("text")
    number = F.col("number")
    column_name = F.col("column_name")
    fields = (
        F.struct(
            F.lit(column).alias("column_name"),
            (F.lit(None) if column == "amount" else F.col(column)).alias("text"),
            (F.col(column) if column == "amount" else F.lit(None)).alias("number"),
        )
        for column in TRANSACTION_COLUMNS
    )
    is_null = text.isNull() & number.isNull()
    is_invalid_time = (
        (column_name == "txn_time") & text.isNotNull() & parse_instant(text).isNull()
    )
    checks = {
        "null_values": is_null,
        "unreadable_values": is_invalid_time | ~is_finite(number),
        "empty_values": text == "",
        "padded_values": text.startswith(" ") | text.endswith(" "),
    }
    return (
        archive.select(
            utc_date("arrived_at").alias("arrival_date"), F.inline(F.array(*fields))
        )
        .groupBy("arrival_date", column_name, text, number)
        .count()
        .groupBy("arrival_date", column_name)
        .agg(
            F.sum("count").alias("records"),
            *(
                sum_or_zero(F.when(condition, F.col("count"))).alias(metric)
                for metric, condition in checks.items()
            ),
            F.count_if(~is_null).alias("distinct_values"),
        )
    )
