"""Serialise and deserialise transactions as keyed JSON messages, in batch or streaming."""

import secrets

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tellerwatch.functions.evaluation import evaluate_once
from tellerwatch.functions.json_text import quote_numbers
from tellerwatch.operators.transactions import with_event_time
from tellerwatch.schemas import DEFAULT_PIN_STATUS, WIRE_FIELDS

# Parse the amount as a variant to distinguish a missing value from one of the wrong type.
_WIRE_SCHEMA = "struct<{}>".format(
    ", ".join(
        f"`{name}` {'variant' if name == 'amount' else 'string'}"
        for name in WIRE_FIELDS.values()
    )
)
NON_FINITE_LITERALS = ("NaN", "Infinity", "+Infinity", "-Infinity")

# Randomised so that a producer cannot forge the end-of-payload sentinel.
_END_SENTINEL = f"end{secrets.token_hex(8)}"

# Matches strings that may be numbers normalised by the parser, such as 1.50 to 1.5 or -0 to 0.
_MAYBE_REFORMATTED_NUMBER_SQL = "({0} < ':' AND NOT contains({0}, ':') AND (contains({0}, '.') OR {0} = '0' OR {0} LIKE '\"%'))"


def assign_partitions(transactions: DataFrame, num_partitions: int) -> DataFrame:
    """Drop rows with a null ``account_id`` and add ``partition_no`` from the account's hash."""
    if num_partitions < 1:
        raise ValueError("a topic needs at least one partition")
    partition = F.pmod(F.xxhash64("account_id"), F.lit(num_partitions))
    return transactions.filter("account_id IS NOT NULL").withColumn(
        "partition_no", partition
    )


def assign_offsets(partitioned: DataFrame) -> DataFrame:
    """Sort each topic partition by arrival time, and add ``broker_time`` and ``msg_offset``.

    A range-partitioned sort spreads a topic partition over many tasks while keeping files and
    offsets in order. Ties are broken by input order, so even heavily duplicated rows are split
    across tasks. Offsets have gaps between files, which any topic allows.
    """
    return (
        partitioned.withColumnRenamed("arrived_at", "broker_time")
        .withColumn("msg_offset", F.monotonically_increasing_id())
        .orderBy("partition_no", "broker_time", "msg_offset")
        .withColumn("msg_offset", F.monotonically_increasing_id())
    )


def encode(transactions: DataFrame) -> DataFrame:
    """Add ``msg_key`` (the account ID) and ``msg_value`` (the eight transaction fields as JSON)."""
    fields = {column: F.col(column) for column in WIRE_FIELDS}
    fields["pin_status"] = F.coalesce("pin_status", F.lit(DEFAULT_PIN_STATUS))
    record = F.struct(
        *(fields[column].alias(name) for column, name in WIRE_FIELDS.items())
    )
    return transactions.withColumns(
        {
            "msg_key": F.col("account_id").cast("binary"),
            "msg_value": F.to_json(record, {"ignoreNullFields": "false"}).cast(
                "binary"
            ),
        }
    )


def payload_text() -> Column:
    """Return ``msg_value`` as a string, or null if it is not valid UTF-8."""
    return F.try_validate_utf8(F.col("msg_value").cast("string"))


def with_payload(messages: DataFrame, text: Column, schema: str) -> DataFrame:
    """Parse ``text`` into ``payload``, which is null unless the text is exactly one JSON object.

    ``from_json`` ignores trailing content after the first object. To detect it, the text is
    wrapped in an array whose second element must parse as the end sentinel. The parser also
    continues after some errors inside a value, which only show in the corrupt record column.
    """
    prefix = f'{{"{_END_SENTINEL}":['
    suffix = f',{{"location":"{_END_SENTINEL}"}}]}}'
    parsed = F.from_json(
        F.concat(F.lit(prefix), text, F.lit(suffix)),
        f"{_END_SENTINEL} array<{schema}>, damage string",
        {"allowSingleQuotes": "false", "columnNameOfCorruptRecord": "damage"},
    )
    is_valid = f"payload.damage IS NULL AND get(payload.{_END_SENTINEL}, 1).location = '{_END_SENTINEL}'"
    unwrapped = F.expr(f"if({is_valid}, payload.{_END_SENTINEL}[0], NULL)")
    return messages.withColumn("payload", evaluate_once(parsed)).withColumn(
        "payload", unwrapped
    )


def decode(messages: DataFrame) -> DataFrame:
    """Add the eight transaction columns. Unparseable values become null; no rows are dropped."""
    return _with_payload_fields(messages).drop("payload")


def classify(messages: DataFrame) -> DataFrame:
    """Decode and validate messages, adding the rejection reason as ``fault`` (null if valid).

    ``field_name`` is the first missing field of a ``MISSING_FIELD`` message.
    """
    payload = F.col("payload")
    missing = (
        F.when(payload[name].cast("string").isNull(), name)
        for name in WIRE_FIELDS.values()
    )
    rejection_reason = (
        F.when(F.coalesce(F.length("msg_value"), F.lit(0)) == 0, "NO_PAYLOAD")
        .when(payload.isNull(), "NOT_AN_OBJECT")
        .when(F.col("field_name").isNotNull(), "MISSING_FIELD")
        .when(F.col("amount").isNull(), "BAD_AMOUNT")
        .when(F.col("event_time").isNull(), "BAD_TIME")
    )
    return (
        with_event_time(_with_payload_fields(messages))
        .withColumn("field_name", F.when(payload.isNotNull(), F.coalesce(*missing)))
        .withColumn("fault", rejection_reason)
        .drop("payload")
    )


def _with_payload_fields(messages: DataFrame) -> DataFrame:
    """Extract the payload fields into columns.

    The rare payload with a number in a string field is reparsed to recover the original literal.

    Fields are extracted before they are checked. Accessing the payload struct in every check
    makes Spark generate a method too large for JIT compilation, which is several times slower.
    """
    amount_json = F.to_json("amount")
    is_non_finite = amount_json.isin([f'"{name}"' for name in NON_FINITE_LITERALS])
    amount = F.coalesce(
        amount_json.try_cast("double"),
        F.when(is_non_finite, F.expr("try_cast(amount AS double)")),
    )
    parsed = {column: F.col("payload")[name] for column, name in WIRE_FIELDS.items()}
    checks = {
        column: _MAYBE_REFORMATTED_NUMBER_SQL.format(column)
        for column in parsed
        if column != "amount"
    }
    raw_cols = {column: f"verbatim_{column}" for column in checks}
    quoted_json = F.when(
        F.expr(" OR ".join(checks.values())), quote_numbers(payload_text())
    )
    raw_values = F.json_tuple(quoted_json, *map(WIRE_FIELDS.get, checks)).alias(
        *raw_cols.values()
    )
    restored = {
        name: F.expr(f"if({check}, {raw_cols[name]}, {name})")
        for name, check in checks.items()
    }
    return (
        with_payload(messages, payload_text(), _WIRE_SCHEMA)
        .withColumns(parsed)
        .select("*", raw_values)
        .withColumns(restored)
        .drop(*raw_cols.values())
        .withColumn("amount", evaluate_once(amount))
    )
