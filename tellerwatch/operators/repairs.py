"""Repair messages rejected only for formatting errors. Values are never trimmed or inferred."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tellerwatch.functions.evaluation import evaluate_once
from tellerwatch.functions.json_text import STRING_MARK, mark_strings, quote_numbers
from tellerwatch.functions.times import iso_text
from tellerwatch.operators.messages import (
    NON_FINITE_LITERALS,
    payload_text,
    with_payload,
)
from tellerwatch.operators.transactions import with_event_time
from tellerwatch.schemas import TRANSACTION_COLUMNS, WIRE_FIELDS

_FIELD_MAP_TYPE = "map<string, string>"
_JSON_ARRAY_PATTERN = r"(?s)^[ \t\r\n]*+\[(.*)\][ \t\r\n]*+\z"
_QUOTED_DECIMAL_PATTERN = rf"^{STRING_MARK}[+-]?\d+(?:\.\d+)?\z"
_DAY_FIRST_PATTERN = r"^(\d\d)/(\d\d)/(\d{4}) (\d\d:\d\d)\z"
_EPOCH_SECONDS_PATTERN = r"^\d{10}\z"


def repair_messages(messages: DataFrame) -> DataFrame:
    """Apply all matching repairs and add the eight transaction columns plus ``repairs``.

    ``repairs`` lists the repairs applied, or is null if the message is still invalid. In order:

    - ``ARRAY``: unwrap an array that contains a single object.
    - ``NAME``: fill a missing field from the last key that matches it case-insensitively.
    - ``AMOUNT``: cast a quoted plain decimal to a number.
    - ``TIME``: convert ``dd/MM/yyyy HH:mm`` or ten-digit epoch seconds to an ISO timestamp in UTC.
    """
    text = F.col("text")
    txn_time = F.col("txn_time")
    marked_amount = F.col("marked_amount")
    unwrapped = messages.withColumn(
        "text",
        evaluate_once(F.regexp_replace(payload_text(), _JSON_ARRAY_PATTERN, "$1")),
    )
    parsed = (
        with_payload(unwrapped, text, _FIELD_MAP_TYPE)
        .withColumn(
            "verbatim",
            evaluate_once(
                F.map_values(F.from_json(quote_numbers(text), _FIELD_MAP_TYPE))
            ),
        )
        .withColumn(
            "places",
            evaluate_once(
                F.transform(F.lit(list(WIRE_FIELDS.values())), _find_field_index)
            ),
        )
    )
    field_indices = {column: F.col("places")[i] for i, column in enumerate(WIRE_FIELDS)}
    marked_values = F.map_values(F.from_json(mark_strings(text), _FIELD_MAP_TYPE))
    fields = (
        _get_field_text(index).alias(column) for column, index in field_indices.items()
    )
    raw_fields = F.struct(
        *fields, F.get(marked_values, field_indices["amount"]).alias("marked_amount")
    )

    amount = F.btrim("amount", F.lit('"'))
    is_number = ~marked_amount.startswith(STRING_MARK) | F.col("amount").isin(
        *NON_FINITE_LITERALS
    )
    iso_from_epoch = F.rtrim(
        iso_text(F.timestamp_seconds(txn_time.cast("bigint"))), F.lit("Z")
    )
    missing_fields = F.array_except(
        F.lit(list(WIRE_FIELDS.values())), F.map_keys("payload")
    )
    repair_conditions = {
        "ARRAY": text != payload_text(),
        "NAME": F.size(missing_fields) > 0,
        "AMOUNT": marked_amount.rlike(_QUOTED_DECIMAL_PATTERN),
        "TIME": txn_time.rlike(f"{_DAY_FIRST_PATTERN}|{_EPOCH_SECONDS_PATTERN}"),
    }
    repaired = parsed.select("*", F.inline(F.array(raw_fields))).withColumns(
        {
            "repairs": F.concat_ws(
                ",",
                *(
                    F.when(condition, name)
                    for name, condition in repair_conditions.items()
                ),
            ),
            "amount": F.when(
                is_number | repair_conditions["AMOUNT"], amount.try_cast("double")
            ),
            "txn_time": F.when(
                txn_time.rlike(_EPOCH_SECONDS_PATTERN), iso_from_epoch
            ).otherwise(
                F.regexp_replace(txn_time, _DAY_FIRST_PATTERN, "$3-$2-$1T$4:00")
            ),
        }
    )
    is_valid = " AND ".join(
        f"{name} IS NOT NULL" for name in (*TRANSACTION_COLUMNS, "event_time")
    )
    return with_event_time(repaired).selectExpr(
        *messages.columns,
        f"if({is_valid}, repairs, NULL) AS repairs",
        *TRANSACTION_COLUMNS,
    )


def _find_field_index(name: Column) -> Column:
    """Return the index of the last payload key equal to ``name``, ignoring case as a fallback."""
    reversed_keys = F.reverse(F.map_keys("payload"))
    exact_pos = F.array_position(reversed_keys, name)
    upper_keys = F.transform(reversed_keys, lambda key: F.upper(key))
    case_insensitive_pos = F.array_position(upper_keys, F.upper(name))
    return (
        F.size(reversed_keys)
        - F.when(exact_pos > 0, exact_pos).otherwise(case_insensitive_pos)
    ).cast("int")


def _get_field_text(index: Column) -> Column:
    parsed_value = F.get(F.map_values("payload"), index)
    return F.when(parsed_value.rlike(r"^[\[{]"), parsed_value).otherwise(
        F.get("verbatim", index)
    )
