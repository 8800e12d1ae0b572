"""Read branch export files: CSV with a header and seven columns (all except the PIN status).

Spark's CSV parser fails the whole job on a line with too many fields. To avoid this, files are
read as raw lines, and only lines with seven fields are parsed with the declared schema.
"""

import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tellerwatch.functions.numbers import PLAIN_DECIMAL
from tellerwatch.operators.transactions import filter_valid_transactions
from tellerwatch.schemas import DEFAULT_PIN_STATUS, EXPORT_COLUMNS
from tellerwatch.sources.folders import UNLIMITED_FILE_AGE

# Read the amount as a string because Spark would otherwise accept values such as "NaN" or "1e5".
_SCHEMA = ", ".join(f"{name} string" for name in EXPORT_COLUMNS)
_CSV_OPTIONS = {"escape": '"', "charToEscapeQuoteEscaping": '"'}

_NON_EMPTY_FIELD_PATTERN = r'(?:[^,"][^,]*+|"(?:[^"]++|"")++")'
_VALID_LINE_PATTERN = rf"^{_NON_EMPTY_FIELD_PATTERN}(?:,{_NON_EMPTY_FIELD_PATTERN}){{{len(EXPORT_COLUMNS) - 1}}}\z"

# Use a delimiter that never occurs in the data, so the reader skips the header but splits no lines.
_LINE_SCHEMA = "line_text string"
_WHOLE_LINE_OPTIONS = {
    "sep": f"\x1f{secrets.token_hex(8)}",
    "quote": "",
    "header": True,
    "recursiveFileLookup": True,
}


def read_exports(spark: SparkSession, path: str) -> DataFrame:
    """Recursively read valid transactions from ``path``, with ``file_path`` and ``file_name``."""
    lines = spark.read.schema(_LINE_SCHEMA).options(**_WHOLE_LINE_OPTIONS).csv(path)
    return _parse_valid_records(
        lines.select("_metadata.file_path", "_metadata.file_name", "line_text")
    )


def stream_exports(spark: SparkSession, path: str) -> DataFrame:
    """Stream valid transactions from files as they land under ``path``, regardless of file age."""
    reader = spark.readStream.schema(_LINE_SCHEMA).options(
        maxFileAge=UNLIMITED_FILE_AGE, **_WHOLE_LINE_OPTIONS
    )
    return _parse_valid_records(reader.csv(path))


def parse_export_lines(lines: DataFrame) -> DataFrame:
    """Parse valid transactions from raw lines in the ``csv_lines`` format, skipping headers."""
    return _parse_valid_records(lines.filter("line_no > 1"))


def _parse_valid_records(lines: DataFrame) -> DataFrame:
    amount = F.col("amount")
    return filter_valid_transactions(
        lines.filter(F.col("line_text").rlike(_VALID_LINE_PATTERN))
        .select("*", F.inline(F.array(F.from_csv("line_text", _SCHEMA, _CSV_OPTIONS))))
        .filter(amount.rlike(rf"^{PLAIN_DECIMAL}\z"))
        .withColumns(
            {
                "amount": amount.try_cast("double"),
                "pin_status": F.lit(DEFAULT_PIN_STATUS),
            }
        )
        .drop("line_text")
    )
