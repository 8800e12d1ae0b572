"""Timestamp expressions. All use UTC regardless of the session time zone."""

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS = 1_000_000
HOUR = 3_600
DAY = 86_400

_EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)
_DATE_PATTERN = r"\d{4}-\d\d-\d\d"
_TIME_PATTERN = r"[T ]\d\d:\d\d:\d\d(?:\.\d+)?"
_TIMEZONE_PATTERN = r"(?:Z|[+-]\d\d:\d\d)"


def parse_instant(text: Column) -> Column:
    """Parse an ISO 8601 date or timestamp, defaulting to UTC. Return null if invalid.

    Spark's cast alone is too lenient: it parses a time-only string as that time *today*. The
    common format (whole seconds, no time zone) takes a fast path. It is detected by length and
    colon positions, which is much cheaper than a regex, and needs no time zone lookup.
    """
    has_colons = (text.substr(14, 1) == ":") & (text.substr(17, 1) == ":")
    utc_timestamp = F.timestamp_seconds(
        F.unix_timestamp(text.try_cast("timestamp_ntz"))
    )
    zoned_text = (
        F.when(
            text.rlike(rf"^{_DATE_PATTERN}{_TIME_PATTERN}{_TIMEZONE_PATTERN}\z"), text
        )
        .when(
            text.rlike(rf"^{_DATE_PATTERN}{_TIME_PATTERN}\z"),
            F.concat(text, F.lit("Z")),
        )
        .when(text.rlike(rf"^{_DATE_PATTERN}\z"), F.concat(text, F.lit("T00:00:00Z")))
    )
    is_common_format = (F.octet_length(text) == len("yyyy-MM-ddTHH:mm:ss")) & has_colons
    return F.when(is_common_format, utc_timestamp).otherwise(
        zoned_text.try_cast("timestamp")
    )


def timestamp_literal(dt: datetime) -> Column:
    """Build a timestamp literal. Naive datetimes are treated as UTC."""
    if dt.tzinfo is None:
        dt = dt.replace(tzinfo=timezone.utc)
    return F.timestamp_micros(F.lit((dt - _EPOCH) // timedelta(microseconds=1)))


def from_micros(micros: int | None) -> Column:
    """Build a timestamp literal from epoch microseconds, avoiding ``datetime``'s year limits."""
    return F.timestamp_micros(F.lit(micros).cast("bigint"))


def time_bucket_index(time: Column | str, bucket_seconds: Column | int) -> Column:
    """Return the index of the time bucket containing the timestamp, counted from the Unix epoch."""
    return F.floor(F.unix_seconds(time) / bucket_seconds)


def floor_time(time: Column | str, bucket_seconds: int) -> Column:
    """Round the timestamp down to the start of its time bucket."""
    return F.timestamp_seconds(time_bucket_index(time, bucket_seconds) * bucket_seconds)


def add_seconds(time: Column | str, seconds: int) -> Column:
    """Add elapsed seconds to a timestamp. Unlike an interval, this ignores daylight saving time."""
    return F.timestamp_micros(F.unix_micros(time) + seconds * MICROS)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the signed difference from start to end in fractional seconds."""
    return (F.unix_micros(end) - F.unix_micros(start)) / MICROS


def utc_date(time: Column | str) -> Column:
    """Return the UTC date of the timestamp."""
    return F.date_from_unix_date(time_bucket_index(time, DAY).cast("int"))


def utc_hour(time: Column | str) -> Column:
    """Return the UTC hour of the day, from 0 to 23."""
    return F.pmod(time_bucket_index(time, HOUR), F.lit(24))


def format_key_timestamp(time: Column | str) -> Column:
    """Format a row key timestamp with at least one fractional digit: ``2025-03-02 10:05:00.0``."""
    return F.regexp_replace(_format_utc_timestamp(time), r"(:\d\d)$", "$1.0")


def iso_text(time: Column | str) -> Column:
    """Format as ISO 8601, with fractional seconds only if nonzero: ``2025-03-03T00:00:00Z``."""
    return F.concat(F.translate(_format_utc_timestamp(time), " ", "T"), F.lit("Z"))


def _format_utc_timestamp(time: Column | str) -> Column:
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    return F.timestamp_add("MICROSECOND", F.unix_micros(time), epoch).cast("string")
