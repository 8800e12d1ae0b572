"""Preprocess JSON to preserve the types and number formatting that Spark's parser would lose."""

from pyspark.sql import Column
from pyspark.sql import functions as F

STRING_BODY = r'(?:[^"\\]++|\\.)*+'
STRING_MARK = "s"

_NEXT_NUMBER_PATTERN = rf'\G((?:[^"\d-]++|"{STRING_BODY}"|-(?!\d))*+)(-?\d[\d.eE+-]*+)'


def mark_strings(text: Column | str) -> Column:
    """Prefix strings and keys with `STRING_MARK` so ``"5"`` and ``5`` differ when read as text."""
    return F.regexp_replace(text, f'"({STRING_BODY})"', f'"{STRING_MARK}$1"')


def quote_numbers(text: Column | str) -> Column:
    """Quote every number so that ``1.50`` is not parsed as ``1.5``."""
    return F.regexp_replace(text, _NEXT_NUMBER_PATTERN, '$1"$2"')
