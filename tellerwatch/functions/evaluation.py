"""Helpers that control how often Spark evaluates an expression."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def evaluate_once(expr: Column) -> Column:
    """Wrap an expensive expression so that it is evaluated only once per row.

    Predicate pushdown inlines a projected expression into the filter, so a parse would be
    repeated for every predicate on its result. Spark never inlines a generator.
    """
    return F.explode(F.array(expr))
