"""Exact decimal sums and floating-point ratios of monetary amounts."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, try_divide, when

AMOUNT_TYPE = "decimal(18,2)"
TOTAL_TYPE = "decimal(28,2)"


def cast_total(value: Column | str) -> Column:
    """Cast a sum to ``TOTAL_TYPE``, replacing null with zero."""
    return coalesce(value, lit(0)).cast(TOTAL_TYPE)


def total(amount: Column | str, condition: Column | None = None) -> Column:
    """Sum a group's amounts, optionally filtered by ``condition``; zero if there are none."""
    amount = col(amount) if isinstance(amount, str) else amount
    return cast_total(F.sum(amount if condition is None else when(condition, amount)))


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide as doubles to avoid decimal rounding; null if ``denominator`` is zero."""
    return try_divide(numerator.cast("double"), denominator.cast("double"))
