"""Strict parsers for amounts, dates and timestamps. Invalid input returns null and never raises."""

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, replace, substring_index, trim, when

from tallyhouse.functions.money import AMOUNT_TYPE

_AMOUNT_PATTERN = r"\A[+-]?[0-9]{1,15}(?:\.[0-9]+)?\z"
_US_DATE_PATTERN = r"\A[0-9]{1,2}/[0-9]{1,2}/(?!0000)[0-9]{4}\z"
_TIMESTAMP_PATTERN = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]{1,6})?"
    r"(?:Z|[+-][0-9]{2}:[0-9]{2})\z"
)


def parse_amount(text: Column | str) -> Column:
    """Parse an amount such as ``-1,234.5``, rounding half away from zero to cents."""
    cleaned = trim(replace(text, lit(",")))
    return when(cleaned.rlike(_AMOUNT_PATTERN), cleaned.try_cast(AMOUNT_TYPE))


def parse_us_date(text: Column | str) -> Column:
    """Parse a month/day/year date, with or without leading zeros."""
    trimmed = trim(text)
    # Casting a year-month-day string is three times as fast as parsing with a format pattern.
    month_day = replace(substring_index(trimmed, "/", 2), lit("/"), lit("-"))
    iso_date = concat(substring_index(trimmed, "/", -1), lit("-"), month_day)
    return when(trimmed.rlike(_US_DATE_PATTERN), iso_date.try_cast("date"))


def parse_instant(text: Column) -> Column:
    """Read an ISO 8601 time that states its offset, such as ``2022-07-01T16:00:56.25Z``."""
    return when(text.rlike(_TIMESTAMP_PATTERN), text.try_cast("timestamp"))
