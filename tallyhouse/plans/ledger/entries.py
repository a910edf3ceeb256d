"""Parse statement rows and deduplicate them into transactions.

An *entry* is one row of a statement. Downloads overlap, so many entries are duplicates of one
*transaction*: a distinct owner, date, description and amount. A *charge* is a transaction with a
negative amount, and its *spend* is that amount negated.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull, isnull

from tallyhouse.functions.parsing import parse_amount, parse_us_date
from tallyhouse.operators.dedup import keep_first
from tallyhouse.operators.shaping import (
    LOAD_TIMESTAMP_COLUMN,
    drop_rows_with_nulls,
    evaluate_once,
)

TRANSACTION_KEY = ("owner_id", "date", "description", "amount")
# Distinguishes identical purchases on different accounts of the same owner.
ACCOUNT_KEY = ("owner_id", "account_id", "date", "description", "amount")
# For rules that match on the bank's category. Entries without one are dropped under this key.
BANK_CATEGORY_KEY = ("owner_id", "date", "description", "bank_category", "amount")


def parse_entries(staged: DataFrame) -> DataFrame:
    """Parse ``date_text`` and ``amount_text`` into typed ``date`` and ``amount`` columns."""
    return evaluate_once(
        staged, date=parse_us_date("date_text"), amount=parse_amount("amount_text")
    )


def is_valid() -> Column:
    """Check whether an entry has a non-null date, description and amount."""
    return isnotnull("date") & isnotnull("description") & isnotnull("amount")


def get_distinct_transactions(
    entries: DataFrame, key: Sequence[str] = TRANSACTION_KEY
) -> DataFrame:
    """Return the distinct ``key`` combinations, excluding any that contain a null."""
    return drop_rows_with_nulls(entries.select(*key)).distinct()


def first_copies(
    entries: DataFrame,
    key: Sequence[str] = TRANSACTION_KEY,
    extra_columns: Sequence[str] = (),
) -> DataFrame:
    """Deduplicate entries by ``key``, keeping the earliest load timestamp.

    The ``extra_columns`` come from the same entry. Timestamp ties are broken by those columns in
    ascending order, nulls last.
    """
    tie_breakers = [expr for name in extra_columns for expr in (isnull(name), name)]
    valid_entries = drop_rows_with_nulls(
        entries.select(*key, LOAD_TIMESTAMP_COLUMN, *extra_columns), key
    )
    return keep_first(valid_entries, key, [LOAD_TIMESTAMP_COLUMN, *tie_breakers])


def get_charges(transactions: DataFrame) -> DataFrame:
    """Filter transactions to charges and add a ``spend`` column."""
    return transactions.filter(col("amount") < 0).withColumn("spend", -col("amount"))
