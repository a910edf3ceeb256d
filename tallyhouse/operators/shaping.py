"""Row-level transformations that align DataFrames from different sources to a common schema."""

from collections.abc import Iterable, Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, inline, lit, struct

from tallyhouse.functions.clock import timestamp_literal

LOAD_TIMESTAMP_COLUMN = "dwh_insert_date"


def evaluate_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add or replace columns like ``withColumns``, evaluating expensive expressions only once.

    Predicate pushdown moves a filter on a derived column below its projection, so the expression
    runs once for the filter and again for the output. The generator used here blocks that pushdown.
    """
    values = struct(*(column.alias(name) for name, column in columns.items()))
    other_cols = [name for name in df.columns if name not in columns]
    return df.select(*other_cols, inline(array(values)))


def with_defaults(df: DataFrame, **defaults: object) -> DataFrame:
    """Add any missing columns, filled with their default values."""
    missing_cols = {
        name: lit(value) for name, value in defaults.items() if name not in df.columns
    }
    return df.withColumns(missing_cols)


def with_load_timestamp(df: DataFrame, load_timestamp: datetime) -> DataFrame:
    """Prepend a load timestamp column. The caller supplies the value so that retries reuse it."""
    other_cols = [name for name in df.columns if name != LOAD_TIMESTAMP_COLUMN]
    return df.select(
        timestamp_literal(load_timestamp).alias(LOAD_TIMESTAMP_COLUMN), *other_cols
    )


def drop_rows_with_nulls(
    df: DataFrame, required_cols: Sequence[str] | None = None
) -> DataFrame:
    """Drop rows with a null in any of ``required_cols``, which defaults to all columns.

    Unlike ``dropna``, these predicates can be pushed down to a Parquet or JDBC scan.
    """
    not_null_conditions = (
        col(name).isNotNull()
        for name in (df.columns if required_cols is None else required_cols)
    )
    return df.filter(
        reduce(lambda left, right: left & right, not_null_conditions, lit(True))
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
