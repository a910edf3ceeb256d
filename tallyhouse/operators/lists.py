"""Operators for parallel arrays, whose elements are aligned by position."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    get,
    inline,
    lit,
    sequence,
    size,
    sort_array,
    transform,
)

from tallyhouse.functions.nested import array_size_or_zero
from tallyhouse.operators.shaping import evaluate_once


def has_key_for_each_value(keys: Column | str, values: Column | str) -> Column:
    """Check that there are at least as many keys as values, treating null arrays as empty."""
    return array_size_or_zero(keys) >= array_size_or_zero(values)


def zip_and_explode(df: DataFrame, keys_col: str, values_col: str) -> DataFrame:
    """Explode two array columns into one row per value, with its key and 1-based ``position``.

    Extra keys are ignored. Rows with too few keys are dropped, since any of their pairs could be
    misaligned. ``superseded`` flags a pair whose non-null key appears again later in the same row.
    """
    positions = sequence(lit(1), size(values_col))
    trimmed_df = df.filter(
        has_key_for_each_value(keys_col, values_col)
        & (array_size_or_zero(values_col) > 0)
    ).withColumns(
        {keys_col: F.slice(keys_col, 1, size(values_col)), "position": positions}
    )
    # Sorting within the row makes duplicate keys adjacent, so detecting them needs no shuffle.
    zipped_df = evaluate_once(
        trimmed_df, _pairs=sort_array(arrays_zip(keys_col, "position", values_col))
    )

    def flag_superseded(pair: Column, index: Column) -> Column:
        is_superseded = get("_pairs", index + 1)[keys_col] == pair[keys_col]
        return pair.withField("superseded", coalesce(is_superseded, lit(False)))

    other_cols = [name for name in df.columns if name not in (keys_col, values_col)]
    return zipped_df.select(*other_cols, inline(transform("_pairs", flag_superseded)))
