"""Skew-resistant window operations that avoid sorting all of a key's rows in one task.

Instead of partitioning by the key alone, the caller also supplies a ``block``: an expression that
is non-decreasing in the sort order, such as a timestamp truncated to the hour or a range of line
numbers. Blocks are processed in parallel, and only one or two rows of each enter a per-key window.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    floor,
    get,
    greatest,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    row_number,
    sequence,
    struct,
    when,
)

from tallyhouse.functions.nested import collection_literal
from tallyhouse.operators.dedup import SortOrder

_PRECEDING_ROWS_FRAME = Window.unboundedPreceding, -1
_MAX_SPLIT_POINTS = 8_192
_SAMPLES_PER_SPLIT_POINT = 16
_LOOKBACKS_PER_BLOCK = 8


def build_balanced_block_expr(df: DataFrame, order: Sequence[Column]) -> Column:
    """Return a block expression that splits the sort order into ranges with similar row counts.

    Unlike a fixed interval, this also splits a burst of rows with the same timestamp. ``order`` must
    consist of integer columns. As in Spark's range partitioning, split points come from a sample of
    bounded size. They affect only load balance, never the results.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sample_size = min(4 * num_partitions, _MAX_SPLIT_POINTS) * _SAMPLES_PER_SPLIT_POINT
    sort_key = array(*(column.cast("bigint") for column in order))
    sample_df = df.select(sort_key.alias("point")).sample(
        sample_size / max(df.count(), sample_size), seed=1
    )
    split_points = sorted(row.point for row in sample_df.collect())[
        ::_SAMPLES_PER_SPLIT_POINT
    ]
    split_points_array = collection_literal(split_points, "ARRAY<ARRAY<BIGINT>>")
    strides = [1 << power for power in reversed(range(len(split_points).bit_length()))]

    def binary_search_step(index: Column, stride: Column) -> Column:
        next_index = index + stride
        return when(
            get(split_points_array, next_index - 1) <= sort_key, next_index
        ).otherwise(index)

    return aggregate(
        collection_literal(strides, "ARRAY<INT>"), lit(0), binary_search_step
    )


def with_lag(
    df: DataFrame,
    key: Sequence[str],
    order: SortOrder,
    block: Column,
    columns: Sequence[str],
) -> DataFrame:
    """Add ``previous``: a struct of ``columns`` from the key's preceding row, or null if none."""
    block_window = Window.partitionBy(*key, "_block").orderBy(*order)
    key_window = Window.partitionBy(*key).orderBy(*order)
    lag_expr = lag(struct(*columns))
    flagged_df = df.withColumn("_block", block).withColumns(
        {
            "_near": lag_expr.over(block_window),
            "_closes": lead(lit(1)).over(block_window).isNull(),
        }
    )
    is_block_start = col("_near").isNull()
    within_block_df = flagged_df.filter(~is_block_start).withColumn(
        "previous", col("_near")
    )
    boundaries_df = flagged_df.filter(is_block_start | col("_closes"))
    block_starts_df = boundaries_df.withColumn(
        "previous", lag_expr.over(key_window)
    ).filter(is_block_start)
    return within_block_df.unionByName(block_starts_df).select(*df.columns, "previous")


def with_bounded_lag(
    df: DataFrame,
    key: Sequence[str],
    order: SortOrder,
    clock: Column,
    reach: int,
    columns: Sequence[str],
) -> DataFrame:
    """Like ``with_lag``, but null if the preceding row is more than ``reach`` earlier on ``clock``.

    The bounded lookback allows a single pass. Blocks are ranges of the integer ``clock``, and rows
    near the end of a block are replicated into the next one.
    """
    row_time = col("_clock")
    block_length = _LOOKBACKS_PER_BLOCK * (reach + 1)
    primary_block = floor(row_time / block_length)
    block_window = Window.partitionBy(*key, "_block").orderBy(*order)
    is_within_lookback = row_time - lag(row_time).over(block_window) <= reach
    return (
        df.withColumn("_clock", clock)
        .withColumn(
            "_block",
            explode(sequence(primary_block, floor((row_time + reach) / block_length))),
        )
        .withColumn(
            "previous",
            when(is_within_lookback, lag(struct(*columns)).over(block_window)),
        )
        .filter(col("_block") == primary_block)
        .select(*df.columns, "previous")
    )


def with_preceding_max(
    df: DataFrame,
    key: Sequence[str],
    order: SortOrder,
    block: Column,
    value: str,
    name: str,
) -> DataFrame:
    """Add ``name``: the maximum ``value`` over the key's preceding rows, or null if there are none.

    ``df`` is read twice, so materialize it first if it is expensive to compute.
    """
    preceding_rows_window = (
        Window.partitionBy(*key, "_block")
        .orderBy(*order)
        .rowsBetween(*_PRECEDING_ROWS_FRAME)
    )
    preceding_blocks_window = (
        Window.partitionBy(*key).orderBy("_block").rowsBetween(*_PRECEDING_ROWS_FRAME)
    )
    blocked_df = df.withColumn("_block", block)
    preceding_block_max_df = (
        blocked_df.groupBy(*key, "_block")
        .agg(F.max(value).alias("_peak"))
        .select(
            *key,
            "_block",
            F.max("_peak").over(preceding_blocks_window).alias("_carried"),
        )
    )
    preceding_max = greatest(F.max(value).over(preceding_rows_window), "_carried")
    return blocked_df.join(preceding_block_max_df, [*key, "_block"]).select(
        *df.columns, preceding_max.alias(name)
    )


def with_row_number(
    df: DataFrame, key: Sequence[str], order: SortOrder, block: Column
) -> DataFrame:
    """Add ``position``: the 1-based row number per key, sorted by ``block``, then ``order``."""
    blocked_df = df.withColumn("_block", block)
    cumulative_count = F.sum("count").over(Window.partitionBy(*key).orderBy("_block"))
    block_counts_df = blocked_df.groupBy(*key, "_block").count()
    offsets_df = block_counts_df.select(
        *key, "_block", (cumulative_count - col("count")).alias("_offset")
    )
    block_row_number = row_number().over(
        Window.partitionBy(*key, "_block").orderBy(*order)
    )
    joined_df = blocked_df.join(offsets_df, [*key, "_block"])
    return joined_df.select(
        *df.columns, (col("_offset") + block_row_number).alias("position")
    )


def number_islands(
    intervals_df: DataFrame,
    key: Sequence[str],
    start: Column,
    end: Column,
    max_gap: int,
    name: str,
) -> DataFrame:
    """Number the islands of intervals that overlap or are at most ``max_gap`` apart, from 1 per key.

    ``start`` and ``end`` must be numeric. The window spans the whole key, so pre-aggregate the input
    to a few intervals per day or time slot. The time range then bounds the row count per key.
    """
    key_window = Window.partitionBy(*key).orderBy("_start", "_end")
    preceding_max_end = F.max("_end").over(
        key_window.rowsBetween(*_PRECEDING_ROWS_FRAME)
    )
    is_island_start = coalesce(col("_start") - preceding_max_end > max_gap, lit(True))
    flagged_df = intervals_df.withColumns({"_start": start, "_end": end}).withColumn(
        "_opens", is_island_start
    )
    island_number = count_if("_opens").over(key_window).cast("int")
    return flagged_df.select(*intervals_df.columns, island_number.alias(name))


def build_scd2_history(
    df: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    block: Column,
    values: Sequence[str],
) -> DataFrame:
    """Build SCD Type 2 history with one row per run of equal ``values``, using null-safe equality.

    Returns the key, a 1-based ``version``, the values, and ``valid_from`` and ``valid_to``, which are
    taken from the first column of ``order``. The current version's ``valid_to`` is null.
    """
    block_window = Window.partitionBy(*key, "_block").orderBy(*order)
    changes_df = (
        df.select(*key, *order, block.alias("_block"), struct(*values).alias("_state"))
        .withColumn("_same", lag("_state").over(block_window).eqNullSafe(col("_state")))
        .filter(~col("_same"))
        .select(
            *key,
            "_block",
            "_state",
            row_number().over(block_window).alias("_place"),
            col(order[0]).alias("valid_from"),
            lead(order[0]).over(block_window).alias("valid_to"),
        )
    )
    is_new_version = col("_place") > col("_continued")
    return (
        changes_df.join(_resolve_block_boundaries(changes_df, key), [*key, "_block"])
        .filter(is_new_version)
        .select(
            *key,
            (col("_offset") + col("_place")).cast("int").alias("version"),
            "_state.*",
            "valid_from",
            coalesce("valid_to", "_next_change").alias("valid_to"),
        )
    )


def _resolve_block_boundaries(changes_df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Compute the per-block metadata needed to merge versions across block boundaries.

    ``_continued`` is 1 if the block's first row repeats the previous block's final state.
    ``_offset`` converts a row number within the block to a version number, and ``_next_change`` is
    the ``valid_to`` of the block's last version.
    """
    key_window = Window.partitionBy(*key).orderBy("_block")
    following_blocks_window = (
        Window.partitionBy(*key)
        .orderBy(desc("_block"))
        .rowsBetween(*_PRECEDING_ROWS_FRAME)
    )
    blocks_df = changes_df.groupBy(*key, "_block").agg(
        count("*").alias("_rows"),
        min_by("_state", "_place").alias("_opening"),
        max_by("_state", "_place").alias("_closing"),
        F.min("valid_from").alias("_first_time"),
        F.min("valid_to").alias("_second_time"),
    )
    is_continuation = lag("_closing").over(key_window).eqNullSafe(col("_opening"))
    continued_flag = col("_continued")
    first_change = when(continued_flag == 1, col("_second_time")).otherwise(
        col("_first_time")
    )
    return blocks_df.withColumn("_continued", is_continuation.cast("int")).select(
        *key,
        "_block",
        "_continued",
        (F.sum(col("_rows") - continued_flag).over(key_window) - col("_rows")).alias(
            "_offset"
        ),
        F.min(first_change).over(following_blocks_window).alias("_next_change"),
    )
