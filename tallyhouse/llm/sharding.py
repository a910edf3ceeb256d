"""Assign rows to contiguous shards of nearly equal byte size using global prefix sums."""

import math
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    call_function,
    coalesce,
    col,
    count,
    get,
    lit,
    monotonically_increasing_id,
    octet_length,
    row_number,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from tallyhouse.functions.nested import collection_literal
from tallyhouse.llm.columns import nest_row, unnest_row
from tallyhouse.operators.partitioning import broadcast_if_small
from tallyhouse.scratch import materialize, materialized

# The sort key, and the struct type used to collect each range partition's lower bound.
_SORT_COLUMNS = ("key", "size", "lot", "copy")
_BOUND_TYPE = "STRUCT<key: {key}, size: BIGINT, lot: BIGINT, copy: BIGINT>"


def assign_shards(
    docs: DataFrame,
    num_shards: int,
    order_by: str = "doc_id",
    text_col: str = "text",
    partitions: int | None = None,
) -> DataFrame:
    """Add ``size``, ``shard`` and ``slot`` columns, with shards contiguous in ``order_by``.

    Rows are range-partitioned by ``order_by``, a numeric, date or string column. Only each
    partition's lower bound and totals are collected; a row's global prefix sum is its partition's
    offset plus a running sum within the partition. The total byte range is split into
    ``num_shards`` equal intervals, and each row is assigned to the one containing its midpoint. No
    shard therefore deviates from the mean size by more than the largest row. ``partitions``
    defaults to the session's shuffle partitions and does not affect the result.

    A hot key is split across partitions by text. If a partition is still skewed by rows with the
    same key and text, the rows are materialized with a unique id as a tiebreaker to split it.

    ``size`` is the text's UTF-8 length plus one separator byte, so a null or empty text has size 1.
    ``slot`` is the zero-based row index within a shard. Null keys sort first, ties are broken by
    size and text hash, and duplicate rows get separate slots. Texts are never split, so one larger
    than a shard may leave an adjacent shard empty. Empty input returns no rows.
    """
    if num_shards < 1:
        raise ValueError("At least one shard is needed.")
    spark = docs.sparkSession
    partitions = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    size = coalesce(octet_length(text_col), lit(0)).cast("long") + 1
    text_hash = xxhash64(text_col)
    default_row_id = lit(0).cast("long")
    df = nest_row(
        docs, key=col(order_by), size=size, lot=text_hash, copy=default_row_id
    )

    with materialized(df.select(*_SORT_COLUMNS), "sizes") as sizes_df:
        stats = _collect_partition_stats(sizes_df, partitions)
        if _is_skewed(stats, partitions):
            df = materialize(
                df.withColumn("copy", monotonically_increasing_id()), "numbered"
            )
            sizes_df = df.select(*_SORT_COLUMNS)
            stats = _collect_partition_stats(sizes_df, partitions)
        shard_starts = (
            _place(sizes_df, stats, num_shards)
            .groupBy("shard")
            .agg(F.min("index").alias("first"))
        )
        starts_df = spark.createDataFrame(shard_starts.toArrow())

    sharded_df = _place(df, stats, num_shards).join(
        broadcast_if_small(starts_df, num_shards), "shard"
    )
    indexed_df = sharded_df.withColumn("slot", col("index") - col("first"))
    return unnest_row(indexed_df, "size", "shard", "slot")


def write_shards(sharded_df: DataFrame, output_dir: str) -> None:
    """Write the output of ``assign_shards`` to a new directory as Parquet, partitioned by shard."""
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        output_dir
    )


def _collect_partition_stats(sizes_df: DataFrame, partitions: int) -> pa.Table:
    """Return the lower ``bound``, byte count and row count of each range partition, in order."""
    partitioned_df = sizes_df.repartitionByRange(partitions, *_SORT_COLUMNS)
    by_partition = partitioned_df.withColumn("part", spark_partition_id()).groupBy(
        "part"
    )
    stats_df = by_partition.agg(
        F.min(struct(*_SORT_COLUMNS))
        .cast(_BOUND_TYPE.format(key="STRING"))
        .alias("bound"),
        F.sum("size").alias("bytes"),
        count("*").alias("rows"),
    )
    return stats_df.toArrow().sort_by("part")


def _is_skewed(stats: pa.Table, partitions: int) -> bool:
    """Return whether any partition has more than twice the mean row count."""
    row_counts = stats["rows"].to_pylist()
    return max(row_counts, default=0) > 2 * math.ceil(sum(row_counts) / partitions)


def _place(df: DataFrame, stats: pa.Table, num_shards: int) -> DataFrame:
    """Add each row's global ``index`` and its ``shard``."""
    offsets = {
        "part": pa.array(range(stats.num_rows + 1), pa.int32()),
        "bytes_before": list(accumulate(stats["bytes"].to_pylist(), initial=0)),
        "rows_before": list(accumulate(stats["rows"].to_pylist(), initial=0)),
    }
    window = Window.partitionBy("part").orderBy(*_SORT_COLUMNS)
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    partition_id = _range_partition_id(
        stats["bound"].to_pylist()[1:], dict(df.dtypes)["key"]
    )
    partitioned_df = df.withColumn("part", partition_id).repartitionById(
        max(stats.num_rows, 1), "part"
    )
    cumulative_df = partitioned_df.withColumns(
        {
            "bytes_within": F.sum("size").over(running_window),
            "rows_within": row_number().over(running_window),
        }
    )
    offsets_df = df.sparkSession.createDataFrame(pa.table(offsets))
    end_offset = (col("bytes_before") + col("bytes_within")).cast("decimal(20, 0)")
    twice_total_bytes = lit(2 * max(offsets["bytes_before"][-1], 1))
    shard = call_function(
        "div", (2 * end_offset - col("size")) * num_shards, twice_total_bytes
    )
    return cumulative_df.join(
        broadcast_if_small(offsets_df, stats.num_rows), "part"
    ).withColumns(
        {
            "index": col("rows_before") + col("rows_within") - 1,
            "shard": shard.cast("int"),
        }
    )


def _range_partition_id(bounds: list[dict], key_type: str) -> Column:
    """Count the sorted ``bounds`` at or below a row's sort key, using binary search."""
    if not bounds:
        return lit(0)
    literal_type, target_type = (
        f"ARRAY<{_BOUND_TYPE.format(key=dtype)}>" for dtype in ("STRING", key_type)
    )
    bounds_array = collection_literal(bounds, literal_type).cast(target_type)
    sort_key = struct(*_SORT_COLUMNS)
    steps = [1 << bit for bit in reversed(range(len(bounds).bit_length()))]

    def search_step(acc: Column, step: Column) -> Column:
        return when(
            get(bounds_array, acc + step - 1) <= sort_key, acc + step
        ).otherwise(acc)

    return aggregate(lit(steps), lit(0), search_step)
