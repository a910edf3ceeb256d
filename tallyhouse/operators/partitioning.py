"""Partition sizing and skew handling."""

from collections.abc import Iterator, Sequence
from contextlib import ExitStack, contextmanager, nullcontext

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, floor

from tallyhouse.operators.shaping import evaluate_once
from tallyhouse.session import get_config_bytes, core_count, session_settings

MAX_BROADCAST_ROWS = 1_000_000
# Spark's minimum file split size.
_SMALLEST_SPLIT_BYTES = 4 << 20
# Target input size per task. Sorting or grouping rows takes about 20x their Parquet size.
TASK_SOURCE_BYTES = 4 << 20
# Spark's estimate exceeds this value when a source's size is unknown.
_UNKNOWN_BYTES = 1 << 56
_BOUNDED_SCAN_CONFS = {
    "spark.sql.files.maxPartitionBytes": "16m",
    "spark.sql.files.openCostInBytes": "512k",
    # Only affects scans. Writes are still bucketed.
    "spark.sql.sources.bucketing.enabled": "false",
}
# When this is unset, a scan targets one split per core.
_MIN_PARTITIONS_CONF = "spark.sql.files.minPartitionNum"
# Approximate ratio of shuffle size to Parquet size.
_SHUFFLE_EXPANSION_FACTOR = 4
# AQE coalesces shuffle partitions up to these sizes, regardless of the requested partition count.
_AQE_COALESCE_SIZE_CONFS = (
    "spark.sql.adaptive.advisoryPartitionSizeInBytes",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize",
)
# Maximum rows that a task sorts or groups directly from an unsplittable part of a file.
MAX_SPLIT_ROWS = 1 << 20
# Up to this many partitions, Spark streams shuffle output to disk without buffering it in memory.
_STREAMED_PARTITIONS = 200


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return Spark's size estimate without running a job. For scans, it is based on file sizes."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def tasks_for(rows: DataFrame) -> int:
    """Return the task count that bounds input size per task, ignoring sources of unknown size."""
    leaves = rows._jdf.queryExecution().optimizedPlan().collectLeaves()
    sizes = (
        int(str(leaves.apply(n).stats().sizeInBytes())) for n in range(leaves.size())
    )
    return 1 + sum(size for size in sizes if size < _UNKNOWN_BYTES) // TASK_SOURCE_BYTES


@contextmanager
def bounded_tasks(tasks: int, *frames: DataFrame) -> Iterator[None]:
    """Use unbucketed scans of about ``tasks`` splits and at least as many shuffle partitions.

    Small partitions are coalesced, and large write partitions are split, to roughly the target task
    size. Smaller size limits already configured by the caller are preserved.
    """
    target_bytes = _SHUFFLE_EXPANSION_FACTOR * TASK_SOURCE_BYTES
    with ExitStack() as stack:
        # A streaming micro-batch belongs to a different session than its target tables.
        for spark in {df.sparkSession for df in frames}:
            num_partitions = max(
                tasks, int(spark.conf.get("spark.sql.shuffle.partitions"))
            )
            num_splits = max(
                tasks,
                int(spark.conf.get(_MIN_PARTITIONS_CONF, None) or core_count(spark)),
            )
            settings = _BOUNDED_SCAN_CONFS | {
                "spark.sql.shuffle.partitions": str(num_partitions)
            }
            settings |= {_MIN_PARTITIONS_CONF: str(num_splits)}
            settings |= {
                key: str(min(target_bytes, get_config_bytes(spark, key)))
                for key in _AQE_COALESCE_SIZE_CONFS
            }
            stack.enter_context(session_settings(spark, settings))
        yield


@contextmanager
def bounded_if_large(buckets: int | None, *frames: DataFrame) -> Iterator[bool]:
    """Apply ``bounded_tasks`` if any DataFrame is too large for one task per bucket.

    Yields whether it was applied. Without buckets, the threshold is one task per core.
    """
    tasks = max(map(tasks_for, frames))
    is_large = tasks > (buckets or core_count(frames[0].sparkSession))
    with bounded_tasks(tasks, *frames) if is_large else nullcontext():
        yield is_large


def repartition_if_small(
    rows: DataFrame, partition_expr: Column, size: int, bytes_per_core: int
) -> DataFrame:
    """Repartition across all cores if an input of ``size`` bytes is too small to use them all.

    A large input already has enough splits and is returned unchanged, without a shuffle.
    """
    num_cores = core_count(rows.sparkSession)
    return (
        rows.repartition(num_cores, partition_expr)
        if size < num_cores * bytes_per_core
        else rows
    )


def repartition_small_scan(scan_df: DataFrame, run_length: int = 1) -> DataFrame:
    """Repartition a small Parquet scan for expensive per-row work, in runs of consecutive rows."""
    run_id = floor(col("_metadata.row_index") / run_length)
    return repartition_if_small(
        scan_df, run_id, estimate_size_bytes(scan_df), _SMALLEST_SPLIT_BYTES
    )


def rebalance_scan(scan_df: DataFrame) -> DataFrame:
    """Like ``repartition_small_scan``, but also rebalance Parquet scans with oversized row groups.

    One task reads a whole row group regardless of split size. Here that task only shuffles the rows
    in consecutive runs, and rebalancing splits them across as many tasks as their size requires.
    """
    # For a scan this small, the even split from ``repartition_small_scan`` already bounds task size.
    is_small = tasks_for(scan_df) <= core_count(scan_df.sparkSession)
    if is_small or _max_rows_per_split(scan_df) <= MAX_SPLIT_ROWS:
        return repartition_small_scan(scan_df)
    run_id = floor(col("_metadata.row_index") * _STREAMED_PARTITIONS / MAX_SPLIT_ROWS)
    return (
        scan_df.withColumn("_run", run_id)
        .hint("rebalance", _STREAMED_PARTITIONS, "_run")
        .drop("_run")
    )


def _max_rows_per_split(scan_df: DataFrame) -> int:
    """Return the maximum row count of any task-sized split, without reading data columns."""
    split_counts_df = scan_df.groupBy(
        "_metadata.file_path", "_metadata.file_block_start"
    ).count()
    settings = _BOUNDED_SCAN_CONFS | {
        "spark.sql.files.maxPartitionBytes": str(TASK_SOURCE_BYTES)
    }
    with session_settings(scan_df.sparkSession, settings):
        return split_counts_df.agg(F.max("count")).first()[0] or 0


def broadcast_if_small(rows: DataFrame, at_most: int) -> DataFrame:
    """Add a broadcast hint to a narrow DataFrame if its row count bound ``at_most`` is small."""
    return broadcast(rows) if at_most <= MAX_BROADCAST_ROWS else rows


def balanced_join(
    rows: DataFrame, lookup_df: DataFrame, key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on a key that may be heavily skewed in ``rows``.

    AQE splits a skewed join partition only if both sides come directly from a shuffle and nothing
    downstream relies on the join's partitioning. A side that was just grouped by the same key
    silently prevents this. Re-deriving the key columns hides their partitioning, so the skew join
    optimization always applies. Spark still broadcasts a side that it finds to be small.
    """

    def hide_partitioning(df: DataFrame) -> DataFrame:
        return evaluate_once(df, **{name: col(name) for name in key}).select(
            *df.columns
        )

    return hide_partitioning(
        hide_partitioning(rows).join(hide_partitioning(lookup_df), list(key), how)
    )
