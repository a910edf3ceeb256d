"""Idempotent incremental loads of overlapping batches, safe to rerun or resume."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, lit, unix_micros, xxhash64

from tallyhouse.functions.clock import EPOCH, timestamp_literal
from tallyhouse.operators.partitioning import (
    bounded_if_large,
    bounded_tasks,
    estimate_size_bytes,
    tasks_for,
)
from tallyhouse.operators.shaping import LOAD_TIMESTAMP_COLUMN, drop_rows_with_nulls
from tallyhouse.scratch import cached, materialized
from tallyhouse.session import session_settings
from tallyhouse.sources.tables import UNPARTITIONED, Table

LOAD_NO = "load_no"

# Up to this size, joining the affected partitions in full is cheaper than prefiltering them.
SMALL_TABLE_BYTES = 64 << 20
# Maximum number of key hashes (eight bytes each) to broadcast per load.
MAX_BROADCAST_HASHES = 4_000_000
# The same limit for a table that has outgrown its buckets, used only for late-arriving rows.
_MAX_LATE_HASHES = 100_000


def unseen(batch: DataFrame, existing_df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the batch rows whose key is not in ``existing_df``.

    Rows with a null in the key are dropped: they never match and would be inserted on every run.
    """
    new_df = drop_rows_with_nulls(batch, key).join(
        existing_df.select(*key), list(key), "left_anti"
    )
    return new_df.select(*batch.columns)


def insert_new(table: Table, batch: DataFrame) -> None:
    """Append the rows whose key is not yet in the table. Keys must be unique within the batch.

    Only affected partitions are read. For a bucketed table, the batch is repartitioned to match the
    buckets so that existing rows are not shuffled. If that would overload a task, the anti-join
    instead uses a task count based on the data size.
    """
    buckets = table.bucket_count()
    batch = table.conform(batch)
    with bounded_if_large(buckets, batch):
        # Empty or small unpartitioned tables have nothing to prune, so skip inspecting the batch.
        if not table.partitions():
            table.append(drop_rows_with_nulls(batch, table.key))
        elif table.partitioning == UNPARTITIONED and _is_small_table(table.read()):
            table.append(unseen(batch, table.read(), table.key))
        elif buckets:
            _insert_into_buckets(table, batch, buckets)
        else:
            with cached(batch) as cached_batch:
                if sizes := table.partition_sizes(cached_batch):
                    existing_df = _read_candidate_matches(
                        table, cached_batch, sizes, MAX_BROADCAST_HASHES
                    )
                    table.append(
                        unseen(cached_batch, existing_df, table.key), partitions=sizes
                    )


def _insert_into_buckets(table: Table, batch: DataFrame, buckets: int) -> None:
    """Insert new rows via a bucketed join if both sides fit one task per bucket, else shuffle."""
    num_tasks = max(buckets, tasks_for(batch))
    with _repartition_and_cache(batch, table.key, num_tasks) as cached_batch:
        sizes = table.partition_sizes(cached_batch)
        if not sizes:
            return
        existing_df = table.read(sizes)
        # Allowing twice as many existing keys per task usually avoids reshuffling the batch.
        num_tasks = max(num_tasks, tasks_for(existing_df) // 2)
        if num_tasks == buckets:
            table.append(
                unseen(cached_batch, existing_df, table.key),
                clustered=True,
                partitions=sizes,
            )
            return
        with bounded_tasks(num_tasks, cached_batch, existing_df):
            existing_df = _read_candidate_matches(
                table, cached_batch, sizes, _MAX_LATE_HASHES
            )
            join_inputs = (
                df.repartition(num_tasks, *table.key)
                for df in (cached_batch, existing_df)
            )
            table.append(unseen(*join_inputs, table.key), partitions=sizes)


@contextmanager
def _repartition_and_cache(
    batch: DataFrame, key: Sequence[str], parts: int
) -> Iterator[DataFrame]:
    """Hash-partition a batch by key into ``parts`` partitions, as bucketing does, and cache it.

    The batch has usually just been deduplicated by key. If that shuffle also uses ``parts``
    partitions, its output is already partitioned correctly and Spark skips the second shuffle.
    """
    with (
        session_settings(
            batch.sparkSession, {"spark.sql.shuffle.partitions": str(parts)}
        ),
        cached(batch.repartition(parts, *key)) as cached_batch,
    ):
        yield cached_batch


def _is_small_table(df: DataFrame) -> bool:
    return estimate_size_bytes(df) <= SMALL_TABLE_BYTES


def _read_candidate_matches(
    table: Table, batch: DataFrame, partition_sizes: Mapping[int, int], max_hashes: int
) -> DataFrame:
    """Read the affected partitions, prefiltering large ones to rows that may match the batch.

    Partitions with few batch rows, such as old months receiving late-arriving data, are filtered
    during the scan by a broadcast semi-join on key hashes. This avoids shuffling years of history
    for a few rows. The remaining partitions are joined in full.
    """
    existing_df = table.read(partition_sizes)
    sparse_partitions = []
    num_hashes = 0
    for partition in sorted(partition_sizes, key=partition_sizes.get):
        num_hashes += partition_sizes[partition]
        if num_hashes <= max_hashes:
            sparse_partitions.append(partition)
    if not sparse_partitions or _is_small_table(existing_df):
        return existing_df
    key_hash = xxhash64(*table.key)
    hashes_df = batch.filter(table.within(sparse_partitions)).select(
        key_hash.alias("_hash")
    )
    filtered_df = table.read(sparse_partitions).join(
        broadcast(hashes_df), key_hash == col("_hash"), "left_semi"
    )
    return filtered_df.unionByName(
        table.read(partition_sizes.keys() - sparse_partitions)
    )


def upsert(
    table: Table, updates: DataFrame, merge_fn: Callable[[DataFrame], DataFrame]
) -> None:
    """Merge rows into a table, rewriting only the affected partitions.

    ``merge_fn`` receives the union of those partitions' rows and the updates, and must return one
    row per key.
    """
    with materialized(table.conform(updates), "updates") as staged_df:
        partitions = table.partition_sizes(staged_df)
        if partitions:
            table.rewrite(
                partitions, merge_fn(table.read(partitions).unionByName(staged_df))
            )


def record_and_get_pending_rows(
    journal: Table, summary: Table, batch: DataFrame
) -> DataFrame:
    """Append new batch rows to the journal and return all journal rows not yet in the summary.

    Both tables have a ``load_no`` column. New rows get the summary's highest ``load_no`` plus one.
    The caller must merge the returned rows into the summary in a single rewrite that also stores
    their ``load_no``. Each row is then counted exactly once, wherever a run is interrupted.
    """
    last_load_no = summary.read().agg(F.max(LOAD_NO)).first()[0] or 0
    insert_new(journal, batch.withColumn(LOAD_NO, lit(last_load_no + 1)))
    return journal.read().filter(col(LOAD_NO) > last_load_no)


def high_water(
    processed_df: DataFrame, stamp: str = LOAD_TIMESTAMP_COLUMN
) -> DataFrame:
    """Return one row with ``high_water``: the latest timestamp, or the Unix epoch if none."""
    return processed_df.agg(
        coalesce(F.max(stamp), timestamp_literal(EPOCH)).alias("high_water")
    )


def read_high_water_mark(
    processed_df: DataFrame, stamp: str = LOAD_TIMESTAMP_COLUMN
) -> datetime:
    """Collect the high-water mark as a UTC datetime."""
    epoch_micros = (
        high_water(processed_df, stamp).select(unix_micros("high_water")).first()[0]
    )
    return EPOCH + timedelta(microseconds=epoch_micros)


def filter_after_high_water_mark(
    df: DataFrame, high_water_mark: datetime, stamp: str = LOAD_TIMESTAMP_COLUMN
) -> DataFrame:
    """Keep rows strictly after the high-water mark, using a literal for predicate pushdown."""
    return df.filter(col(stamp) > timestamp_literal(high_water_mark))
