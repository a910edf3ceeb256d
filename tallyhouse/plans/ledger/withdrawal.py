"""Rollback of bad loads from the ledger tables."""

from datetime import datetime
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, lit, when

from tallyhouse.functions.clock import timestamp_literal
from tallyhouse.operators.incremental import upsert
from tallyhouse.operators.shaping import LOAD_TIMESTAMP_COLUMN, union_by_name
from tallyhouse.plans.ledger.entries import first_copies
from tallyhouse.plans.ledger.warehouse import LedgerWarehouse
from tallyhouse.scratch import materialized
from tallyhouse.sources.tables import Table

KEPT = "kept"
RESTAMPED = "restamped"
REMOVED = "removed"

_ROLLBACK_PERIODS = "withdrawn"


def roll_back_batches(
    warehouse: LedgerWarehouse, entries: DataFrame, start: datetime, end: datetime
) -> DataFrame:
    """Roll back the batches with a load timestamp in ``[start, end)`` and return their log rows.

    ``entries`` holds the timestamped entries of all loads so far. A transaction that also occurs
    in a batch outside the rolled-back periods takes the earliest such load timestamp; any other is
    deleted. Only the affected month partitions are rewritten. The log is written first and the raw
    table last, so a rerun completes an interrupted rollback and is otherwise a no-op. If several
    labelled tables share the raw table, run the rollback for each.
    """
    raw = warehouse.raw
    labelled = warehouse.labelled
    log = warehouse.withdrawals
    for table in (raw, labelled, log):
        table.open()
    periods = {
        *map(tuple, log.notes(_ROLLBACK_PERIODS).get("all", [])),
        (start.isoformat(), end.isoformat()),
    }
    log.note(_ROLLBACK_PERIODS, {"all": sorted(periods)})
    is_rolled_back = reduce(
        or_,
        (_in_stamp_range(*map(datetime.fromisoformat, period)) for period in periods),
    )

    key = list(warehouse.key)
    in_period = _in_stamp_range(start, end)
    period_dfs = (
        table.read().filter(in_period).select(*key, LOAD_TIMESTAMP_COLUMN)
        for table in (raw, labelled)
    )
    affected_rows = union_by_name(period_dfs).dropna().distinct()
    partition_sizes = raw.partition_sizes(affected_rows)
    replacements = first_copies(
        entries.filter(~is_rolled_back & raw.within(partition_sizes)),
        key,
        warehouse.carry,
    )
    labels = labelled.read(partition_sizes).select(*key, "category")
    changes = (
        affected_rows.withColumnRenamed(LOAD_TIMESTAMP_COLUMN, "old_stamp")
        .join(replacements, key, "left")
        .join(labels, key, "left")
        .withColumn(
            "action", when(isnull(LOAD_TIMESTAMP_COLUMN), REMOVED).otherwise(RESTAMPED)
        )
    )
    if partition_sizes:
        with materialized(changes, "withdrawn") as materialized_changes:
            upsert(log, materialized_changes, lambda df: _deduplicate_log(df, log))
            for table in (labelled, raw):
                _apply_changes(
                    table,
                    materialized_changes,
                    partition_sizes,
                    [LOAD_TIMESTAMP_COLUMN, *warehouse.carry],
                    in_period,
                )
    return log.read().filter(_in_stamp_range(start, end, "old_stamp"))


def ledger_with_history(warehouse: LedgerWarehouse, log: DataFrame) -> DataFrame:
    """Return the labelled rows and the deleted rows in ``log``, each with its ``action``."""
    key = list(warehouse.key)
    restamped = log.filter(col("action") == RESTAMPED).select(
        *key, "action", "old_stamp"
    )
    defaults = {
        "action": coalesce("action", lit(KEPT)),
        "old_stamp": coalesce("old_stamp", LOAD_TIMESTAMP_COLUMN),
    }
    current_rows = (
        warehouse.labelled.read().join(restamped, key, "left").withColumns(defaults)
    )
    columns = *key, "category", "action", "old_stamp", LOAD_TIMESTAMP_COLUMN
    return current_rows.select(*columns).union(
        log.filter(col("action") == REMOVED).select(*columns)
    )


def _in_stamp_range(
    start: datetime, end: datetime, timestamp_column: str = LOAD_TIMESTAMP_COLUMN
) -> Column:
    return (col(timestamp_column) >= timestamp_literal(start)) & (
        col(timestamp_column) < timestamp_literal(end)
    )


def _deduplicate_log(df: DataFrame, log: Table) -> DataFrame:
    """Deduplicate changes logged again by a resumed run, whose label may already be deleted."""
    return df.groupBy(*log.key, LOAD_TIMESTAMP_COLUMN, "action").agg(
        F.max("category").alias("category")
    )


def _apply_changes(
    table: Table,
    changes: DataFrame,
    partition_sizes: dict[int, int],
    update_columns: list[str],
    in_period: Column,
) -> None:
    """Rewrite the given partitions, joining only rows in the period and copying the rest as is."""
    existing_rows = table.read(partition_sizes)
    is_affected = in_period & col("amount").isNotNull()
    updates = changes.filter(col("action") == RESTAMPED).select(
        *table.key, *update_columns
    )
    restamped = (
        existing_rows.filter(is_affected)
        .drop(*update_columns)
        .join(updates, list(table.key))
    )
    table.rewrite(
        partition_sizes,
        existing_rows.filter(~is_affected).unionByName(restamped),
        clustered=True,
    )
