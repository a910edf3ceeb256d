"""Tests for loading Parquet row groups too large for one task, simulated with low size limits."""

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id

from tallyhouse import cli
from tallyhouse.operators import partitioning
from tallyhouse.plans.ledger import inputs, warehouse
from tallyhouse.plans.ledger.entries import ACCOUNT_KEY, first_copies
from tallyhouse.plans.ledger.warehouse import LedgerWarehouse
from tallyhouse.sources.datasets import SCHEMAS, read_table
from tallyhouse.sources.tables import Table
from tests.support import RULES, assert_rows_equal, rows, utc

NUM_PURCHASES = 300


@pytest.fixture(autouse=True)
def tiny_tasks(monkeypatch):
    monkeypatch.setattr(partitioning, "TASK_SOURCE_BYTES", 500)
    monkeypatch.setattr(partitioning, "_SMALLEST_SPLIT_BYTES", 500)
    monkeypatch.setattr(partitioning, "MAX_SPLIT_ROWS", 400, raising=False)
    monkeypatch.setattr(partitioning, "core_count", lambda _: 2)


@pytest.fixture
def data(spark, tmp_path) -> str:
    """Create a data directory with one row group holding four copies of each synthetic purchase."""
    variants = (1, 1, "b"), (1, 1, "a"), (1, 2, "0"), (2, 2, None)
    staged_rows = [
        (
            1,
            account_id,
            utc(2023, 1, day + n % 2),
            "1/5/2022",
            f"bolt {n}",
            category,
            f"-{n}",
        )
        for account_id, day, category in variants
        for n in range(NUM_PURCHASES)
    ]
    staged_df = spark.createDataFrame(staged_rows, SCHEMAS["staged_transactions"])
    staged_df.coalesce(1).write.parquet(f"{tmp_path}/staged_transactions.parquet")
    return str(tmp_path)


@pytest.fixture
def fullest_tasks(monkeypatch) -> list[int]:
    """Record the row count of the largest deduplication input partition per raw table write."""

    def deduplicate_spy(entries_df: DataFrame, *args) -> DataFrame:
        dedup_inputs.append(entries_df)
        return first_copies(entries_df, *args)

    def append_spy(table: Table, *args, **kwargs) -> None:
        if dedup_inputs:
            by_partition = (
                dedup_inputs.pop()
                .withColumn("task", spark_partition_id())
                .groupBy("task")
            )
            counts_df = by_partition.agg(F.count("description"))
            max_row_counts.append(max(count for _, count in rows(counts_df)))
        original_append(table, *args, **kwargs)

    dedup_inputs = []
    max_row_counts = []
    original_append = Table.append
    monkeypatch.setattr(warehouse, "first_copies", deduplicate_spy)
    monkeypatch.setattr(Table, "append", append_spy)
    return max_row_counts


def test_load_with_account_key_splits_row_group_before_sorting(
    spark, database, data, fullest_tasks
):
    ledger = LedgerWarehouse(
        database, key=ACCOUNT_KEY, carry=("bank_category",), buckets=2
    )
    entries_df = inputs.read_entries_for_load(spark, data)
    for batch_df in (entries_df.filter("account_id = 1"), entries_df):
        ledger.store_new(batch_df)
    assert len(fullest_tasks) == 2 and max(fullest_tasks) < 200
    stored_df = ledger.raw.read().select("account_id", "bank_category")
    assert_rows_equal(stored_df, [(1, "a"), (2, None)] * NUM_PURCHASES)


def test_cli_repartitions_large_row_group(spark, database, data, fullest_tasks):
    query = "SELECT *, 'X' AS category FROM {raw}"
    argv = ["load-sql", query, "--staged", f"{data}/staged_transactions.parquet"]
    argv += [
        "--buckets",
        "2",
        "--database",
        database.name,
        "--location",
        database.location,
    ]
    args = cli.build_parser().parse_args(argv)
    args.run(spark, args)
    assert max(fullest_tasks) < 200
    assert_rows_equal(
        database.read("raw_ledger").select("amount"),
        [(-n,) for n in range(NUM_PURCHASES)],
    )


def test_row_groups_that_fit_a_task_are_not_shuffled(spark, data, monkeypatch):
    monkeypatch.setattr(partitioning, "MAX_SPLIT_ROWS", 4 * NUM_PURCHASES)
    staged_df = read_table(spark, data, "staged_transactions")
    assert partitioning.rebalance_scan(staged_df) is staged_df


def test_overlapping_and_replayed_loads_split_row_group_before_deduplication(
    spark, database, data, fullest_tasks
):
    ledger = LedgerWarehouse(database, buckets=2)
    entries_df = inputs.read_entries_for_load(spark, data)
    for day in (1, 2, 3, 2):
        ledger.load(
            entries_df.filter(col("dwh_insert_date") == utc(2023, 1, day)), RULES.label
        )
    assert len(fullest_tasks) == 4 and max(fullest_tasks) < 200
    stored_df = ledger.labelled.read().select("dwh_insert_date", "amount", "category")
    assert_rows_equal(
        stored_df, [(utc(2023, 1, 1 + n % 2), -n, "HOME") for n in range(NUM_PURCHASES)]
    )
