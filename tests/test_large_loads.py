"""Tests for loads too large for one task per bucket, simulated with a low per-task size limit."""

import pytest
from pyspark.sql.functions import input_file_name, spark_partition_id

from tallyhouse.operators import incremental, partitioning
from tallyhouse.plans.ledger.warehouse import LedgerWarehouse, make_sql_labeller
from tallyhouse.session import session_settings
from tallyhouse.sources.tables import Table
from tests.support import RULES, assert_rows_equal, create_batch_df, rows, utc

ADVISORY_PARTITION_SIZE_KEY = "spark.sql.adaptive.advisoryPartitionSizeInBytes"


@pytest.fixture(autouse=True)
def tiny_tasks(spark, monkeypatch):
    monkeypatch.setattr(partitioning, "TASK_SOURCE_BYTES", 500, raising=False)
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, settings):
        yield


@pytest.fixture
def eager_merging(spark, tiny_tasks):
    """Configure AQE so that it would coalesce each shuffle in these tests into one partition."""
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
        ADVISORY_PARTITION_SIZE_KEY: "1g",
    }
    with session_settings(spark, settings):
        yield


@pytest.fixture
def fullest_tasks(monkeypatch) -> list[int]:
    """Record the row count of the largest input partition for each append."""

    def append_spy(table: Table, df, *args, **kwargs) -> None:
        counts_df = df.withColumn("task", spark_partition_id()).groupBy("task").count()
        max_row_counts.append(max((count for _, count in rows(counts_df)), default=0))
        original_append(table, df, *args, **kwargs)

    max_row_counts, original_append = [], Table.append
    monkeypatch.setattr(Table, "append", append_spy)
    return max_row_counts


def purchases(database, day: int, num_rows: int):
    entries_df = create_batch_df(
        database.spark, day, *(("2022-01-05", f"bolt {n}", -n) for n in range(num_rows))
    )
    return database.replace(entries_df.coalesce(1), f"batch_{day}")


def count_by_insert_date(table: Table):
    return table.read().groupBy("dwh_insert_date").count()


@pytest.mark.parametrize("small_bytes", [0, 1 << 30])
def test_large_batch_is_deduplicated_with_more_tasks_than_buckets(
    spark, database, monkeypatch, fullest_tasks, small_bytes
):
    monkeypatch.setattr(incremental, "SMALL_TABLE_BYTES", small_bytes)
    ledger = LedgerWarehouse(database, buckets=2)
    original_conf = spark.conf.getAll
    ledger.store_new(purchases(database, 1, 200))
    ledger.store_new(purchases(database, 2, 600))
    assert fullest_tasks[-1] < 100
    assert spark.conf.getAll == original_conf
    # A bucketed join only matches these rows if each was written to the correct bucket.
    monkeypatch.setattr(partitioning, "TASK_SOURCE_BYTES", 1 << 30)
    ledger.store_new(purchases(database, 3, 600))
    assert_rows_equal(
        count_by_insert_date(ledger.raw),
        [(utc(2023, 1, 1), 200), (utc(2023, 1, 2), 400)],
    )


def test_large_backlog_is_labelled_in_small_input_splits(spark, database, monkeypatch):
    def append_spy(table: Table, df, **kwargs) -> None:
        split_sizes.append(spark.conf.get("spark.sql.files.maxPartitionBytes"))
        original_append(table, df, **kwargs)

    ledger = LedgerWarehouse(database, buckets=2)
    split_sizes = []
    original_append = Table.append
    ledger.store_new(purchases(database, 1, 200))
    monkeypatch.setattr(Table, "append", append_spy)
    ledger.label_pending(RULES.label)
    assert split_sizes == ["16m"]
    assert_rows_equal(ledger.labelled.read().select("category"), [("HOME",)] * 200)


def test_large_partial_write_recovery_is_split_across_tasks(database, fullest_tasks):
    ledger = LedgerWarehouse(database, buckets=2)
    ledger.load(
        purchases(database, 1, 600),
        lambda raw_df: RULES.label(raw_df).filter("amount > -200"),
    )
    ledger.label_pending(RULES.label)
    assert fullest_tasks[-1] < 100
    assert_rows_equal(
        ledger.labelled.read().select("amount"), [(-n,) for n in range(600)]
    )


def test_sql_target_processes_each_row_of_large_loads_once(database, fullest_tasks):
    ledger = LedgerWarehouse(database, buckets=2, keeps_rows=False)
    for day, num_rows in ((1, 200), (2, 600)):
        ledger.store_new(purchases(database, day, num_rows))
    assert fullest_tasks[-1] < 100
    ledger.label_pending(
        make_sql_labeller("SELECT *, 'X' AS category FROM {raw} WHERE amount < -99")
    )
    assert_rows_equal(
        count_by_insert_date(ledger.labelled),
        [(utc(2023, 1, 1), 100), (utc(2023, 1, 2), 400)],
    )


def test_large_batch_with_account_key_is_split_across_tasks(database, fullest_tasks):
    variants_expr = (
        "inline(array((1, 'b'), (1, 'a'), (2, NULL))) AS (account_id, bank_category)"
    )
    key_cols = (*LedgerWarehouse.key, "account_id")
    ledger = LedgerWarehouse(
        database, key=key_cols, carry=("bank_category",), buckets=2
    )
    for day, num_rows in ((1, 100), (2, 300)):
        ledger.store_new(
            purchases(database, day, num_rows).selectExpr("*", variants_expr)
        )
    assert fullest_tasks[-1] < 100
    stored_df = ledger.raw.read().select("account_id", "bank_category")
    assert_rows_equal(stored_df, [(1, "a"), (2, None)] * 300)


def test_small_batch_join_with_large_table_is_split_across_tasks(
    spark, database, fullest_tasks
):
    ledger = LedgerWarehouse(database, buckets=2)
    ledger.store_new(purchases(database, 1, 600))
    late_df = create_batch_df(
        spark, 2, *(("2022-01-05", f"bolt {n}", -n) for n in range(590, 700))
    )
    for _ in range(2):
        ledger.store_new(late_df)
    assert fullest_tasks[-2] < 40 and fullest_tasks[-1] == 0
    assert_rows_equal(
        count_by_insert_date(ledger.raw),
        [(utc(2023, 1, 1), 600), (utc(2023, 1, 2), 100)],
    )


def test_aqe_does_not_coalesce_partial_write_recovery_partitions(
    spark, database, eager_merging, fullest_tasks
):
    ledger = LedgerWarehouse(database, buckets=2)
    original_conf = spark.conf.getAll
    ledger.load(
        purchases(database, 1, 600),
        lambda raw_df: RULES.label(raw_df).filter("amount > -200"),
    )
    ledger.label_pending(RULES.label)
    assert fullest_tasks[-1] < 100
    assert spark.conf.getAll == original_conf
    assert_rows_equal(
        ledger.labelled.read().select("amount"), [(-n,) for n in range(600)]
    )


@pytest.mark.parametrize(("chosen", "applied"), [("1k", "1024"), ("64MB", "2000")])
def test_bounded_tasks_never_increases_advisory_partition_size(spark, chosen, applied):
    with session_settings(spark, {ADVISORY_PARTITION_SIZE_KEY: chosen}):
        with partitioning.bounded_tasks(4, spark.range(1)):
            assert spark.conf.get(ADVISORY_PARTITION_SIZE_KEY) == applied
        assert spark.conf.get(ADVISORY_PARTITION_SIZE_KEY) == chosen


def test_sql_labeller_with_shuffle_is_split_across_tasks(
    database, eager_merging, fullest_tasks
):
    query = "SELECT *, string(count(*) OVER (PARTITION BY description)) AS category FROM {raw}"
    ledger = LedgerWarehouse(database, buckets=2, keeps_rows=False)
    ledger.load(purchases(database, 1, 600), make_sql_labeller(query))
    assert fullest_tasks[-1] < 200
    assert_rows_equal(ledger.labelled.read().select("category"), [("1",)] * 600)


def test_backlog_of_many_files_is_not_packed_into_one_task_per_core(
    database, fullest_tasks
):
    ledger = LedgerWarehouse(database, buckets=40, keeps_rows=False)
    ledger.load(
        purchases(database, 1, 600),
        make_sql_labeller("SELECT *, 'X' AS category FROM {raw}"),
    )
    assert fullest_tasks[-1] < 40
    assert_rows_equal(
        ledger.labelled.read().select("amount"), [(-n,) for n in range(600)]
    )


def test_initial_load_with_account_key_is_deduplicated_across_tasks(
    database, eager_merging, fullest_tasks
):
    variants_expr = (
        "inline(array((1, 'b'), (1, 'a'), (2, NULL))) AS (account_id, bank_category)"
    )
    key_cols = (*LedgerWarehouse.key, "account_id")
    ledger = LedgerWarehouse(
        database, key=key_cols, carry=("bank_category",), buckets=2
    )
    ledger.store_new(purchases(database, 1, 300).selectExpr("*", variants_expr))
    assert fullest_tasks[-1] < 200
    stored_df = ledger.raw.read().select("account_id", "bank_category")
    assert_rows_equal(stored_df, [(1, "a"), (2, None)] * 300)


def test_skewed_month_and_bucket_is_written_by_multiple_tasks(database, eager_merging):
    ledger = LedgerWarehouse(database, buckets=1)
    for day, num_rows in ((1, 100), (2, 700), (3, 700)):
        ledger.load(purchases(database, day, num_rows), RULES.label)
    rows_per_file_df = (
        ledger.raw.read()
        .select(input_file_name().alias("file"))
        .groupBy("file")
        .count()
    )
    assert max(count for _, count in rows(rows_per_file_df)) < 200
    assert_rows_equal(
        count_by_insert_date(ledger.labelled),
        [(utc(2023, 1, 1), 100), (utc(2023, 1, 2), 600)],
    )
