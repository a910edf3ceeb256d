"""Tests for catalog tables, exports, scratch storage and incremental load operators."""

from dataclasses import replace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, raise_error, when

from tallyhouse.operators import incremental
from tallyhouse.scratch import materialize, release_scratch
from tallyhouse.session import session_settings
from tallyhouse.sources.export import read_export, write_export
from tallyhouse.sources.tables import Table, TableExistsError
from tests.support import (
    InjectedFailure,
    assert_rows_equal,
    interrupt,
    get_query_plan,
    utc,
)


def numbered(spark, ids: range, note: str):
    return spark.range(ids.start, ids.stop, ids.step).withColumn("note", lit(note))


def list_table_names(table: Table) -> list[str]:
    return [
        entry.name
        for entry in table.database.spark.catalog.listTables(table.database.name)
    ]


@pytest.fixture
def table(spark, database) -> Table:
    """Create a table with IDs 0 to 29 and ten rows per partition."""
    notes_table = Table(
        database, "notes", "id BIGINT, note STRING", ("id",), "id div 10"
    )
    notes_table.open()
    notes_table.append(numbered(spark, range(30), "old"))
    return notes_table


def test_write_modes_match_columns_by_name(spark, database):
    df = spark.createDataFrame([("a", "b")], "x STRING, y STRING")
    database.write(df, "pairs", "fail")
    database.write(df.select("y", "x"), "pairs")
    with pytest.raises(TableExistsError):
        database.write(df, "pairs", "fail")
    assert_rows_equal(database.read("pairs"), [("a", "b")] * 2)
    assert_rows_equal(database.replace(df, "pairs"), [("a", "b")])


def test_rejects_unknown_write_modes_and_unsafe_table_names(spark, database):
    with pytest.raises(ValueError, match="write mode"):
        database.write(spark.range(1), "ids", "upsert")
    with pytest.raises(ValueError, match="letters, digits"):
        database.drop("ids; --")


def test_snapshot_is_not_overwritten_and_can_be_dropped(spark, database):
    for _ in range(2):
        database.write(spark.range(1), "source")
        database.snapshot("source", "copy")
    assert database.read("copy").count() == 1
    database.drop("copy")
    assert not database.exists("copy")
    assert database.read("source").count() == 2


def test_rewrite_overwrites_only_specified_partitions_and_can_empty_one(table):
    table.rewrite([0, 1], table.read([0]).withColumn("note", lit("new")))
    assert_rows_equal(
        table.read(),
        [(n, "new") for n in range(10)] + [(n, "old") for n in range(20, 30)],
    )
    assert list_table_names(table) == ["notes"]


def test_rewrite_failure_during_staging_leaves_table_unchanged(table):
    with pytest.raises(Exception, match="made-up fault"):
        table.rewrite(
            [0], table.read([0]).withColumn("note", raise_error("made-up fault"))
        )
    table.open()
    assert_rows_equal(table.read(), [(n, "old") for n in range(30)])
    assert list_table_names(table) == ["notes"]


def test_open_completes_rewrite_interrupted_after_partition_drop(
    spark, table, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(InjectedFailure):
        patch.setattr(Table, "_finish_rewrite", interrupt)
        table.rewrite([0, 1], table.read([0, 1]).withColumn("note", lit("new")))
    spark.sql(
        f"ALTER TABLE {table.database.qualified('notes')} DROP PARTITION (part_no = 0)"
    )
    table.open()
    assert_rows_equal(
        table.read(), [(n, "new" if n < 20 else "old") for n in range(30)]
    )


def test_rows_in_unregistered_partition_are_not_reinserted(spark, table):
    committed_df = numbered(spark, range(30, 32), "old")
    committed_df.write.parquet(f"{table.database.location}/notes/part_no=3")
    table.open()
    incremental.insert_new(table, committed_df)
    assert table.read().count() == 32


@pytest.mark.parametrize(
    "small_bytes, hashes", [(1 << 30, 0), (0, 0), (0, 4), (0, 1000)]
)
def test_insert_new_produces_same_rows_for_every_strategy(
    spark, table, monkeypatch, small_bytes, hashes
):
    monkeypatch.setattr(incremental, "SMALL_TABLE_BYTES", small_bytes)
    monkeypatch.setattr(incremental, "MAX_BROADCAST_HASHES", hashes)
    null_key_df = spark.createDataFrame([(None, "new")], table.schema)
    for _ in range(2):
        incremental.insert_new(
            table, numbered(spark, range(18, 35), "new").union(null_key_df)
        )
    assert_rows_equal(
        table.read(), [(n, "old" if n < 30 else "new") for n in range(35)]
    )


def test_incremental_load_does_not_shuffle_bucketed_table(spark, table):
    bucketed_table = replace(table, name="bucketed", buckets=8)
    bucketed_table.open()
    incremental.insert_new(bucketed_table, table.read())
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        new_rows_df = incremental.unseen(
            numbered(spark, range(29, 31), "new"), bucketed_table.read(), ["id"]
        )
        assert get_query_plan(new_rows_df).count("hashpartitioning") == 1
        assert_rows_equal(new_rows_df, [(30, "new")])


def test_batch_grouped_by_key_is_not_reshuffled(spark, table, monkeypatch):
    bucketed_table = replace(table, name="bucketed", buckets=3)
    plans = []
    bucketed_table.open()
    incremental.insert_new(bucketed_table, table.read())
    monkeypatch.setattr(
        Table, "append", lambda _, df, **__: plans.append(get_query_plan(df))
    )
    batch_df = spark.createDataFrame([(29, "b"), (30, "b"), (30, "a")], table.schema)
    incremental.insert_new(
        bucketed_table, batch_df.groupBy("id").agg(F.min("note").alias("note"))
    )
    assert "ENSURE_REQUIREMENTS" in plans[0] and "REPARTITION" not in plans[0]
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"


def test_large_write_uses_more_tasks_than_buckets(spark, table):
    bucketed_table = replace(table, name="bucketed", partitioning="0", buckets=1)
    bucketed_table.open()
    with session_settings(
        spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "10KB"}
    ):
        bucketed_table.append(
            spark.range(0, 40_000, 1, 4).withColumn("note", lit("new"))
        )
    rows_per_file_df = (
        bucketed_table.database.read(bucketed_table.name)
        .groupBy("_metadata.file_name")
        .count()
    )
    assert [row["count"] for row in rows_per_file_df.collect()] == [10_000] * 4


def test_high_water_mark_filter_has_microsecond_precision_and_is_pushed_down(
    spark, database
):
    timestamps = [(utc(2022, 7, 1, 0, 0, 0, microsecond),) for microsecond in (1, 2)]
    df = spark.createDataFrame(timestamps, "dwh_insert_date TIMESTAMP")
    assert incremental.read_high_water_mark(df.limit(0)) == utc(1970, 1, 1)
    high_water_mark = incremental.read_high_water_mark(df.limit(1))
    new_rows_df = incremental.filter_after_high_water_mark(
        database.replace(df, "raw"), high_water_mark
    )
    assert_rows_equal(new_rows_df, timestamps[1:])
    assert "GreaterThan(dwh_insert_date" in get_query_plan(new_rows_df)


def test_export_round_trips_strings_and_overwrites_larger_export(spark, tmp_path):
    texts = [
        None,
        "",
        " a ",
        'b,"c"',
        "d\\",
        "e\r\nf\r",
        "#g",
        "山",
        "\\N",
        "\0",
        "h\0i",
    ]
    df = spark.createDataFrame([(text, 1) for text in texts], "text STRING, n INT")
    assert_rows_equal(write_export(df, str(tmp_path)), [(text, 1) for text in texts])
    assert_rows_equal(
        write_export(df.filter("text = '#g'"), str(tmp_path)), [("#g", 1)]
    )


def test_export_rejects_directory_with_unrelated_files(spark, tmp_path):
    (tmp_path / "budget.csv").write_text("mine")
    with pytest.raises(FileExistsError, match="budget.csv"):
        write_export(spark.range(1), str(tmp_path))
    assert (tmp_path / "budget.csv").read_text() == "mine"


def test_scratch_data_is_isolated_within_shared_checkpoint_directory(spark, tmp_path):
    (tmp_path / "theirs").write_text("another job's file")
    # Spark core configs can only be changed in a running session when this flag is disabled.
    legacy_conf = {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    checkpoint_conf = {"spark.checkpoint.dir": str(tmp_path)}
    with session_settings(spark, legacy_conf), session_settings(spark, checkpoint_conf):
        materialized_df = materialize(spark.range(3))
        assert all(str(tmp_path) in path for path in materialized_df.inputFiles())
        release_scratch(spark)
    assert [path.name for path in tmp_path.iterdir()] == ["theirs"]


def test_failed_export_preserves_previous_output_and_empty_export_overwrites_it(
    spark, tmp_path
):
    write_export(spark.range(3), str(tmp_path))
    failing_df = spark.range(9).select(
        when(col("id") < 8, col("id")).otherwise(raise_error("made-up fault"))
    )
    with pytest.raises(Exception, match="made-up fault"):
        write_export(failing_df.toDF("id"), str(tmp_path))
    assert_rows_equal(
        read_export(spark, str(tmp_path), "id BIGINT"), [(0,), (1,), (2,)]
    )
    assert write_export(spark.range(0), str(tmp_path)).isEmpty()
