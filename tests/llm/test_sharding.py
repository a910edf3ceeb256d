"""Tests for shard assignment, using a pure-Python cumulative sum as the reference."""

from collections import Counter
from random import Random

import pytest
from pyspark.sql.functions import spark_partition_id

from tallyhouse.llm.sharding import assign_shards, write_shards
from tests.llm.support import (
    assert_clashing_columns_preserved,
    documents,
    collect_sorted_rows,
    make_documents,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, get_query_plan


@pytest.mark.parametrize("shards, partitions", [(1, 3), (16, 2), (16, 37)])
def test_shards_are_contiguous_and_balanced_regardless_of_partitioning(
    spark, shards, partitions
):
    rng = Random(1)
    texts = ["é" * rng.randrange(60) for _ in range(400)] + ["copy"] * 200
    sizes = [len(text.encode()) + 1 for text in texts]
    expected, shard_counts, offset = [], Counter(), 0
    for doc_id, size in enumerate(sizes):
        shard = int((offset + size / 2) * shards // sum(sizes))
        expected.append((doc_id, size, shard, shard_counts[shard]))
        shard_counts[shard], offset = shard_counts[shard] + 1, offset + size

    sharded = assign_shards(
        make_documents(spark, texts).repartition(5), shards, partitions=partitions
    )
    assert_rows_equal(sharded.select("doc_id", "size", "shard", "slot"), expected)
    for shard in range(shards):
        shard_size = sum(row[1] for row in expected if row[2] == shard)
        assert abs(shard_size - sum(sizes) / shards) <= max(sizes)
    assert not any(
        keyword in get_query_plan(sharded) for keyword in ("Python", "SinglePartition")
    )


def test_assigns_slots_to_null_duplicate_and_oversized_documents(spark):
    rows = [(None, None), (1, ""), (2, "ab"), (2, "ab"), (3, "x" * 300_000), (4, "z")]
    sharded = assign_shards(
        with_conflicting_columns(documents(spark, rows), "Shard", "size"), 4
    )
    assert_rows_equal(
        sharded.select("doc_id", "size", "shard", "slot"),
        [
            (None, 1, 0, 0),
            (1, 1, 0, 1),
            (2, 3, 0, 2),
            (2, 3, 0, 3),
            (3, 300_001, 2, 0),
            (4, 2, 3, 0),
        ],
    )
    assert_clashing_columns_preserved(collect_sorted_rows(sharded))


@pytest.mark.parametrize(
    "hot_source, hot_texts", [("hot", 900), (None, 900), ("hot", 1)]
)
def test_skewed_key_is_spread_across_partitions_and_stays_sorted(
    spark, hot_source, hot_texts
):
    hot_rows = [(n, f"{n % hot_texts:04}", None, hot_source) for n in range(900)]
    other_rows = [(n, f"{n:04}", None, f"{'az'[n % 2]}{n}") for n in range(900, 1_800)]
    sharded = assign_shards(
        documents(spark, hot_rows + other_rows), 4, order_by="source", partitions=12
    )
    actual = collect_sorted_rows(sharded.withColumn("task", spark_partition_id()))
    assert [row["doc_id"] for row in actual] == list(range(1_800))
    assert max(Counter(row["task"] for row in actual).values()) <= 300
    actual.sort(key=lambda row: (row["shard"], row["slot"]))
    assert [(row["shard"], row["slot"]) for row in actual] == [
        divmod(n, 450) for n in range(1_800)
    ]
    sources = [row["source"] or "" for row in actual]
    assert sources == sorted(sources)


def test_write_shards_preserves_text_order(spark, tmp_path):
    write_shards(
        assign_shards(make_documents(spark, "abcdef"), 2), str(tmp_path / "shards")
    )
    second_shard = spark.read.parquet(str(tmp_path / "shards" / "shard=1"))
    assert [row["text"] for row in collect_sorted_rows(second_shard, "slot")] == [
        "d",
        "e",
        "f",
    ]
