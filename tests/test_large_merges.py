"""Tests for merging reviews into a ledger that is too large for a full shuffle."""

import pytest

from tallyhouse.operators import membership, partitioning
from tallyhouse.plans.ledger import corrections
from tallyhouse.plans.ledger.warehouse import LedgerWarehouse
from tallyhouse.sources.datasets import SCHEMAS
from tests.support import RULES, assert_rows_equal, create_batch_df, utc


@pytest.mark.parametrize("max_blocks, most_others", [(1_000, 500), (1, 9_000)])
def test_bloom_filter_has_no_false_negatives_even_when_saturated(
    spark, monkeypatch, max_blocks, most_others
):
    monkeypatch.setattr(membership, "MAX_BLOCKS", max_blocks)
    candidates_df = membership.with_bloom_filter_match(
        spark.range(10_000), spark.range(1_000), "may"
    ).filter("may")
    assert candidates_df.filter("id < 1000").count() == 1_000
    assert candidates_df.filter("id >= 1000").count() <= most_others


def test_unreviewed_rows_bypass_join_and_are_preserved(spark, database, monkeypatch):
    def join_spy(df, *args):
        join_input_counts.append(df.count())
        return partitioning.balanced_join(df, *args)

    def merge_reviews(day: int, *overrides: tuple[str, str | None]) -> None:
        reviews = [
            (n, 1, utc(2023, 2, day), *override)
            for n, override in enumerate(overrides, 10 * day)
        ]
        schema = SCHEMAS["category_reviews"]
        corrections.merge_reviews(ledger, spark.createDataFrame(reviews, schema))

    ledger = LedgerWarehouse(database, buckets=2)
    join_input_counts = []
    entries = ((f"2022-0{1 + n % 2}-05", f"bolt {n}", -1) for n in range(200))
    ledger.load(create_batch_df(spark, 1, *entries), RULES.label)
    monkeypatch.setattr(partitioning, "TASK_SOURCE_BYTES", 2_000, raising=False)
    monkeypatch.setattr(corrections, "balanced_join", join_spy)
    merge_reviews(1, ("bolt 0", "GIFTS"), ("bolt 2", "GIFTS"))
    merge_reviews(2, ("bolt 1", "FUN"), ("bolt 2", None))
    assert max(join_input_counts) == 2
    expected = [("bolt 0", "GIFTS", "review"), ("bolt 1", "FUN", "review")]
    expected += [(f"bolt {n}", "HOME", "rule") for n in range(2, 200)]
    assert_rows_equal(
        ledger.labelled.read().select("description", "category", "source"), expected
    )
