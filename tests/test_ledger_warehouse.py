"""Tests for ledger warehouse loads, failure recovery and corrections."""

from dataclasses import replace

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import lit

from tallyhouse.operators.rules import Rule, RuleSet
from tallyhouse.operators.shaping import union_by_name
from tallyhouse.plans.ledger import corrections
from tallyhouse.plans.ledger.entries import ACCOUNT_KEY
from tallyhouse.plans.ledger.stored_report import IncrementalReport
from tallyhouse.plans.ledger.warehouse import LedgerWarehouse, make_sql_labeller
from tallyhouse.plans.ledger.withdrawal import roll_back_batches
from tallyhouse.session import session_settings
from tallyhouse.sources.datasets import SCHEMAS
from tallyhouse.sources.tables import Table, TableMismatchError
from tests.support import (
    RULES,
    InjectedFailure,
    assert_rows_equal,
    create_batch_df,
    interrupt,
    get_query_plan,
    rows,
    unreadable,
    utc,
)

DINER = "2022-01-05", "old", -1
BOLT_ENTRY = "2022-02-05", "bolt", -2
PROMO_ENTRY = "2021-02-05", "promo", -4
NEW_RULES = RuleSet([Rule(1, "TOOLS", "%bolt%"), Rule(2, "DINING", "%old%")])


@pytest.fixture
def ledger(database) -> LedgerWarehouse:
    return LedgerWarehouse(database)


def labels(ledger: LedgerWarehouse) -> list[tuple]:
    """Return sorted (description, load day, category) tuples for labelled rows without nulls."""
    stored_rows = rows(
        ledger.labelled.read().dropna(), "description", "dwh_insert_date", "category"
    )
    return sorted(
        (description, loaded_at.day, category)
        for description, loaded_at, category in stored_rows
    )


def test_overlapping_batches_are_deduplicated_keeping_first_load_timestamp(
    spark, ledger
):
    ledger.load(create_batch_df(spark, 1, DINER, BOLT_ENTRY, BOLT_ENTRY), RULES.label)
    ledger.load(
        create_batch_df(
            spark, 2, BOLT_ENTRY, PROMO_ENTRY, ("2022-01-05", None, -1), (None, "x", 1)
        ),
        RULES.label,
    )
    ledger.load(create_batch_df(spark, 3, BOLT_ENTRY, PROMO_ENTRY), interrupt)
    ledger.load(create_batch_df(spark, 4), interrupt)
    assert labels(ledger) == [
        ("bolt", 1, "HOME"),
        ("old", 1, "DINING"),
        ("promo", 2, "SHOPPING"),
    ]
    assert ledger.raw.read().count() == 3
    assert len(spark.catalog.listTables(ledger.database.name)) == 2


def test_new_rules_label_only_new_transactions(spark, ledger):
    ledger.load(create_batch_df(spark, 1, BOLT_ENTRY), RULES.label)
    ledger.load(
        create_batch_df(spark, 2, BOLT_ENTRY, ("2020-01-01", "bolt", -2)),
        NEW_RULES.label,
    )
    assert labels(ledger) == [("bolt", 1, "HOME"), ("bolt", 2, "TOOLS")]


def test_load_interrupted_between_writes_resumes_without_input(spark, ledger):
    with pytest.raises(InjectedFailure):
        ledger.load(create_batch_df(spark, 1, DINER), interrupt)
    assert labels(ledger) == []
    LedgerWarehouse(ledger.database).label_pending(RULES.label)
    assert labels(ledger) == [("old", 1, "DINING")]


def test_partial_labelled_write_is_recovered_even_below_watermark(spark, ledger):
    batches_df = create_batch_df(spark, 1, DINER).union(
        create_batch_df(spark, 2, BOLT_ENTRY, PROMO_ENTRY)
    )
    ledger.load(
        batches_df, lambda raw_df: RULES.label(raw_df).filter("description = 'promo'")
    )
    ledger.load(create_batch_df(spark, 3, ("2022-03-01", "x", 1)), RULES.label)
    assert [row[:2] for row in labels(ledger)] == [
        ("bolt", 2),
        ("old", 1),
        ("promo", 2),
        ("x", 3),
    ]


def test_batch_older_than_watermark_is_still_labelled(spark, ledger):
    ledger.load(create_batch_df(spark, 5, DINER), RULES.label)
    ledger.load(create_batch_df(spark, 1, DINER, BOLT_ENTRY), RULES.label)
    assert labels(ledger) == [("bolt", 1, "HOME"), ("old", 5, "DINING")]


def test_account_key_keeps_identical_purchases_from_different_accounts(spark, database):
    array_expr = "array((1, NULL), (1, 'b'), (1, 'a'), (2, NULL))"
    variants_expr = f"inline({array_expr}) AS (account_id, bank_category)"
    ledger = LedgerWarehouse(database, key=ACCOUNT_KEY, carry=("bank_category",))
    ledger.store_new(create_batch_df(spark, 1, DINER).selectExpr("*", variants_expr))
    assert_rows_equal(
        ledger.raw.read().select("account_id", "bank_category"), [(1, "a"), (2, None)]
    )


def test_reset_leaves_only_a_seed_row_that_is_never_published(spark, ledger, tmp_path):
    ledger.reset()
    ledger.load(create_batch_df(spark, 1, DINER), RULES.label)
    assert ledger.labelled.read().count() == 2
    assert rows(ledger.publish(str(tmp_path)), "description") == [("old",)]
    ledger.reset()
    assert_rows_equal(
        ledger.status(), [("raw", 0, None, 0), ("labelled", 1, utc(1970, 1, 1), 0)]
    )


def test_interrupted_reset_does_not_cause_duplicates(spark, ledger, monkeypatch):
    ledger.load(create_batch_df(spark, 1, DINER), RULES.label)
    with monkeypatch.context() as patch, pytest.raises(InjectedFailure):
        patch.setattr(Table, "open", interrupt)
        ledger.reset()
    ledger.load(create_batch_df(spark, 2, DINER), RULES.label)
    assert labels(ledger) == [("old", 1, "DINING")]


def test_load_rejects_null_insert_date(spark, ledger):
    invalid_df = create_batch_df(spark, 1, DINER).withColumn(
        "dwh_insert_date", lit(None).cast("timestamp")
    )
    with pytest.raises(Exception, match="without dwh_insert_date"):
        ledger.load(invalid_df, RULES.label)
    assert ledger.raw.read().isEmpty()


def test_partially_rewritten_ledger_is_not_published(
    spark, ledger, monkeypatch, tmp_path
):
    ledger.load(create_batch_df(spark, 1, BOLT_ENTRY), RULES.label)
    with monkeypatch.context() as patch, pytest.raises(InjectedFailure):
        patch.setattr(Table, "_finish_rewrite", interrupt)
        corrections.relabel(ledger, NEW_RULES, "second")
    with pytest.raises(RuntimeError, match="unfinished"):
        ledger.publish(str(tmp_path))
    assert corrections.relabel(ledger, NEW_RULES, "second").count() == 1
    assert rows(ledger.publish(str(tmp_path)), "category") == [("TOOLS",)]


def test_relabel_recovers_from_failure_and_logs_each_change_once(
    spark, ledger, monkeypatch
):
    ledger.load(create_batch_df(spark, 1, DINER, BOLT_ENTRY, PROMO_ENTRY), RULES.label)
    with monkeypatch.context() as patch, pytest.raises(InjectedFailure):
        patch.setattr(Table, "rewrite", interrupt)
        corrections.relabel(ledger, NEW_RULES, "second")
    change_log_df = corrections.relabel(ledger, NEW_RULES, "second").select(
        "old_category", "new_category"
    )
    assert_rows_equal(change_log_df, [("HOME", "TOOLS"), ("SHOPPING", "UNCLASSIFIED")])
    assert labels(ledger) == [
        ("bolt", 1, "TOOLS"),
        ("old", 1, "DINING"),
        ("promo", 1, "UNCLASSIFIED"),
    ]
    assert corrections.relabel(ledger, NEW_RULES, "third").isEmpty()


def test_latest_review_overrides_rules_until_cleared(spark, ledger):
    def apply_review(review_id: int, day: int, category: str | None) -> tuple:
        reviews = [(review_id, 1, utc(2023, 2, day), "bolt", category)]
        corrections.merge_reviews(
            ledger, spark.createDataFrame(reviews, SCHEMAS["category_reviews"])
        )
        (row,) = rows(ledger.labelled.read(), "category", "source")
        return row

    ledger.load(create_batch_df(spark, 1, BOLT_ENTRY), RULES.label)
    assert apply_review(1, 5, "GIFTS") == ("GIFTS", "review")
    corrections.relabel(ledger, NEW_RULES, "second")
    assert apply_review(2, 4, "OLDER") == ("GIFTS", "review")
    assert apply_review(3, 5, None) == ("TOOLS", "rule")


@pytest.mark.parametrize("stop_in", ["rewrite", "_finish_rewrite"])
def test_incremental_report_does_not_double_count_after_failure(
    spark, database, monkeypatch, stop_in
):
    report = IncrementalReport(database, RULES, excluded="SHOPPING")
    report.add(create_batch_df(spark, 1, DINER, BOLT_ENTRY))
    late_df = create_batch_df(
        spark, 2, BOLT_ENTRY, PROMO_ENTRY, ("2022-01-20", "cold", -10)
    )
    with monkeypatch.context() as patch, pytest.raises(InjectedFailure):
        patch.setattr(Table, stop_in, interrupt)
        report.add(late_df)
    report.add(create_batch_df(spark, 3))
    report.add(late_df)
    assert_rows_equal(
        report.read(),
        [
            (1, 2022, 1, "DINING", 2, -11, utc(2023, 1, 2)),
            (1, 2022, 2, "HOME", 1, -2, utc(2023, 1, 1)),
        ],
    )


def test_single_month_batch_prunes_other_month_partitions(spark, ledger):
    ledger.load(create_batch_df(spark, 1, DINER, BOLT_ENTRY, PROMO_ENTRY), RULES.label)
    other_months = [202102, 202201]
    with unreadable(ledger.raw.read(other_months), ledger.labelled.read(other_months)):
        ledger.load(
            create_batch_df(spark, 2, BOLT_ENTRY, ("2022-02-06", "cold", -3)),
            RULES.label,
        )
    with unreadable(ledger.raw.read(), ledger.labelled.read()):
        ledger.load(create_batch_df(spark, 3), interrupt)
    assert [row[:2] for row in labels(ledger)] == [
        ("bolt", 1),
        ("cold", 2),
        ("old", 1),
        ("promo", 1),
    ]


def test_load_does_not_shuffle_existing_rows_by_default(spark, ledger, monkeypatch):
    ledger.store_new(create_batch_df(spark, 1, DINER, BOLT_ENTRY))
    plans = []
    monkeypatch.setattr(
        Table, "append", lambda _, df, **__: plans.append(get_query_plan(df))
    )
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "50",
    }
    with session_settings(spark, settings):
        ledger.store_new(create_batch_df(spark, 2, BOLT_ENTRY))
    plan_lines = plans[0].partition("\n\n")[0].splitlines()
    assert [line.split("- ")[1].split()[0] for line in plan_lines[-4:]] == [
        "Sort",
        "Project",
        "Filter",
        "Scan",
    ]
    assert "raw_ledger" in plan_lines[-1] and "Bucketed: true" in plans[0]


def test_failure_after_labelled_write_does_not_cause_duplicates(
    spark, ledger, monkeypatch
):
    ledger.load(create_batch_df(spark, 1, DINER), RULES.label)
    ledger.store_new(create_batch_df(spark, 2, ("2022-01-06", "bolt", -1)))
    with monkeypatch.context() as patch, pytest.raises(InjectedFailure):
        patch.setattr(Table, "row_counts", interrupt)
        ledger.label_pending(RULES.label)
    ledger.label_pending(RULES.label)
    assert labels(ledger) == [("bolt", 2, "HOME"), ("old", 1, "DINING")]


def test_table_rejects_mismatched_key_or_bucket_count(spark, ledger):
    replace(ledger, buckets=3).store_new(create_batch_df(spark, 1, DINER))
    for mismatched_ledger in (
        replace(ledger, key=ACCOUNT_KEY),
        replace(ledger, buckets=4),
    ):
        with pytest.raises(TableMismatchError):
            mismatched_ledger.raw.open()
    ledger.load(create_batch_df(spark, 2, DINER), RULES.label)
    assert labels(ledger) == [("old", 1, "DINING")]


def review(spark, *overrides: tuple[str, str]):
    reviews = [
        (n, 1, utc(2023, 2, 1), *override) for n, override in enumerate(overrides)
    ]
    return spark.createDataFrame(reviews, SCHEMAS["category_reviews"])


@pytest.mark.parametrize("keep_reviews, category", [(False, "HOME"), (True, "GIFTS")])
def test_reset_clears_change_log_and_optionally_keeps_reviews(
    spark, ledger, keep_reviews, category
):
    ledger.load(create_batch_df(spark, 1, BOLT_ENTRY), RULES.label)
    corrections.relabel(ledger, NEW_RULES, "second")
    corrections.merge_reviews(ledger, review(spark, ("bolt", "GIFTS")))
    ledger.reset(keep_reviews)
    assert corrections.relabel(ledger, NEW_RULES, "second").isEmpty()
    ledger.load(create_batch_df(spark, 2, BOLT_ENTRY), RULES.label)
    corrections.merge_reviews(ledger, review(spark))
    assert labels(ledger) == [("bolt", 2, category)]


@pytest.mark.parametrize("listed_owners", [0, 1_000])
def test_merge_processes_only_new_reviews_and_new_months(
    spark, ledger, monkeypatch, listed_owners
):
    monkeypatch.setattr(corrections, "MAX_LISTED_OWNERS", listed_owners)
    ledger.load(create_batch_df(spark, 1, DINER, PROMO_ENTRY), RULES.label)
    corrections.merge_reviews(ledger, review(spark, ("bolt", "GIFTS")))
    with unreadable(ledger.labelled.read()):
        ledger.load(create_batch_df(spark, 2, BOLT_ENTRY), RULES.label)
        corrections.merge_reviews(ledger, review(spark))
    unaffected_files = ledger.labelled.read([202102, 202202]).inputFiles()
    corrections.merge_reviews(ledger, review(spark, ("old", "FUN")))
    assert set(unaffected_files) < set(ledger.labelled.read().inputFiles())
    assert labels(ledger) == [
        ("bolt", 2, "GIFTS"),
        ("old", 1, "FUN"),
        ("promo", 1, "SHOPPING"),
    ]


def test_sql_targets_independently_process_each_raw_row_once(spark, ledger):
    large_ledger = replace(ledger, labelled_name="large", keeps_rows=False)
    input_batches = []

    def label_large_charges(raw_df):
        input_batches.append(sorted(rows(raw_df, "description")))
        return make_sql_labeller(
            "SELECT *, 'LARGE' AS category FROM {raw} WHERE amount < -1"
        )(raw_df)

    large_ledger.load(create_batch_df(spark, 2, DINER, BOLT_ENTRY), label_large_charges)
    ledger.load(create_batch_df(spark, 3, ("2022-01-09", "cold", -9)), RULES.label)
    with pytest.raises(AnalysisException):
        large_ledger.label_pending(
            make_sql_labeller("SELECT *, missing AS category FROM {raw}")
        )
    for _ in range(2):
        large_ledger.label_pending(label_large_charges)
    assert input_batches == [[("bolt",), ("old",)], [("cold",)]]
    assert labels(large_ledger) == [("bolt", 2, "LARGE"), ("cold", 3, "LARGE")]
    assert len(labels(ledger)) == 3


@pytest.mark.parametrize("stop_at", ["labelled_ledger", "raw_ledger"])
def test_rollback_recovers_from_failure_and_tracks_rolled_back_periods(
    spark, ledger, monkeypatch, stop_at
):
    def roll_back_day(day: int) -> list[tuple]:
        rollback_log_df = roll_back_batches(
            ledger, entries_df, utc(2023, 1, day), utc(2023, 1, day + 1)
        )
        return sorted(rows(rollback_log_df, "description", "category", "action"))

    def finish_rewrite_or_fail(table: Table) -> None:
        (interrupt if table.name == stop_at else original_finish_rewrite)(table)

    batches = (
        (1, DINER),
        (2, DINER, BOLT_ENTRY, PROMO_ENTRY),
        (3, BOLT_ENTRY),
        (4, BOLT_ENTRY),
    )
    entries_df = union_by_name(create_batch_df(spark, *batch) for batch in batches)
    original_finish_rewrite = Table._finish_rewrite
    ledger.load(entries_df, RULES.label)
    assert roll_back_day(3) == []
    with monkeypatch.context() as patch, pytest.raises(InjectedFailure):
        patch.setattr(Table, "_finish_rewrite", finish_rewrite_or_fail)
        roll_back_day(2)
    for _ in range(2):
        assert roll_back_day(2) == [
            ("bolt", "HOME", "restamped"),
            ("promo", "SHOPPING", "removed"),
        ]
    ledger.label_pending(RULES.label)
    assert labels(ledger) == [("bolt", 4, "HOME"), ("old", 1, "DINING")]
    assert_rows_equal(
        ledger.raw.read(), rows(ledger.labelled.read(), *ledger.raw.read().columns)
    )


def test_rolled_back_batch_is_removed_from_each_target_and_can_be_reloaded(
    spark, ledger
):
    entries_df = create_batch_df(spark, 1, DINER)
    other_ledger = replace(ledger, labelled_name="other")
    for target in (ledger, other_ledger):
        target.load(entries_df, RULES.label)
    for target in (ledger, other_ledger):
        roll_back_batches(target, entries_df, utc(2023, 1, 1), utc(2023, 1, 2))
        assert labels(target) == []
    ledger.load(entries_df, RULES.label)
    assert labels(ledger) == [("old", 1, "DINING")]
