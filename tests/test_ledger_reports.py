"""Edge case tests for ledger reports and transaction matching, with hand-calculated results."""

from datetime import date
from decimal import Decimal

from pyspark.sql.functions import lit

from tallyhouse.plans.ledger import habits, matching, merchants, reports, rule_audit
from tallyhouse.plans.ledger.entries import get_charges
from tests.support import RULES, assert_rows_equal, create_batch_df


def test_transfer_matches_nearest_date_in_another_account(spark):
    entries_by_account = {
        1: [("2022-01-10", "out", -50), ("2022-01-10", "same account", 50)],
        2: [
            ("2022-01-12", "later", 50),
            ("2022-01-13", "edge", 50),
            ("2022-01-14", "late", 50),
        ],
        3: [
            ("2022-01-08", "b", 50),
            ("2022-01-08", "a", 50),
            ("2022-01-10", "other sum", 51),
        ],
    }
    ledger_df = create_batch_df(spark, 1).withColumn("account_id", lit(0))
    for account_id, entries in entries_by_account.items():
        ledger_df = ledger_df.union(
            create_batch_df(spark, 1, *entries * 2).withColumn(
                "account_id", lit(account_id)
            )
        )
    matched_df = matching.match_internal_transfers(ledger_df).select(
        "to_account_id", "to_description", "candidates"
    )
    assert_rows_equal(matched_df, [(3, "a", 4)])


def test_refund_matches_latest_charge_within_previous_sixty_days(spark):
    entries_df = create_batch_df(
        spark,
        1,
        ("2021-12-20", "SHOP 1", -9),
        ("2022-01-01", "SHOP 3", -9),
        ("2022-01-01", "SHOP 2", -9),
        ("2022-02-01", "OTHER", -9),
        ("2022-03-02", "Shop #9", 9),
        ("2022-03-03", "Shop #9", 9),
        ("2022-03-04", "SHOP 4", -9),
    )
    matched_df = matching.match_refunds(entries_df).select(
        "date", "purchase_description", "days_after"
    )
    assert_rows_equal(matched_df, [(date(2022, 3, 2), "SHOP 2", 60)])


def test_duplicate_charge_is_flagged_only_within_three_days_of_previous(spark):
    descriptions_by_date = {
        "2022-01-30": "Shop",
        "2022-02-02": " SHOP",
        "2022-02-06": "Shop",
    }
    duplicates_df = matching.find_duplicate_charges(
        create_batch_df(
            spark, 1, *((*entry, -9) for entry in descriptions_by_date.items())
        )
    )
    assert_rows_equal(
        duplicates_df.select("description", "previous_date"),
        [(" SHOP", date(2022, 1, 30))],
    )


def test_empty_months_are_zero_filled_and_carry_running_net_forward(spark):
    ledger_df = create_batch_df(
        spark, 1, ("2021-12-31", "a", 10), ("2022-02-01", "a", -4)
    )
    assert_rows_equal(
        reports.compute_cash_flow(ledger_df).drop("owner_id"),
        [
            (date(2021, 12, 1), 10, 0, 10, 10),
            (date(2022, 1, 1), 0, 0, 0, 10),
            (date(2022, 2, 1), 0, 4, -4, 6),
        ],
    )
    comparison_df = reports.compute_month_over_month(
        ledger_df.withColumn("category", lit("ANY"))
    )
    assert_rows_equal(
        comparison_df.select("previous_month", "three_month_sum"), [(0, 10), (0, 6)]
    )


def test_month_is_restated_only_after_grace_period(spark):
    on_time_df, late_df = (
        create_batch_df(spark, day, ("2022-11-02", "a", day)) for day in (14, 15)
    )
    restated_df = reports.find_late_restatements(on_time_df.union(late_df))
    assert_rows_equal(
        restated_df.select("closed_sum", "late_sum", "final_sum"), [(14, 15, 29)]
    )


def test_rule_conflicts_report_short_keyword_shadowing_longer_keyword(spark):
    ledger_df = create_batch_df(
        spark, 1, ("2022-01-01", "cold b", -1), ("2022-01-01", "cold a", -1)
    )
    assert_rows_equal(
        rule_audit.count_rule_conflicts(ledger_df, RULES),
        [(4, 5, "DINING", "FUEL", 2, "cold a")],
    )


def test_detects_recurring_charge_and_price_change(spark):
    prices = [8, 8, 8, 10, 10]
    entries = (
        (f"2022-0{month}-03", f"GYM {month}", -price)
        for month, price in enumerate(prices, 1)
    )
    charges_df = get_charges(create_batch_df(spark, 1, *entries))
    recurring_df = habits.find_recurring_charges(charges_df).select(
        "merchant", "monthly_gaps", "last_spend"
    )
    assert_rows_equal(recurring_df, [("gym", 4, 10)])
    assert_rows_equal(
        habits.find_price_changes(charges_df),
        [(1, "gym", date(2022, 4, 3), 8, 10, 0.25)],
    )


def test_spend_outlier_must_exceed_ten_times_lower_median(spark):
    amounts = [1, 1, 1, 1, 2, 3, 3, 3, 20, 21]
    ledger_df = create_batch_df(
        spark, 1, *(("2022-01-01", f"old {n}", -x) for n, x in enumerate(amounts))
    )
    outliers_df = habits.find_spend_outliers(get_charges(RULES.label(ledger_df)))
    assert_rows_equal(
        outliers_df.select("amount", "charges", "median_spend"), [(Decimal(-21), 10, 2)]
    )


def test_merchant_names_cluster_transitively_at_edit_distance_one_unless_short(spark):
    clustered_names = ["mill diner", "mill dine", "mill din", "hill din", "h🙂ll din"]
    unmatched_names = ["mill di", "mill dnier"]
    ledger_df = create_batch_df(
        spark,
        1,
        *(
            ("2022-01-01", name, -1)
            for name in [*clustered_names, *unmatched_names, "MILL DINE 2"]
        ),
    )
    clusters_df = merchants.cluster_merchant_names(ledger_df).select(
        "merchant", "group_name", "group_size"
    )
    assert_rows_equal(
        clusters_df,
        [(n, "mill dine", 5) for n in clustered_names]
        + [(n, n, 1) for n in unmatched_names],
    )
