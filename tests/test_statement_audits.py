"""Tests for statement file audits against hand-calculated results."""

from datetime import date
from decimal import Decimal

from tallyhouse.plans.statements import audit
from tallyhouse.sources.datasets import SCHEMAS
from tallyhouse.sources.statements import extract_lines
from tests.support import STATEMENTS, assert_rows_equal, utc

CHECKING_HEADER = "Details,Posting Date,Description,Amount,Balance\n"


def lines(spark, file_name: str, *contents: str):
    files = [
        (file_id, 1, 1, utc(2023, 1, 1), file_name, content)
        for file_id, content in enumerate(contents)
    ]
    return extract_lines(spark.createDataFrame(files, SCHEMAS["statement_files"]))


def test_missing_line_fails_reconciliation_and_breaks_running_balance(spark):
    original_csv = STATEMENTS["stmt_01.csv"]
    # Simulate a corrupted file by removing one transaction.
    lines_df = lines(
        spark,
        "stmt",
        original_csv,
        original_csv.replace('02/02/2022,SALARY,"2,500.00","3,500.00"', ""),
    )
    assert_rows_equal(
        audit.reconcile_balances(lines_df).select("file_id", "balanced"),
        [(0, True), (1, False)],
    )
    assert_rows_equal(
        audit.find_balance_breaks(lines_df),
        [(1, 10, Decimal("2265.5"), Decimal("-234.5"), 2500)],
    )
    assert_rows_equal(
        audit.get_rejected_lines(lines_df).drop("line_text"),
        [(0, 8, "amount"), (1, 8, "amount")],
    )


def test_finds_all_balance_breaks_in_large_reverse_ordered_file(spark):
    row_count = 10_000
    content = CHECKING_HEADER + "".join(
        f"D,1/1/2022,x,1,{2 * n}\n" for n in range(row_count, 0, -1)
    )
    breaks_df = audit.find_balance_breaks(lines(spark, "bank", content)).select(
        "line_no", "difference"
    )
    assert_rows_equal(breaks_df, [(line_no, 1) for line_no in range(2, row_count + 1)])


def test_cross_file_deduplication_preserves_duplicates_within_a_file(spark):
    card_csv = STATEMENTS["bank_card.csv"]
    deduped_df = audit.deduplicate_across_files(
        lines(spark, "bank", card_csv, card_csv)
    ).select("description", "occurrence")
    assert_rows_equal(
        deduped_df,
        [("OLD MILL DINER", 1), ("OLD MILL DINER", 2), ("BOLT, NUT AND CO", 1)],
    )


def test_coverage_gaps_ignore_nested_periods_and_short_gaps(spark):
    periods = [("1/1", "3/1"), ("1/5", "1/6"), ("3/15", "3/20"), ("4/4", "4/4")]
    contents = (
        CHECKING_HEADER + "".join(f"D,{day}/2022,x,1\n" for day in period)
        for period in periods
    )
    gaps_df = audit.find_coverage_gaps(lines(spark, "bank", *contents))
    assert_rows_equal(gaps_df, [(1, 1, date(2022, 3, 21), date(2022, 4, 3), 14)])
