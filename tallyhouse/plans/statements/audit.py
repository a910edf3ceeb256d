"""Data quality checks for downloaded statements: inventory, validity and completeness.

Unless noted otherwise, functions take the numbered lines produced by ``sources.statements``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    date_sub,
    datediff,
    explode,
    floor,
    isnotnull,
    lead,
    least,
    lit,
    sequence,
    when,
)

from tallyhouse.functions.clock import month_start
from tallyhouse.functions.csv_text import get_field, split_fields
from tallyhouse.functions.money import cast_total, total
from tallyhouse.functions.parsing import parse_amount
from tallyhouse.operators.dedup import keep_last
from tallyhouse.operators.sequences import with_lag
from tallyhouse.plans.ledger.entries import ACCOUNT_KEY, is_valid
from tallyhouse.sources.statements import (
    LAYOUTS,
    PREAMBLE,
    REQUIRED_FIELDS,
    Layout,
    extract_entries,
    is_data_line,
    position,
    with_fields,
)
from tallyhouse.sources.tables import Database

# Line numbers of the summary amounts in a preamble, and the CSV field that holds each amount.
SUMMARY_LINES = {"opening": 2, "stated_credits": 3, "stated_debits": 4, "closing": 5}
SUMMARY_FIELD = 3
_LINES_PER_BLOCK = 4_096


def build_file_inventory(lines: DataFrame) -> DataFrame:
    """List every file with its layout, entry counts and date range."""
    layout = coalesce("layout", lit("ignored")).alias("layout")
    valid_date = when(is_valid(), col("date"))
    return (
        with_fields(lines)
        .groupBy("file_id", "owner_id", "file_name", layout)
        .agg(
            count_if(is_data_line()).alias("data_lines"),
            count(valid_date).alias("valid_entries"),
            F.min(valid_date).alias("first_date"),
            F.max(valid_date).alias("last_date"),
        )
    )


def count_header_variants(described_files: DataFrame) -> DataFrame:
    """Count files per distinct header and flag whether the header has all required columns."""
    has_required_fields = least(*map(position, REQUIRED_FIELDS)) > 0
    return (
        described_files.filter(col("layout").isNotNull())
        .groupBy("layout", "header")
        .agg(
            count("*").alias("files"),
            F.min("landed_at").alias("first_landed"),
            F.max("landed_at").alias("last_landed"),
            bool_and(has_required_fields).alias("loadable"),
        )
    )


def get_rejected_lines(lines: DataFrame) -> DataFrame:
    """Return the data lines rejected during loading, with the first invalid field as the reason."""
    reason = coalesce(*(when(col(name).isNull(), name) for name in REQUIRED_FIELDS))
    invalid = (
        extract_entries(lines)
        .filter(~is_valid())
        .withColumnRenamed("line", "line_text")
    )
    return invalid.select("file_id", "line_no", reason.alias("reason"), "line_text")


def quarantine_rejected_lines(
    lines: DataFrame, database: Database, table: str = "statement_rejects"
) -> DataFrame:
    """Overwrite a quarantine table with the rejected lines and return a scan of it."""
    return database.replace(get_rejected_lines(lines), table)


def deduplicate_across_files(lines: DataFrame) -> DataFrame:
    """Deduplicate entries across files, keeping repeats within a file as separate purchases.

    The number of rows returned for an entry is its maximum count in any single file.
    """
    return (
        extract_entries(lines)
        .filter(is_valid())
        .groupBy(*ACCOUNT_KEY, "file_id")
        .count()
        .groupBy(*ACCOUNT_KEY)
        .agg(F.max("count").cast("int").alias("purchases"))
        .select(
            *ACCOUNT_KEY, explode(sequence(lit(1), "purchases")).alias("occurrence")
        )
    )


def reconcile_balances(lines: DataFrame, layout: Layout = PREAMBLE) -> DataFrame:
    """Reconcile each statement's preamble summary against its entries, for the given layout."""
    is_summary_line = col("line_no").isin(*SUMMARY_LINES.values())
    summary_value = when(
        is_summary_line, get_field(split_fields(col("line")), SUMMARY_FIELD)
    )

    def get_summary_amount(line_no: int) -> Column:
        return F.max(when(col("line_no") == line_no, parse_amount("figure")))

    file_totals = (
        with_fields(lines.filter(col("layout") == layout.name), ["amount"])
        .withColumn("figure", summary_value)
        .groupBy("file_id")
        .agg(
            *(
                get_summary_amount(line_no).alias(name)
                for name, line_no in SUMMARY_LINES.items()
            ),
            total("amount", col("amount") > 0).alias("line_credits"),
            total("amount", col("amount") < 0).alias("line_debits"),
        )
    )
    credits = col("stated_credits")
    debits = col("stated_debits")
    is_balanced = (
        (col("line_credits") == credits)
        & (col("line_debits") == debits)
        & (col("opening") + credits + debits == col("closing"))
    )
    return file_totals.withColumn("balanced", coalesce(is_balanced, lit(False)))


def find_balance_breaks(
    lines: DataFrame, layouts: Sequence[Layout] = LAYOUTS
) -> DataFrame:
    """Find lines whose running balance differs from the previous balance plus their amount."""
    entries = _get_balance_entries(lines, "amount", layouts)
    lagged = with_lag(
        entries.select("file_id", "line_no", "amount", "balance", "step"),
        key=["file_id"],
        order=["step"],
        block=floor(col("step") / _LINES_PER_BLOCK),
        columns=["balance"],
    )
    expected = col("previous.balance") + coalesce("amount", lit(0))
    return lagged.filter(col("balance") != expected).select(
        "file_id",
        "line_no",
        "balance",
        cast_total(expected).alias("expected_balance"),
        cast_total(col("balance") - expected).alias("difference"),
    )


def get_month_end_balances(
    lines: DataFrame, layouts: Sequence[Layout] = LAYOUTS
) -> DataFrame:
    """Return the last reported balance per account and month, breaking ties by latest download."""
    dated_entries = _get_balance_entries(lines, "date", layouts).filter(
        isnotnull("date")
    )
    return keep_last(
        dated_entries.withColumn("month_start", month_start("date")),
        key=["owner_id", "account_id", "month_start"],
        order=["date", "landed_at", "file_id", "step"],
        values=["date", "balance", "file_id"],
    )


def _get_balance_entries(
    lines: DataFrame, field: str, layouts: Sequence[Layout]
) -> DataFrame:
    """Return entries that have a balance, with ``field`` and the chronological sort key ``step``."""
    balance_layouts = [layout for layout in layouts if "balance" in layout.columns]
    is_newest_first = col("layout").isin(
        [layout.name for layout in balance_layouts if layout.newest_first]
    )
    balance_lines = lines.filter(
        col("layout").isin([layout.name for layout in balance_layouts])
    )
    sort_key = when(is_newest_first, -col("line_no")).otherwise(col("line_no"))
    entries = extract_entries(balance_lines, [field, "balance"])
    return entries.filter(isnotnull("balance")).withColumn("step", sort_key)


def find_coverage_gaps(lines: DataFrame, min_days: int = 14) -> DataFrame:
    """Find gaps of at least ``min_days`` days between each account's statement periods."""
    account_columns = ["owner_id", "account_id"]
    # Merge files with the same start date, so a window partition has at most one row per day.
    periods = (
        extract_entries(lines)
        .filter(is_valid())
        .groupBy(*account_columns, "file_id")
        .agg(F.min("date").alias("first_date"), F.max("date").alias("last_date"))
        .groupBy(*account_columns, "first_date")
        .agg(F.max("last_date").alias("last_date"))
    )
    window = Window.partitionBy(*account_columns).orderBy("first_date")
    gaps = periods.select(
        *account_columns,
        date_add(F.max("last_date").over(window), 1).alias("gap_start"),
        date_sub(lead("first_date").over(window), 1).alias("gap_end"),
    )
    gaps_with_days = gaps.withColumn("days", datediff("gap_end", "gap_start") + 1)
    return gaps_with_days.filter(col("days") >= min_days)
