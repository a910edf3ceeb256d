"""Individual ledger pipeline steps, exposed as standalone queries for inspecting a data directory."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lower

from tallyhouse.functions import parsing
from tallyhouse.functions.clock import year_and_month
from tallyhouse.functions.text import matches_like_pattern
from tallyhouse.operators import incremental, shaping
from tallyhouse.operators.adhoc import run_sql
from tallyhouse.operators.rules import RuleSet, with_categories
from tallyhouse.plans.ledger import inputs, load_audit, reports
from tallyhouse.plans.ledger.entries import (
    BANK_CATEGORY_KEY,
    TRANSACTION_KEY,
    first_copies,
)
from tallyhouse.plans.ledger.inputs import STATELESS_RULES
from tallyhouse.scratch import scratch_path
from tallyhouse.sources.datasets import read_rule_set, read_table
from tallyhouse.sources.export import format_for_export, write_export

# Maps column names in staged data and bank exports to ledger column names.
LEDGER_COLUMN_MAPPING = {
    "date_text": "date",
    "amount_text": "amount",
    "Transaction Date": "date",
    "Posting Date": "date",
    "Category": "bank_category",
}

LARGEST_CHARGES_SQL = """
    WITH charges AS (
        SELECT owner_id, year(date) AS year, -amount AS spend FROM {ledger} WHERE amount < 0
    )
    SELECT owner_id, year, count(*) AS charges, max(spend) AS largest_spend
    FROM charges
    GROUP BY owner_id, year
"""


def rename_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rename staged columns to match the ledger schema. Missing columns are ignored."""
    return _read_staged(spark, data_dir).withColumnsRenamed(LEDGER_COLUMN_MAPPING)


def normalize_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw staged amount alongside its parsed value."""
    amount = parsing.parse_amount("amount_text").alias("amount")
    return _read_staged(spark, data_dir).select("owner_id", "amount_text", amount)


def parse_us_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw staged date alongside its parsed value."""
    date = parsing.parse_us_date("date_text").alias("date")
    return _read_staged(spark, data_dir).select("owner_id", "date_text", date)


def drop_null_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop entries with a null in any key column, including the bank category."""
    return shaping.drop_rows_with_nulls(
        inputs.entries(spark, data_dir).select(*BANK_CATEGORY_KEY)
    )


def distinct_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the valid entries to one row per transaction."""
    return inputs.transactions(spark, data_dir)


def stamp_batch(
    spark: SparkSession, data_dir: str, load_timestamp: datetime = datetime(2023, 3, 1)
) -> DataFrame:
    """Add the same load timestamp to all transactions."""
    return shaping.with_load_timestamp(
        inputs.transactions(spark, data_dir), load_timestamp
    )


def cast_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the timestamped transactions to spreadsheet-compatible string and double columns."""
    formatted = format_for_export(first_copies(inputs.entries(spark, data_dir)))
    return formatted.withColumns(
        {"date": col("date").cast("string"), "amount": col("amount").cast("double")}
    )


def extract_year_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the reporting year and month to each transaction."""
    return inputs.transactions(spark, data_dir).select(
        *TRANSACTION_KEY, *year_and_month("date")
    )


def max_high_water(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the high-water mark (latest load timestamp) of the staged rows."""
    return incremental.high_water(_read_staged(spark, data_dir))


def filter_after_high_water(
    spark: SparkSession, data_dir: str, high_water_mark: datetime = datetime(2022, 1, 1)
) -> DataFrame:
    """Return the staged rows loaded after ``high_water_mark``."""
    return incremental.filter_after_high_water_mark(
        _read_staged(spark, data_dir), high_water_mark
    )


def check_batch_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each batch for missing dates, descriptions and amounts."""
    return load_audit.batch_checks(inputs.entries(spark, data_dir))


def match_like(
    spark: SparkSession,
    data_dir: str,
    contains: str = "Petrol",
    ends_with: str = "DUES",
    not_contains: str = "falls",
) -> DataFrame:
    """Test each staged description against the three types of LIKE pattern that rules use."""
    description_lower = lower("description")
    return _read_staged(spark, data_dir).select(
        "owner_id",
        "description",
        matches_like_pattern(description_lower, f"%{contains}%").alias("contains_text"),
        matches_like_pattern(description_lower, f"%{ends_with}").alias(
            "ends_with_text"
        ),
        (~matches_like_pattern(description_lower, f"%{not_contains}%")).alias(
            "lacks_text"
        ),
    )


def classify_first_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each transaction with the category of the first matching warehouse rule."""
    return inputs.labelled(spark, data_dir)


def classify_amount_guard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each transaction with and without the rules that test the amount's sign."""
    rules = read_rule_set(spark, data_dir, STATELESS_RULES)
    baseline_rules = RuleSet(rule for rule in rules.rules if rule.amount_sign is None)
    transactions = inputs.transactions(spark, data_dir)
    return with_categories(
        transactions, category=rules, without_sign_rules=baseline_rules
    )


def classify_source_override(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each transaction with and without the rules that test the bank category."""
    rules = read_rule_set(spark, data_dir, STATELESS_RULES)
    baseline_rules = RuleSet(rule for rule in rules.rules if rule.bank_category is None)
    transactions = inputs.transactions(spark, data_dir, BANK_CATEGORY_KEY)
    return with_categories(
        transactions, category=rules, without_bank_rules=baseline_rules
    )


def map_label_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each transaction with its category and the two parent levels of the hierarchy."""
    return inputs.read_transactions_with_hierarchy(spark, data_dir)


def filter_exclude_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the labelled transactions included in the monthly report."""
    return inputs.read_report_transactions(spark, data_dir)


def sum_by_month_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum amounts by owner, month and warehouse category, with no categories excluded."""
    return reports.compute_monthly_totals(inputs.labelled(spark, data_dir))


def sort_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly totals per warehouse category in chronological order."""
    return reports.order_by_period(sum_by_month_label(spark, data_dir))


def sql_over_frame(
    spark: SparkSession, data_dir: str, query: str = LARGEST_CHARGES_SQL
) -> DataFrame:
    """Run a SQL query against the transactions before labelling, referenced as ``{ledger}``."""
    return run_sql(query, ledger=inputs.transactions(spark, data_dir))


def sink_report_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the timestamped transactions as CSV, then read the export back and return it."""
    transactions = first_copies(inputs.entries(spark, data_dir))
    return write_export(transactions, output_dir or scratch_path(spark, "export"))


def _read_staged(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "staged_transactions")
