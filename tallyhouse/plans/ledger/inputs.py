"""Read and prepare the inputs for the ledger queries from a data directory."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyhouse.operators.rules import UNCLASSIFIED, with_category_levels
from tallyhouse.plans.ledger.entries import (
    BANK_CATEGORY_KEY,
    TRANSACTION_KEY,
    get_distinct_transactions,
    parse_entries,
)
from tallyhouse.plans.ledger.reports import label_for_report
from tallyhouse.sources.datasets import (
    read_bounded,
    read_rule_set,
    read_parallelized,
    read_table,
)

# Rule set names for the stored ledger, the monthly report and the full refresh, respectively.
WAREHOUSE_RULES = "warehouse"
REPORT_RULES = "report"
STATELESS_RULES = "stateless"


def entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all staged rows and parse their dates and amounts."""
    return parse_entries(read_parallelized(spark, data_dir, "staged_transactions"))


def read_entries_for_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the parsed entries for a load, keeping tasks small regardless of row group size."""
    table_name = "staged_transactions"
    return parse_entries(
        read_bounded(spark, f"{data_dir}/{table_name}.parquet", table_name)
    )


def transactions(
    spark: SparkSession, data_dir: str, key: Sequence[str] = TRANSACTION_KEY
) -> DataFrame:
    """Read the transactions, deduplicated by ``key``."""
    return get_distinct_transactions(entries(spark, data_dir), key)


def labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the transactions and label them with the warehouse rules."""
    return read_rule_set(spark, data_dir, WAREHOUSE_RULES).label(
        transactions(spark, data_dir)
    )


def read_unlabelled_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the transactions that match no warehouse rule."""
    return labelled(spark, data_dir).filter(col("category") == UNCLASSIFIED)


def read_report_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the transactions with their report categories, excluding external transfers."""
    return label_for_report(
        transactions(spark, data_dir), read_rule_set(spark, data_dir, REPORT_RULES)
    )


def read_transactions_with_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the transactions, deduplicated by ``BANK_CATEGORY_KEY``, with all three label levels."""
    rules = read_rule_set(spark, data_dir, STATELESS_RULES)
    labelled_rows = rules.label(transactions(spark, data_dir, BANK_CATEGORY_KEY))
    return with_category_levels(
        labelled_rows, read_table(spark, data_dir, "category_levels")
    )
