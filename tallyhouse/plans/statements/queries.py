"""Entry points for running the statement audits against a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.plans.statements import audit
from tallyhouse.plans.statements.inputs import statement_files, read_statement_lines
from tallyhouse.sources.statements import describe_files
from tallyhouse.sources.tables import Database, create_scratch_database


def statement_file_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every downloaded file with its layout, entry counts and date range."""
    return audit.build_file_inventory(read_statement_lines(spark, data_dir))


def statement_header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the banks' header variants and flag those missing a required column."""
    return audit.count_header_variants(describe_files(statement_files(spark, data_dir)))


def statement_rejects(
    spark: SparkSession, data_dir: str, database: Database | None = None
) -> DataFrame:
    """Quarantine rejected lines with their file ID, line number, raw text and rejection reason."""
    return audit.quarantine_rejected_lines(
        read_statement_lines(spark, data_dir),
        database or create_scratch_database(spark),
    )


def unify_statements_keep_twins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate overlapping exports while preserving legitimate repeat purchases."""
    return audit.deduplicate_across_files(read_statement_lines(spark, data_dir))


def statement_balance_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each preamble summary against its entries to detect incomplete downloads."""
    return audit.reconcile_balances(read_statement_lines(spark, data_dir))


def running_balance_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find running balances that are inconsistent with the amounts, e.g. after a missing line."""
    return audit.find_balance_breaks(read_statement_lines(spark, data_dir))


def account_month_end_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's month-end balances as reported in its statements."""
    return audit.get_month_end_balances(read_statement_lines(spark, data_dir))


def statement_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the date ranges for each account that no downloaded statement covers."""
    return audit.find_coverage_gaps(read_statement_lines(spark, data_dir))
