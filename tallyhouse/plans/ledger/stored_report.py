"""The monthly category report as an incrementally maintained table."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tallyhouse.functions.clock import year_and_month
from tallyhouse.functions.money import TOTAL_TYPE, total
from tallyhouse.operators.incremental import (
    LOAD_NO,
    record_and_get_pending_rows,
    upsert,
)
from tallyhouse.operators.rules import RuleSet
from tallyhouse.operators.shaping import LOAD_TIMESTAMP_COLUMN
from tallyhouse.plans.ledger.entries import TRANSACTION_KEY, first_copies
from tallyhouse.plans.ledger.reports import EXTERNAL_TRANSFER, label_for_report
from tallyhouse.plans.ledger.warehouse import build_ledger_schema
from tallyhouse.sources.tables import Database, Table, partition_by_month

REPORT_KEY = ("owner_id", "year", "month", "category")


@dataclass(frozen=True)
class IncrementalReport:
    """Monthly totals per owner and category, with each transaction counted exactly once.

    Only a batch's new transactions are labelled, and only the affected month partitions are
    rewritten. Batches may arrive in any order.
    """

    database: Database
    rules: RuleSet
    excluded: str = EXTERNAL_TRANSFER
    name: str = "monthly_report"

    @cached_property
    def totals(self) -> Table:
        """The report table of monthly totals."""
        schema = f"""
            owner_id BIGINT, year INT, month INT, category STRING, transactions BIGINT,
            amount_sum {TOTAL_TYPE}, last_changed TIMESTAMP, {LOAD_NO} BIGINT"""
        return Table(self.database, self.name, schema, REPORT_KEY, "year * 100 + month")

    @cached_property
    def counted(self) -> Table:
        """The state table of transactions already seen, used to deduplicate across batches."""
        schema = f"{build_ledger_schema([*TRANSACTION_KEY, LOAD_TIMESTAMP_COLUMN])}, {LOAD_NO} BIGINT"
        name = f"{self.name}_counted"
        return Table(
            self.database, name, schema, TRANSACTION_KEY, partition_by_month("date")
        )

    def add(self, entries: DataFrame) -> None:
        """Merge new timestamped entries into the totals, plus any pending from an interrupted run."""
        self.counted.open()
        self.totals.open()
        pending = record_and_get_pending_rows(
            self.counted, self.totals, first_copies(entries)
        )
        increments = label_for_report(pending, self.rules, self.excluded).select(
            "owner_id",
            *year_and_month("date"),
            "category",
            lit(1).alias("transactions"),
            col("amount").alias("amount_sum"),
            col(LOAD_TIMESTAMP_COLUMN).alias("last_changed"),
            LOAD_NO,
        )
        upsert(self.totals, _merge_totals(increments), _merge_totals)

    def read(self) -> DataFrame:
        """Read the current totals."""
        return self.totals.read().drop(LOAD_NO)


def _merge_totals(totals: DataFrame) -> DataFrame:
    return totals.groupBy(*REPORT_KEY).agg(
        F.sum("transactions").alias("transactions"),
        total("amount_sum").alias("amount_sum"),
        F.max("last_changed").alias("last_changed"),
        F.max(LOAD_NO).alias(LOAD_NO),
    )
