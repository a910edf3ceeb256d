"""Ledger storage: a raw transaction table and a labelled table derived from it incrementally."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, raise_error

from tallyhouse.functions.clock import EPOCH, timestamp_literal
from tallyhouse.functions.money import AMOUNT_TYPE, total
from tallyhouse.operators.adhoc import run_sql
from tallyhouse.operators.following import follow
from tallyhouse.operators.incremental import LOAD_NO, insert_new
from tallyhouse.operators.shaping import (
    LOAD_TIMESTAMP_COLUMN,
    drop_rows_with_nulls,
    union_by_name,
)
from tallyhouse.plans.ledger.entries import TRANSACTION_KEY, first_copies
from tallyhouse.sources.export import write_export
from tallyhouse.sources.tables import (
    Buckets,
    Database,
    Table,
    partition_by_hash,
    partition_by_month,
)

# Adds ``category`` to raw rows, e.g. ``RuleSet.label`` or the result of ``make_sql_labeller``.
Labeller = Callable[[DataFrame], DataFrame]

LEDGER_COLUMNS = (
    "owner_id",
    LOAD_TIMESTAMP_COLUMN,
    "date",
    "description",
    "category",
    "amount",
)
BY_RULE, BY_REVIEW = "rule", "review"
REVIEW_KEY = ("owner_id", "description")

_COLUMN_TYPES = {
    "owner_id": "BIGINT",
    "account_id": "BIGINT",
    LOAD_TIMESTAMP_COLUMN: "TIMESTAMP",
    "date": "DATE",
    "description": "STRING",
    "bank_category": "STRING",
    "amount": AMOUNT_TYPE,
}


def build_ledger_schema(columns: Sequence[str]) -> str:
    """Return a DDL schema string for the given entry columns."""
    return ", ".join(f"{name} {_COLUMN_TYPES[name]}" for name in columns)


@dataclass(frozen=True)
class LedgerWarehouse:
    """Loads overlapping batches so that each transaction is stored and labelled exactly once.

    All state lives in the raw and labelled tables. A failed run raises its error, and the next run
    completes the pending work, even if its input is different or empty.

    ``key`` is the deduplication key, and ``carry`` lists additional entry columns to keep.
    ``label_schema`` declares columns that the labeller adds besides ``category``. Disable
    ``keeps_rows`` for a labeller that intentionally filters out rows. Several warehouses may share
    a raw table and update their labelled tables independently.
    """

    database: Database
    raw_name: str = "raw_ledger"
    labelled_name: str = "labelled_ledger"
    key: tuple[str, ...] = TRANSACTION_KEY
    carry: tuple[str, ...] = ()
    label_schema: str = ""
    buckets: Buckets = "auto"
    keeps_rows: bool = True

    def __post_init__(self) -> None:
        if not set(TRANSACTION_KEY) <= set(self.key):
            raise ValueError(f"The key must include {TRANSACTION_KEY}.")

    @cached_property
    def raw(self) -> Table:
        """Deduplicated transactions, each with the timestamp of the batch that first loaded it."""
        return self._table(self.raw_name)

    @cached_property
    def labelled(self) -> Table:
        """The raw rows with ``category``, its ``source``, and the underlying ``rule_category``."""
        base_label_schema = "category STRING, source STRING, rule_category STRING"
        return self._table(self.labelled_name, base_label_schema, self.label_schema)

    @cached_property
    def changes(self) -> Table:
        """Audit log of changes that relabelling has made to rule-assigned categories."""
        change_cols = "old_category", "new_category", "revision"
        return self._log(
            "changes", ", ".join(f"{name} STRING" for name in change_cols), *change_cols
        )

    @cached_property
    def withdrawals(self) -> Table:
        """Audit log of rows from withdrawn batches and the action taken on each."""
        return self._log(
            "withdrawals",
            "old_stamp TIMESTAMP, category STRING, action STRING",
            "old_stamp",
        )

    @cached_property
    def reviews(self) -> Table:
        """Merged owner reviews, each with the load number of the run that merged it."""
        schema = f"""
            owner_id BIGINT, description STRING, reviewed_at TIMESTAMP, review_id BIGINT,
            category STRING, {LOAD_NO} BIGINT"""
        name = f"{self.labelled_name}_reviews"
        key = (*REVIEW_KEY, "reviewed_at", "review_id")
        return Table(self.database, name, schema, key, partition_by_hash(REVIEW_KEY, 8))

    def load(self, entries: DataFrame, labeller: Labeller) -> None:
        """Store new transactions from timestamped entries, then label all pending rows."""
        self.store_new(entries)
        self.label_pending(labeller)

    def store_new(self, entries: DataFrame) -> None:
        """Append new transactions to the raw table regardless of age, dropping invalid entries."""
        load_ts = coalesce(
            LOAD_TIMESTAMP_COLUMN,
            raise_error(f"An entry without {LOAD_TIMESTAMP_COLUMN} cannot be loaded."),
        )
        self.raw.open()
        insert_new(
            self.raw,
            first_copies(
                entries.withColumn(LOAD_TIMESTAMP_COLUMN, load_ts), self.key, self.carry
            ),
        )

    def label_pending(self, labeller: Labeller) -> None:
        """Label and append unprocessed raw rows, reading only the changed monthly partitions.

        Existing labels are preserved. If the labeller fails, the labelled table is left unchanged.
        """
        self.raw.open()
        self.labelled.open()
        provenance_cols = {"source": lit(BY_RULE), "rule_category": col("category")}

        def apply_labels(df: DataFrame) -> DataFrame:
            return labeller(df).withColumns(provenance_cols)

        follow(self.raw, self.labelled, apply_labels, self.keeps_rows)

    def publish(self, output_dir: str) -> DataFrame:
        """Overwrite the CSV export of the labelled table and return a DataFrame that reads it."""
        self.labelled.require_settled()
        return publish_ledger(self.labelled.read(), output_dir)

    def reset(self, keep_reviews: bool = False) -> None:
        """Drop and recreate both tables, then insert a seed row into the labelled table.

        The seed row lets tools query the latest load timestamp before the first load. It is dated
        1970 and has a null amount, so it is never published.

        The change and withdrawal logs are also dropped. Owner reviews are dropped unless
        ``keep_reviews`` is set, in which case the next merge reapplies them.
        """
        for table in (
            self.changes,
            self.withdrawals,
            *([] if keep_reviews else [self.reviews]),
        ):
            table.drop()
        # Drop the labelled table first so an interrupted reset leaves no orphaned labelled rows.
        for table in (self.labelled, self.raw):
            table.drop()
            table.open()
        self.labelled.insert_values(
            **{
                LOAD_TIMESTAMP_COLUMN: timestamp_literal(EPOCH),
                "date": lit(EPOCH.date()),
            }
        )

    def status(self) -> DataFrame:
        """Return each table's row count, latest load timestamp and total amount."""
        return union_by_name(
            table.read().select(
                lit(name).alias("table_name"),
                count("*").alias("row_count"),
                F.max(LOAD_TIMESTAMP_COLUMN).alias("high_water"),
                total("amount").alias("amount_sum"),
            )
            for name, table in (("raw", self.raw), ("labelled", self.labelled))
        )

    def _log(self, suffix: str, columns: str, *extra_key_cols: str) -> Table:
        name = f"{self.labelled_name}_{suffix}"
        key = (*self.key, *extra_key_cols)
        schema = f"{build_ledger_schema([*self.key, LOAD_TIMESTAMP_COLUMN])}, {columns}"
        return Table(self.database, name, schema, key, partition_by_month("date"))

    def _table(self, name: str, *extra_schemas: str) -> Table:
        entry_schema = build_ledger_schema(
            [*self.key, LOAD_TIMESTAMP_COLUMN, *self.carry]
        )
        schema = ", ".join([entry_schema, *filter(None, extra_schemas)])
        partitioning = partition_by_month("date")
        return Table(
            self.database,
            name,
            schema,
            self.key,
            partitioning,
            self.buckets,
            versioned=True,
        )


def make_sql_labeller(text: str) -> Labeller:
    """Build a labeller from SQL selecting the columns of ``{raw}`` (new rows) plus ``category``."""
    return lambda df: run_sql(text, raw=df)


def publish_ledger(labelled_df: DataFrame, output_dir: str) -> DataFrame:
    """Overwrite the export with the distinct labelled rows that contain no nulls."""
    return write_export(
        drop_rows_with_nulls(labelled_df.select(*LEDGER_COLUMNS)).distinct(), output_dir
    )
