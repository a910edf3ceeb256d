"""Parquet tables in the session's catalog. Concurrent writes to a table are not supported."""

import json
import logging
import re
import uuid
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import cached_property
from typing import Literal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, isnotnull, lit, pmod
from pyspark.sql.types import StructType

from tallyhouse.scratch import scratch_path
from tallyhouse.session import core_count, session_settings

WRITE_MODES = {"fail": "errorifexists", "append": "append", "replace": "overwrite"}
PARTITION = "part_no"
UNPARTITIONED = "0"

# A bucket count, None for no bucketing, or "auto" for one bucket per two cores at table creation.
Buckets = int | Literal["auto"] | None

# Spark's default timestamp encoding has no statistics, which prevents data skipping on timestamps.
_WRITE_SETTINGS = {"spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"}
# Namespaces for the metadata stored in table properties.
_DEFINITION = "definition"
_VERSION = "version"
_REWRITE = "rewrite"

_log = logging.getLogger(__name__)


class TableExistsError(RuntimeError):
    """Raised when a write in ``fail`` mode targets an existing table."""


class TableMismatchError(RuntimeError):
    """Raised when a table's stored key or settings differ from those the job expects."""


def to_spark_save_mode(mode: str) -> str:
    """Map ``fail``, ``append`` or ``replace`` to the corresponding Spark save mode."""
    if mode not in WRITE_MODES:
        raise ValueError(
            f"Unknown write mode {mode!r}; choose from {sorted(WRITE_MODES)}."
        )
    return WRITE_MODES[mode]


@dataclass(frozen=True)
class Database:
    """A catalog database, created on first use at ``location`` or in Spark's warehouse folder."""

    spark: SparkSession
    name: str
    location: str | None = None

    def qualified(self, table: str) -> str:
        """Return ``database.table``, validating that both names are safe to interpolate in SQL."""
        name = f"{self.name}.{table}"
        if not re.fullmatch(r"\w+\.\w+", name, re.ASCII):
            raise ValueError(
                f"Names may hold only letters, digits and underscores: {name!r}."
            )
        return name

    def create(self) -> None:
        """Create the database if it does not exist."""
        identifier = f"IDENTIFIER({_quote_sql_string(self.name)})"
        location_clause = (
            f" LOCATION {_quote_sql_string(self.location)}" if self.location else ""
        )
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {identifier}{location_clause}")

    def exists(self, table: str) -> bool:
        """Return whether the table exists in the catalog."""
        return self.spark.catalog.tableExists(self.qualified(table))

    def read(self, table: str) -> DataFrame:
        """Refresh and read a table, so that writes from other sessions are visible."""
        self.spark.catalog.refreshTable(self.qualified(table))
        return self.spark.table(self.qualified(table))

    def write(self, df: DataFrame, table: str, mode: str = "append") -> None:
        """Write rows, matching columns by name and creating the table if needed.

        If the table exists, ``mode`` controls whether to ``fail``, ``append`` or ``replace``.
        """
        writer = df.write.format("parquet").mode(to_spark_save_mode(mode))
        self.create()
        if mode == "fail" and self.exists(table):
            raise TableExistsError(f"{self.qualified(table)} already exists.")
        with session_settings(df.sparkSession, _WRITE_SETTINGS):
            writer.saveAsTable(self.qualified(table))
        _log.info("Wrote %s in the mode %s", self.qualified(table), mode)

    def replace(self, df: DataFrame, table: str) -> DataFrame:
        """Overwrite a table as a full refresh and read it back."""
        self.write(df, table, "replace")
        return self.read(table)

    def snapshot(self, source: str, target: str) -> None:
        """Copy a table unless ``target`` exists. Later source writes do not affect the copy."""
        if not self.exists(target):
            self.write(self.read(source), target, "fail")

    def drop(self, table: str) -> None:
        """Drop a table if it exists."""
        if self.exists(table):
            self.spark.sql(f"DROP TABLE {self.qualified(table)}")
            _log.info("Dropped %s", self.qualified(table))


def create_scratch_database(spark: SparkSession) -> Database:
    """Return a new database in the scratch folder for this run's temporary tables."""
    return Database(
        spark, f"scratch_{uuid.uuid4().hex}", scratch_path(spark, "database")
    )


def partition_by_month(date_expr: str) -> str:
    """Return a partition expression for the month of a date or local timestamp, e.g. 202203."""
    return f"year({date_expr}) * 100 + month({date_expr})"


def partition_by_utc_month(timestamp_expr: str) -> str:
    """Return a partition expression for the UTC month of a timestamp."""
    return partition_by_month(
        f"date_from_unix_date(int(floor(unix_seconds({timestamp_expr}) / 86400)))"
    )


def partition_by_hash(columns: Sequence[str], partitions: int) -> str:
    """Return a hash partition expression, for tables whose key has no time component."""
    return f"pmod(xxhash64({', '.join(columns)}), {partitions})"


@dataclass(frozen=True)
class Table:
    """A table with a declared schema and key.

    ``partitioning`` is an integer-valued SQL expression over the key columns. Its result is
    stored in the partition column ``part_no``, which ``read`` drops. With ``buckets``, files are
    also bucketed by the key, and joins on the key do not shuffle the table.

    ``settings`` describes any other configuration that affects a row's key. The key, partitioning,
    buckets and settings are stored in table properties, and ``open`` fails on a mismatch. A
    ``versioned`` table records which partitions will change before each write.
    """

    database: Database
    name: str
    schema: str
    key: tuple[str, ...]
    partitioning: str = UNPARTITIONED
    buckets: Buckets = None
    settings: str = ""
    versioned: bool = False

    def open(self) -> None:
        """Create the table if missing, or else validate it and recover any interrupted write."""
        if not self.database.exists(self.name):
            self._create()
            self._announce("rewritten", None)
            return
        stored_definition = self.notes(_DEFINITION)
        for name, value in self._definition().items():
            if value != "auto" and stored_definition.get(name, value) != value:
                raise TableMismatchError(
                    f"{self._qualified} has the {name} {stored_definition[name]!r}, not {value!r}."
                )
        # A run can stop after committing files but before registering their partition.
        with session_settings(
            self.database.spark, {"spark.sql.hive.gatherFastStats": "false"}
        ):
            self.database.spark.catalog.recoverPartitions(self._qualified)
        if self.database.exists(self._staging.name):
            _log.warning("Resolving an interrupted rewrite of %s", self._qualified)
            self._finish_rewrite()

    def require_settled(self) -> None:
        """Raise an error if a rewrite is in progress or was interrupted, as rows may be missing."""
        if self.database.exists(self._staging.name):
            raise RuntimeError(
                f"A rewrite of {self._qualified} is unfinished; run its job again."
            )

    def drop(self) -> None:
        """Drop the table and its staging table if they exist."""
        self.database.drop(self._staging.name)
        self.database.drop(self.name)

    def read(self, partitions: Iterable[int] | None = None) -> DataFrame:
        """Read the table, optionally pruned to the given partitions."""
        # Any filter on the partition column makes Spark estimate scan size from the actual files.
        predicate = (
            isnotnull(PARTITION)
            if partitions is None
            else _in_predicate(PARTITION, partitions)
        )
        return self.database.read(self.name).filter(predicate).drop(PARTITION)

    def partitions(self) -> set[int]:
        """Return the partitions registered in the catalog."""
        partition_rows = self.database.spark.sql(
            f"SHOW PARTITIONS {self._qualified}"
        ).collect()
        return {int(row[0].partition("=")[2]) for row in partition_rows}

    def bucket_count(self) -> int | None:
        """Return the stored table's bucket count."""
        return (
            self.notes(_DEFINITION).get("buckets")
            if self.buckets == "auto"
            else self.buckets
        )

    def notes(self, namespace: str) -> dict[str, object]:
        """Return the decoded table properties in a namespace, keyed by name."""
        prefix = f"tallyhouse.{namespace}."
        properties = self.database.spark.sql(
            f"SHOW TBLPROPERTIES {self._qualified}"
        ).collect()
        return {
            key[len(prefix) :]: json.loads(value)
            for key, value in properties
            if key.startswith(prefix)
        }

    def note(self, namespace: str, values: Mapping[str | int, object]) -> None:
        """Atomically store small metadata values in the table's properties."""
        if values:
            set_clause = (
                f"SET TBLPROPERTIES ({_format_table_properties(namespace, values)})"
            )
            self.database.spark.sql(f"ALTER TABLE {self._qualified} {set_clause}")

    def versions(self) -> dict[int, dict[str, str]]:
        """Return two version tokens for each partition of a versioned table.

        ``written`` changes on every write, and ``rewritten`` whenever rows may have been removed.
        """
        tokens = self.notes(_VERSION)
        return {
            part_no: {
                event: f"{tokens.get(f'{event}.all')}/{tokens.get(f'{event}.{part_no}')}"
                for event in ("written", "rewritten")
            }
            for part_no in self.partitions()
        }

    def conform(self, df: DataFrame) -> DataFrame:
        """Select the table's columns by name and cast them to the declared types."""
        casts = (
            f"CAST({f.name} AS {f.dataType.simpleString()}) AS {f.name}"
            for f in self._fields
        )
        return df.selectExpr(*casts)

    def within(self, partitions: Iterable[int]) -> Column:
        """Return a predicate matching stored or incoming rows that map to the given partitions."""
        return _in_predicate(self._partition, partitions)

    def partition_of(self) -> Column:
        """Return an expression that computes the partition of a stored or incoming row."""
        return expr(self._partition)

    def partition_sizes(self, df: DataFrame) -> dict[int, int]:
        """Count the rows of ``df`` per target partition."""
        return dict(df.groupBy(self.partition_of()).count().collect())

    def row_counts(self, partitions: Iterable[int]) -> dict[int, int]:
        """Count the stored rows in each given partition without reading any data columns."""
        stored_df = self.database.read(self.name).filter(
            _in_predicate(PARTITION, partitions)
        )
        return dict(stored_df.groupBy(PARTITION).count().collect())

    def append(
        self,
        df: DataFrame,
        clustered: bool = False,
        partitions: Iterable[int] | None = None,
    ) -> None:
        """Append rows, matching columns by name.

        Set ``clustered`` for rows read without a shuffle from a table with the same partitioning
        and bucketing. They already produce few files, so the write skips the shuffle. Pass the
        affected ``partitions``; otherwise all partitions are marked as changed.
        """
        self._announce("written", partitions)
        output_df = self.conform(df).withColumn(PARTITION, self.partition_of())
        self._insert(
            output_df if clustered else self._gathered(output_df), overwrite=False
        )

    def insert_values(self, **values: Column) -> None:
        """Insert one row of constants. Unspecified columns are null."""
        row = {field.name: lit(None) for field in self._fields} | values
        self.append(self.database.spark.range(1, numPartitions=1).withColumns(row))

    def rewrite(
        self,
        partitions: Iterable[int],
        df: DataFrame,
        clustered: bool = False,
        kept: DataFrame | None = None,
    ) -> None:
        """Overwrite whole partitions with ``df``, which may be derived from those partitions.

        Rows are first written to a staging table, which is then marked as complete. If the run
        stops before that, the table is unchanged; if it stops later, ``open`` finishes the rewrite.

        ``kept`` holds additional, unshuffled rows from this table, written without a shuffle.
        """
        staging = replace(self._staging, buckets=self.bucket_count())
        staging._create()
        staging.append(df, clustered)
        if kept is not None:
            staging.append(kept, clustered=True)
        staging.note(
            _REWRITE, {"emptied": sorted(set(partitions) - staging.partitions())}
        )
        self._finish_rewrite()

    def _finish_rewrite(self) -> None:
        """Commit a complete staging table or discard an incomplete one. Both are safe to retry."""
        spark = self.database.spark
        staging = self._staging
        partitions_to_drop = staging.notes(_REWRITE).get("emptied")
        if partitions_to_drop is not None:
            self._announce("rewritten", [*partitions_to_drop, *staging.partitions()])
            self._insert(self.database.read(staging.name), overwrite=True)
            for part_no in partitions_to_drop:
                partition_spec = f"PARTITION ({PARTITION} = {part_no})"
                spark.sql(
                    f"ALTER TABLE {self._qualified} DROP IF EXISTS {partition_spec}"
                )
        self.database.drop(staging.name)

    def _announce(self, event: str, partitions: Iterable[int] | None) -> None:
        if self.versioned:
            keys = (
                f"{event}.{part}"
                for part in (["all"] if partitions is None else partitions)
            )
            self.note(_VERSION, dict.fromkeys(keys, uuid.uuid4().hex[:16]))

    def _definition(self) -> dict[str, object]:
        layout = {
            "key": list(self.key),
            "partitioning": self.partitioning,
            "buckets": self.buckets,
        }
        return layout | {"settings": self.settings}

    def _create(self) -> None:
        self.database.create()
        auto_buckets = (core_count(self.database.spark) + 1) // 2
        buckets = auto_buckets if self.buckets == "auto" else self.buckets
        bucket_clause = (
            f"CLUSTERED BY ({', '.join(self.key)}) INTO {buckets} BUCKETS"
            if buckets
            else ""
        )
        properties = _format_table_properties(
            _DEFINITION, self._definition() | {"buckets": buckets}
        )
        self.database.spark.sql(
            f"CREATE TABLE {self._qualified} ({self.schema}, {PARTITION} INT) USING parquet "
            f"OPTIONS (partitionOverwriteMode 'dynamic') PARTITIONED BY ({PARTITION}) {bucket_clause} "
            f"TBLPROPERTIES ({properties})"
        )

    def _gathered(self, df: DataFrame) -> DataFrame:
        """Rebalance rows by partition and bucket to avoid writing small files.

        Large partitions are split, so parallelism scales with data size even with few buckets.
        """
        if buckets := self.bucket_count():
            bucketed = df.withColumn("_bucket", pmod(F.hash(*self.key), lit(buckets)))
            return bucketed.hint("rebalance", PARTITION, "_bucket").drop("_bucket")
        return df.hint("rebalance", PARTITION)

    def _insert(self, df: DataFrame, overwrite: bool) -> None:
        with session_settings(df.sparkSession, _WRITE_SETTINGS):
            df.write.insertInto(self._qualified, overwrite)
        _log.info(
            "%s %s", "Rewrote part of" if overwrite else "Appended to", self._qualified
        )

    @property
    def _qualified(self) -> str:
        return self.database.qualified(self.name)

    @property
    def _partition(self) -> str:
        return f"coalesce(int({self.partitioning}), 0)"

    @cached_property
    def _staging(self) -> "Table":
        """The staging table for rewrites, prefixed to avoid name collisions with user tables."""
        return replace(self, name=f"tallyhouse_staging_{self.name}", versioned=False)

    @cached_property
    def _fields(self) -> StructType:
        return StructType.fromDDL(self.schema)


def _in_predicate(expression: str, values: Iterable[int]) -> Column:
    in_list = ", ".join(map(str, values))
    return expr(f"{expression} IN ({in_list})" if in_list else "false")


def _format_table_properties(namespace: str, values: Mapping[str | int, object]) -> str:
    literals = {
        name: _quote_sql_string(json.dumps(value)) for name, value in values.items()
    }
    return ", ".join(
        f"'tallyhouse.{namespace}.{name}' = {literal}"
        for name, literal in literals.items()
    )


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
