"""Incremental ingestion of API responses stored one per file, with a per-file load log."""

from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from tallyhouse.operators.incremental import insert_new, unseen
from tallyhouse.operators.shaping import union_by_name
from tallyhouse.plans.listening.warehouse import PlayWarehouse
from tallyhouse.scratch import materialized
from tallyhouse.sources.listing import collect_reader_paths
from tallyhouse.sources.responses import (
    decode_responses,
    list_bare_responses,
    read_bare_responses,
)
from tallyhouse.sources.tables import UNPARTITIONED, Table, partition_by_utc_month

LOADED, REFUSED = "loaded", "refused"

_COUNT_COLUMNS = ("new_albums", "new_artists", "new_plays")
_RUNS = "runs"


@dataclass(frozen=True)
class ResponseFileLoader:
    """Loads each file in a directory into a star schema exactly once and logs the result.

    A file is ``loaded`` if it is one complete JSON object with an ``items`` array. Any other file,
    including an empty one, is logged as ``refused`` and does not fail the run.
    """

    warehouse: PlayWarehouse
    log_name: str = "answer_log"

    @cached_property
    def log(self) -> Table:
        """One row per file, with counts of the plays, albums and artists first seen in it."""
        schema = """
            page_id BIGINT, listener_id BIGINT, run_no INT, status STRING, new_plays BIGINT,
            new_albums BIGINT, new_artists BIGINT, fetched_at TIMESTAMP, file_path STRING"""
        key = ("page_id", "listener_id", "fetched_at")
        return Table(
            self.warehouse.database,
            self.log_name,
            schema,
            key,
            partition_by_utc_month("fetched_at"),
        )

    def load(self, input_dir: str) -> None:
        """Load the files that are not yet logged, without opening any others.

        Per-file counts are computed and staged before anything is inserted. After an interruption,
        the next run finishes the staged files first, so their counts remain correct.
        """
        spark = self.warehouse.database.spark
        for table in (self.log, *dict(self.warehouse.parts)):
            table.open()
        if self.warehouse.database.exists(self._begun.name):
            self._begun.open()
            self.warehouse.load_responses(
                read_bare_responses(spark, collect_reader_paths(self._begun.read()))
            )
            self._close_run()

        run_no = self.log.notes(_RUNS).get("last", 0) + 1
        self.log.note(_RUNS, {"last": run_no})
        files = list_bare_responses(spark, input_dir)
        new_files = unseen(
            files, self.log.read(self.log.partition_sizes(files)), self.log.key
        )
        new_files = new_files.groupBy(*self.log.key).agg(
            F.min("file_path").alias("file_path")
        )
        paths = collect_reader_paths(new_files)
        if not paths:
            return
        decoded = decode_responses(read_bare_responses(spark, paths)).drop("json_text")
        with materialized(decoded, "pages") as pages:
            self._begun.open()
            self._begun.rewrite([], self._entries(new_files, pages, run_no))
            self.warehouse.load(pages)
        self._close_run()

    @cached_property
    def _begun(self) -> Table:
        """Staging table for the current run's log entries, dropped when the run completes."""
        return replace(
            self.log, name=f"{self.log_name}_begun", partitioning=UNPARTITIONED
        )

    def _entries(self, files: DataFrame, pages: DataFrame, run_no: int) -> DataFrame:
        key, new_row_markers = list(self.log.key), []
        for name, (table, extract_rows) in zip(
            _COUNT_COLUMNS, self.warehouse.parts, strict=True
        ):
            rows = extract_rows(pages, origin=key)
            new_rows = unseen(rows, table.read(table.partition_sizes(rows)), table.key)
            new_row_markers.append(new_rows.select(*key, lit(1).alias(name)))
        valid_pages = pages.filter(col("play_items").isNotNull())
        combined = union_by_name(
            [
                files,
                valid_pages.select(*key, lit(LOADED).alias("status")),
                *new_row_markers,
            ]
        )
        return combined.groupBy(*key).agg(
            lit(run_no).alias("run_no"),
            coalesce(F.max("status"), lit(REFUSED)).alias("status"),
            F.max("file_path").alias("file_path"),
            *(count(name).alias(name) for name in _COUNT_COLUMNS),
        )

    def _close_run(self) -> None:
        insert_new(self.log, self._begun.read())
        self._begun.drop()
