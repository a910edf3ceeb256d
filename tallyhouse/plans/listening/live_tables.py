"""Incrementally maintained summary tables of the listening history.

Each distinct (listener, song, timestamp) is counted once, in the first batch that contains it.
These keys are stored in a separate journal table, partitioned by month like the summary itself.
"""

from dataclasses import dataclass
from datetime import timedelta
from functools import cached_property, reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    lit,
    timestamp_micros,
    unix_micros,
)

from tallyhouse.functions.clock import floor_timestamp, to_micros
from tallyhouse.operators.dedup import keep_last
from tallyhouse.operators.incremental import (
    LOAD_NO,
    record_and_get_pending_rows,
    upsert,
)
from tallyhouse.operators.partitioning import broadcast_if_small
from tallyhouse.plans.listening.items import usable_items
from tallyhouse.plans.listening.sessions import MAX_SESSION_GAP, sessionize
from tallyhouse.scratch import materialized
from tallyhouse.sources.tables import Database, Table, partition_by_utc_month

_JOURNAL_KEY = ("listener_id", "song_id", "played_at")
_HOUR = timedelta(hours=1)
_MAX_PUSHED_MONTHS = 100


@dataclass(frozen=True)
class HourlyPlays:
    """Exact counts of plays and distinct listeners per UTC hour of event time."""

    database: Database
    name: str = "hourly_plays"

    @cached_property
    def counts(self) -> Table:
        """The table of hourly counts."""
        schema = (
            f"hour_start TIMESTAMP, plays BIGINT, listeners BIGINT, {LOAD_NO} BIGINT"
        )
        return Table(
            self.database,
            self.name,
            schema,
            ("hour_start",),
            partition_by_utc_month("hour_start"),
        )

    def add(self, pages: DataFrame) -> None:
        """Update the hourly counts with the new plays in ``pages``.

        Distinct listener counts are not additive, so hours with new plays are recomputed from the
        journal.
        """
        journal = _get_journal_table(self.counts)
        hour = floor_timestamp("played_at", _HOUR).alias("hour_start")
        new_plays = _get_unprocessed_plays(self.counts, pages)
        partition_sizes = journal.partition_sizes(new_plays)
        affected_hours = broadcast_if_small(
            new_plays.select(hour).distinct(), at_most=len(partition_sizes) * 31 * 24
        )
        updated_counts = (
            journal.read(partition_sizes)
            .select(hour, "listener_id", LOAD_NO)
            .join(affected_hours, "hour_start", "left_semi")
            .groupBy("hour_start")
            .agg(
                count("*").alias("plays"),
                count_distinct("listener_id").alias("listeners"),
                F.max(LOAD_NO).alias(LOAD_NO),
            )
        )
        upsert(
            self.counts,
            updated_counts,
            lambda df: keep_last(df, ["hour_start"], [LOAD_NO]),
        )

    def read(self) -> DataFrame:
        """Read the current counts."""
        return self.counts.read().drop(LOAD_NO)


@dataclass(frozen=True)
class StoredSessions:
    """Incrementally maintained listening sessions that late-arriving plays may extend or merge."""

    database: Database
    name: str = "listening_sessions"
    max_pause: timedelta = MAX_SESSION_GAP

    @cached_property
    def sessions(self) -> Table:
        """The sessions table."""
        schema = f"""
            listener_id BIGINT, started_at TIMESTAMP, ended_at TIMESTAMP, plays BIGINT,
            {LOAD_NO} BIGINT"""
        key = ("listener_id", "started_at")
        return Table(
            self.database, self.name, schema, key, partition_by_utc_month("started_at")
        )

    def add(self, pages: DataFrame) -> None:
        """Merge the new plays in ``pages`` into the stored sessions.

        Processed plays are not reread. Only sessions near a new play by the same listener are
        merged again, and only the month partitions of those sessions and plays are rewritten.
        """
        new_plays = _get_unprocessed_plays(self.sessions, pages).select(
            "listener_id",
            col("played_at").alias("started_at"),
            col("played_at").alias("ended_at"),
            lit(1).alias("plays"),
            LOAD_NO,
            floor_timestamp("played_at", self.max_pause).alias("slot"),
        )
        with materialized(_merge_spans(new_plays, "slot"), "slots") as new_spans:
            with materialized(
                self._in_reach(new_spans), "sessions"
            ) as candidate_sessions:
                spans = candidate_sessions.unionByName(new_spans)
                if partition_sizes := self.sessions.partition_sizes(spans):
                    unaffected_sessions = self.sessions.read(partition_sizes).join(
                        candidate_sessions, list(self.sessions.key), "left_anti"
                    )
                    merged_sessions = _merge_spans(
                        sessionize(spans, self.max_pause), "session_no"
                    )
                    self.sessions.rewrite(
                        partition_sizes,
                        unaffected_sessions.unionByName(merged_sessions),
                    )

    def read(self) -> DataFrame:
        """Read the current sessions, including those that may still be open."""
        return self.sessions.read().drop(LOAD_NO)

    def _in_reach(self, new_spans: DataFrame) -> DataFrame:
        """Return stored sessions within ``max_pause`` of a listener's monthly range of new spans."""
        max_gap_micros = to_micros(self.max_pause)
        search_ranges = new_spans.groupBy(
            "listener_id", self.sessions.partition_of().alias("month")
        ).agg(
            (F.min(unix_micros("started_at")) - max_gap_micros).alias("earliest"),
            (F.max(unix_micros("ended_at")) + max_gap_micros).alias("latest"),
        )

        def overlaps(earliest: Column, latest: Column) -> Column:
            starts_by_range_end = col("started_at") <= timestamp_micros(latest)
            return starts_by_range_end & (col("ended_at") >= timestamp_micros(earliest))

        # Push the monthly bounds down as literals so the scan can skip files by their statistics.
        bounds = (
            search_ranges.groupBy("month")
            .agg(F.min("earliest"), F.max("latest"))
            .collect()
        )
        predicates = [
            overlaps(lit(earliest), lit(latest)) for _, earliest, latest in bounds
        ]
        stored_sessions = self.sessions.read()
        if len(predicates) <= _MAX_PUSHED_MONTHS:
            stored_sessions = stored_sessions.filter(
                reduce(or_, predicates, lit(False))
            )
        join_condition = (col("listener_id") == col("who")) & overlaps(
            col("earliest"), col("latest")
        )
        return stored_sessions.join(
            search_ranges.withColumnRenamed("listener_id", "who"),
            join_condition,
            "left_semi",
        )


def _get_journal_table(summary: Table) -> Table:
    schema = (
        f"listener_id BIGINT, song_id STRING, played_at TIMESTAMP, {LOAD_NO} BIGINT"
    )
    name = f"{summary.name}_counted"
    return Table(
        summary.database,
        name,
        schema,
        _JOURNAL_KEY,
        partition_by_utc_month("played_at"),
    )


def _get_unprocessed_plays(summary: Table, pages: DataFrame) -> DataFrame:
    journal = _get_journal_table(summary)
    journal.open()
    summary.open()
    return record_and_get_pending_rows(
        journal, summary, usable_items(pages).select(*_JOURNAL_KEY).distinct()
    )


def _merge_spans(spans: DataFrame, group_column: str) -> DataFrame:
    """Merge spans into one per listener and value of ``group_column``."""
    merged = spans.groupBy("listener_id", group_column).agg(
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
        F.sum("plays").alias("plays"),
        F.max(LOAD_NO).alias(LOAD_NO),
    )
    return merged.drop(group_column)
