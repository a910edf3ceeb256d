"""Sessionization of plays by inactivity gap.

Plays are grouped into time buckets as wide as the maximum gap, so all plays in a bucket belong to
the same session. Only the buckets are sorted, never the individual plays, so the sort size per
listener is bounded by the time range, even for a heavily used shared account.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, min_by, struct, unix_micros

from tallyhouse.functions.clock import floor_timestamp, to_micros
from tallyhouse.operators.partitioning import balanced_join
from tallyhouse.operators.sequences import number_islands
from tallyhouse.plans.listening.items import extract_plays
from tallyhouse.plans.listening.reports import listened_ms

MAX_SESSION_GAP = timedelta(minutes=30)


def listening_sessions(
    pages: DataFrame, max_gap: timedelta = MAX_SESSION_GAP
) -> DataFrame:
    """Aggregate each listener's plays into sessions, numbered chronologically from 1."""
    bucket_key = ["listener_id", "slot"]
    plays = extract_plays(pages, ["duration_ms"]).withColumn(
        "slot", floor_timestamp("played_at", max_gap)
    )
    time_bounds = F.min("played_at").alias("started_at"), F.max("played_at").alias(
        "ended_at"
    )
    session_buckets = sessionize(plays.groupBy(*bucket_key).agg(*time_bounds), max_gap)
    return (
        balanced_join(
            plays, session_buckets.select(*bucket_key, "session_no"), bucket_key
        )
        .groupBy("listener_id", "session_no")
        .agg(
            *time_bounds,
            min_by("song_id", struct("played_at", "song_id")).alias("first_song_id"),
            count("*").alias("plays"),
            count_distinct("song_id").alias("songs"),
            listened_ms(),
        )
    )


def sessionize(intervals: DataFrame, max_gap: timedelta = MAX_SESSION_GAP) -> DataFrame:
    """Add ``session_no`` to time buckets or sessions bounded by ``started_at`` and ``ended_at``."""
    start = unix_micros("started_at")
    end = unix_micros("ended_at")
    return number_islands(
        intervals, ["listener_id"], start, end, to_micros(max_gap), "session_no"
    )
