"""Listening behaviour metrics: streaks, artist discoveries and skip rates."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    min_by,
    struct,
    to_date,
    unix_date,
    unix_micros,
    when,
)

from tallyhouse.functions.clock import (
    to_micros,
    micros_between,
    month_start,
    to_local_time,
)
from tallyhouse.operators.sequences import number_islands, with_bounded_lag
from tallyhouse.plans.listening.items import LOCAL_ZONE, extract_plays, usable_items
from tallyhouse.plans.listening.sessions import MAX_SESSION_GAP


def find_longest_streaks(pages: DataFrame, time_zone: str = LOCAL_ZONE) -> DataFrame:
    """Find each listener's longest streak of active local days, breaking ties by earliest start."""
    day = to_date(to_local_time("played_at", time_zone)).alias("day")
    active_days = usable_items(pages).select("listener_id", day).distinct()
    return (
        number_islands(
            active_days,
            ["listener_id"],
            unix_date("day"),
            unix_date("day"),
            1,
            "streak",
        )
        .groupBy("listener_id", "streak")
        .agg(count("*").alias("days"), F.min("day").alias("start"))
        .groupBy("listener_id")
        .agg(
            F.sum("days").alias("active_days"),
            F.max("days").alias("streak_days"),
            min_by("start", struct(-col("days"), "start")).alias("streak_start"),
        )
    )


def monthly_discoveries(pages: DataFrame, time_zone: str = LOCAL_ZONE) -> DataFrame:
    """Count artists and plays per listener and local month, overall and for first-time artists."""
    month = month_start(to_local_time("played_at", time_zone)).alias("month_start")
    first_month = F.min("month_start").over(
        Window.partitionBy("listener_id", "artist_id")
    )
    return (
        extract_plays(pages, ["artist_id"], time_zone)
        .filter(col("artist_id").isNotNull())
        .groupBy("listener_id", "artist_id", month)
        .count()
        .withColumn("is_new", col("month_start") == first_month)
        .groupBy("listener_id", "month_start")
        .agg(
            count("*").alias("artists"),
            count_if("is_new").alias("new_artists"),
            F.sum("count").alias("plays"),
            F.sum(when(col("is_new"), col("count")).otherwise(0)).alias(
                "new_artist_plays"
            ),
        )
    )


def compute_skip_rates(pages: DataFrame, min_played_fraction: float = 0.5) -> DataFrame:
    """Compute the skip rate of each song.

    A play counts as skipped if the next starts before ``min_played_fraction`` of its duration has
    elapsed. Only plays with a known duration and a next play in the same session are included.
    """
    with_previous = with_bounded_lag(
        extract_plays(pages, ["duration_ms"]),
        key=["listener_id"],
        order=["played_at", "song_id"],
        clock=unix_micros("played_at"),
        reach=to_micros(MAX_SESSION_GAP),
        columns=["song_id", "played_at", "duration_ms"],
    )
    played_ms = micros_between("previous.played_at", "played_at") / 1000
    is_skipped = played_ms < min_played_fraction * col("previous.duration_ms")
    return (
        with_previous.filter(is_skipped.isNotNull())
        .groupBy("previous.song_id")
        .agg(count("*").alias("followed"), count_if(is_skipped).alias("skipped"))
        .withColumn("skip_rate", col("skipped") / col("followed"))
    )
