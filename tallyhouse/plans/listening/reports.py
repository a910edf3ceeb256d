"""Aggregate reports on listening activity by song, album, artist and time."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    broadcast,
    coalesce,
    col,
    count_distinct,
    desc,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    max_by,
    struct,
    when,
)

from tallyhouse.functions.clock import month_start, format_year_month, to_local_time
from tallyhouse.operators.partitioning import balanced_join
from tallyhouse.operators.ranking import top_n_per_key
from tallyhouse.plans.listening.items import (
    LOCAL_ZONE,
    extract_albums,
    extract_artists,
    extract_plays,
    usable_items,
)
from tallyhouse.scratch import materialize

ALL_TIME_PERIOD = "ALL"


def listened_ms() -> Column:
    """Sum the play durations in a group, treating nulls as 0."""
    return F.sum(coalesce("duration_ms", lit(0))).alias("listened_ms")


def get_latest_plays(pages: DataFrame, count: int = 50) -> DataFrame:
    """Return each listener's most recent plays, ranked by ``recency`` (1 is the latest)."""
    order = [desc("played_at"), "song_id"]
    latest = top_n_per_key(
        extract_plays(pages, ["song_name"]), ["listener_id"], order, count, "recency"
    )
    return latest.select("listener_id", "recency", "song_id", "song_name", "played_at")


def rank_top_songs(pages: DataFrame, count: int = 10) -> DataFrame:
    """Rank each listener's top songs by play count, taking song names from the latest play."""
    song_stats = (
        extract_plays(pages, ["song_name", "duration_ms"])
        .groupBy("listener_id", "song_id")
        .agg(
            max_by("song_name", "played_at").alias("song_name"),
            F.count("*").alias("plays"),
            listened_ms(),
            F.max("played_at").alias("last_played_at"),
        )
    )
    top_songs = top_n_per_key(
        song_stats, ["listener_id"], [desc("plays"), "song_id"], count
    )
    return top_songs.select("listener_id", "rank", *song_stats.columns[1:])


def count_plays_by_weekday_hour(pages: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    """Count each listener's plays by local weekday (Monday = 1) and hour."""
    local_time = to_local_time("played_at", zone)
    weekday = F.weekday(local_time) + 1
    hour = F.hour(local_time)
    # Each window partition has at most 7 * 24 rows.
    total_plays = F.sum("plays").over(Window.partitionBy("listener_id"))
    return (
        extract_plays(pages, ["duration_ms"], zone)
        .groupBy("listener_id", weekday.alias("weekday"), hour.alias("hour"))
        .agg(F.count("*").alias("plays"), listened_ms())
        .withColumn("play_share", col("plays") / total_plays)
    )


def compute_album_completion(pages: DataFrame) -> DataFrame:
    """Compute the fraction of each album's tracks that each listener has played."""
    album_plays = (
        extract_plays(pages, ["album_id"])
        .groupBy("listener_id", "album_id")
        .agg(
            F.count("*").alias("plays"), count_distinct("song_id").alias("songs_heard")
        )
    )
    total_tracks = col("total_tracks")
    return balanced_join(album_plays, extract_albums(pages), ["album_id"]).select(
        "listener_id",
        "album_id",
        col("name").alias("album_name"),
        total_tracks,
        "plays",
        "songs_heard",
        when(total_tracks > 0, col("songs_heard") / total_tracks).alias("completion"),
    )


def build_monthly_chart(
    pages: DataFrame, count: int = 20, zone: str = LOCAL_ZONE
) -> DataFrame:
    """Rank the most played artists per local month, including their rank in the previous month."""
    month = month_start(to_local_time("played_at", zone)).alias("month_start")
    monthly_stats = materialize(
        extract_plays(pages, ["artist_id"], zone)
        .filter(col("artist_id").isNotNull())
        .groupBy(month, "artist_id")
        .agg(
            F.count("*").alias("plays"),
            count_distinct("listener_id").alias("listeners"),
        ),
        "standings",
    )
    chart = top_n_per_key(
        monthly_stats, ["month_start"], [desc("plays"), "artist_id"], count
    )
    artist_names = extract_artists(pages).select(
        "artist_id", col("name").alias("artist_name")
    )
    return (
        chart.join(
            _compute_previous_ranks(chart, monthly_stats),
            ["month_start", "artist_id"],
            "left",
        )
        .join(artist_names, "artist_id", "left")
        .select(
            "month_start",
            "rank",
            "artist_id",
            "artist_name",
            "plays",
            "listeners",
            "previous_rank",
        )
    )


def _compute_previous_ranks(chart: DataFrame, monthly_stats: DataFrame) -> DataFrame:
    """Compute each charted artist's previous-month rank by counting the artists at or above it.

    This avoids a full sort of each month. Both broadcasts are bounded by the size of the chart.
    """
    previous_month = monthly_stats.select(
        add_months("month_start", 1).alias("month_start"),
        "artist_id",
        struct(-col("plays"), "artist_id").alias("standing"),
    )
    join_keys = ["month_start", "artist_id"]
    charted = previous_month.join(broadcast(chart.select(*join_keys)), join_keys)
    return (
        previous_month.select("month_start", col("standing").alias("rival"))
        .join(broadcast(charted), "month_start")
        .filter(col("rival") <= col("standing"))
        .groupBy(*join_keys)
        .agg(F.count("*").cast("int").alias("previous_rank"))
    )


def audience_sketches(
    pages: DataFrame, zone: str = LOCAL_ZONE, precision: int = 13
) -> DataFrame:
    """Build a HyperLogLog sketch of listeners per artist and local month.

    A sketch has 2 ** ``precision`` registers: by default about 4 KB, with an error of about 1%.
    """
    return (
        usable_items(pages, ["artist_id"])
        .filter(col("artist_id").isNotNull())
        .groupBy(
            "artist_id",
            format_year_month(to_local_time("played_at", zone)).alias("period"),
        )
        .agg(hll_sketch_agg("listener_id", precision).alias("sketch"))
    )


def estimate_audiences(sketches: DataFrame) -> DataFrame:
    """Estimate distinct listeners per artist, both monthly and all-time (period ``ALL``).

    Sketches for the same month, e.g. from overlapping loads, are merged without double counting.
    """
    estimate = hll_sketch_estimate(hll_union_agg("sketch")).alias("listeners")
    periods = sketches.withColumn(
        "period", explode(array("period", lit(ALL_TIME_PERIOD)))
    )
    return periods.groupBy("artist_id", "period").agg(estimate)
