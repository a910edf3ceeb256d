"""Data quality checks for malformed responses, key collisions, polling gaps and orphaned ids."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    col,
    count_distinct,
    struct,
    when,
)

from tallyhouse.functions.clock import seconds_between
from tallyhouse.functions.nested import array_size_or_zero
from tallyhouse.operators.partitioning import balanced_join
from tallyhouse.operators.sequences import with_preceding_max
from tallyhouse.operators.shaping import evaluate_once
from tallyhouse.plans.listening.items import (
    PLAY_KEY,
    extract_credits,
    build_page_block_expr,
    extract_plays,
    valid_play_timestamps,
    usable_items,
    with_play_key,
)
from tallyhouse.scratch import materialize
from tallyhouse.sources.responses import decode_responses
from tallyhouse.sources.tables import Database

# Maximum number of items that the service returns per poll.
PAGE_SIZE = 50


def check_responses(
    responses: DataFrame,
    database: Database,
    quarantine_table: str = "response_quarantine",
) -> DataFrame:
    """Assign each raw response a ``status`` and overwrite the quarantine table with the failures.

    The status is ``unreadable``, ``no_items`` (e.g. an error response), ``empty`` or ``ok``.
    """
    passed = array_size_or_zero("play_items") > 0
    status = (
        when(passed, "ok")
        .when(~col("readable"), "unreadable")
        .when(col("play_items").isNull(), "no_items")
        .otherwise("empty")
    )
    results = decode_responses(responses).select(
        "page_id",
        "listener_id",
        status.alias("status"),
        array_size_or_zero("play_items").alias("item_count"),
        array_size_or_zero(valid_play_timestamps()).alias("usable_items"),
        passed.alias("passed"),
        when(~passed, struct("fetched_at", "json_text")).alias("raw"),
    )
    results = materialize(results, "response-checks")
    failures = results.filter(~col("passed")).select(
        "page_id", "listener_id", "status", "raw.*"
    )
    database.write(failures, quarantine_table, "replace")
    return results.drop("raw")


def find_key_collisions(pages: DataFrame) -> DataFrame:
    """Find play keys shared by distinct timestamps, within one second or when clocks go back."""
    return (
        with_play_key(usable_items(pages))
        .groupBy(*PLAY_KEY)
        .agg(
            count_distinct("played_at").cast("int").alias("instants"),
            F.min("played_at").alias("first_played_at"),
            F.max("played_at").alias("last_played_at"),
        )
        .filter(col("instants") > 1)
        .withColumn(
            "clock_change", seconds_between("first_played_at", "last_played_at") >= 1
        )
    )


def find_poll_gaps(pages: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """Find full pages whose earliest play is later than the listener's previously polled plays."""
    page_ranges = evaluate_once(pages, instants=valid_play_timestamps()).select(
        "page_id",
        "listener_id",
        "fetched_at",
        (array_size_or_zero("play_items.played_at") >= page_size).alias("is_full"),
        array_min("instants").alias("gap_end"),
        array_max("instants").alias("latest"),
    )
    page_ranges = materialize(page_ranges, "page-spans")
    with_gap_start = with_preceding_max(
        page_ranges,
        key=["listener_id"],
        order=["fetched_at", "page_id"],
        block=build_page_block_expr(page_ranges),
        value="latest",
        name="gap_start",
    )
    return (
        with_gap_start.filter(col("is_full") & (col("gap_end") > col("gap_start")))
        .select("page_id", "listener_id", "gap_start", "gap_end")
        .withColumn("gap_seconds", seconds_between("gap_start", "gap_end"))
    )


def find_orphan_artists(pages: DataFrame) -> DataFrame:
    """Find album artists that are referenced by plays but not credited on any track."""
    play_counts = (
        extract_plays(pages, ["artist_id", "album_id"])
        .filter(col("artist_id").isNotNull())
        .groupBy("artist_id", "listener_id", "album_id")
        .count()
    )
    credited_artists = extract_credits(pages).select("artist_id").distinct()
    return (
        balanced_join(play_counts, credited_artists, ["artist_id"], "left_anti")
        .groupBy("artist_id")
        .agg(
            F.sum("count").alias("plays"),
            count_distinct("listener_id").alias("listeners"),
            count_distinct("album_id").alias("albums"),
        )
    )
