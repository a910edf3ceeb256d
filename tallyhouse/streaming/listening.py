"""Streaming jobs that incrementally update the listening tables from overlapping API polls."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.plans.listening.items import (
    LOCAL_ZONE,
    PLAY_KEY,
    usable_items,
    with_play_key,
)
from tallyhouse.plans.listening.live_tables import HourlyPlays, StoredSessions
from tallyhouse.plans.listening.warehouse import PlayWarehouse
from tallyhouse.sources.datasets import SCHEMAS
from tallyhouse.sources.responses import (
    ENVELOPE_OPTIONS,
    RESPONSE_SCHEMA,
    require_envelopes,
)
from tallyhouse.streaming.runner import JSON_LINES_NAMES, Watch

# Micro-batches are read without column pruning, so jobs that only count plays use a narrow schema.
_PLAY_TIMES_SCHEMA = """
    page_id BIGINT, listener_id BIGINT, fetched_at TIMESTAMP,
    play_items ARRAY<STRUCT<played_at: STRING, track: STRUCT<id: STRING>>>"""


def read_page_stream(
    spark: SparkSession, watch: Watch, schema: str = SCHEMAS["play_pages"]
) -> DataFrame:
    """Read a stream of decoded pages from Parquet files."""
    return watch.reader(spark, schema).parquet(watch.folder)


def stream_plays(watch: Watch, warehouse: PlayWarehouse) -> StreamingQuery:
    """Append each play to the fact table exactly once, even with late or duplicate input."""
    warehouse.plays.open()
    return watch.start(
        read_page_stream(warehouse.database.spark, watch), warehouse.load_plays
    )


def stream_star_schema(watch: Watch, warehouse: PlayWarehouse) -> StreamingQuery:
    """Load raw responses into the album, artist and play tables, skipping malformed bodies."""
    for table in (warehouse.albums, warehouse.artists, warehouse.plays):
        table.open()
    reader = watch.reader(warehouse.database.spark, RESPONSE_SCHEMA).options(
        **ENVELOPE_OPTIONS
    )
    responses = require_envelopes(reader.json(watch.folder))
    return watch.start(responses, warehouse.load_responses, JSON_LINES_NAMES)


def stream_hourly_counts(watch: Watch, hourly: HourlyPlays) -> StreamingQuery:
    """Incrementally update the hourly play and listener counts."""
    hourly.counts.open()
    return watch.start(
        read_page_stream(hourly.database.spark, watch, _PLAY_TIMES_SCHEMA), hourly.add
    )


def stream_sessions(watch: Watch, sessions: StoredSessions) -> StreamingQuery:
    """Incrementally update the listening sessions table."""
    sessions.sessions.open()
    return watch.start(
        read_page_stream(sessions.database.spark, watch, _PLAY_TIMES_SCHEMA),
        sessions.add,
    )


def deduplicate_plays_within_watermark(
    pages: DataFrame, watermark_delay: str, time_zone: str = LOCAL_ZONE
) -> DataFrame:
    """Deduplicate plays using Spark's state store, for sinks other than tables.

    State is bounded by ``watermark_delay``, such as ``"7 days"``. Unlike ``stream_plays``, this
    drops plays that are first polled later than that delay.
    """
    items = with_play_key(usable_items(pages), time_zone).select(
        *PLAY_KEY, "song_id", "played_at"
    )
    return items.withWatermark(
        "played_at", watermark_delay
    ).dropDuplicatesWithinWatermark(list(PLAY_KEY))
