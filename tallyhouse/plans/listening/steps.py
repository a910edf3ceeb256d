"""Individual steps of the listening jobs, as standalone queries for inspecting a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from tallyhouse.functions import clock
from tallyhouse.operators.ranking import top_n_per_key
from tallyhouse.plans.listening.inputs import play_pages, play_responses
from tallyhouse.plans.listening.items import (
    ALBUM_FIELDS,
    LOCAL_ZONE,
    extract_albums,
    extract_credits,
    extract_items,
    extract_plays,
    with_play_key,
)
from tallyhouse.sources.responses import decode_responses


def extract_nested_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the song and album fields from every item in the raw responses."""
    pages = decode_responses(play_responses(spark, data_dir))
    fields = ["song_id", "song_name", "duration_ms", "popularity", "url", *ALBUM_FIELDS]
    return extract_items(pages, fields).select("page_id", "item_no", *fields)


def explode_nested_arrays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per item and track artist, with both array positions."""
    return extract_credits(play_pages(spark, data_dir)).drop(
        "listener_id", "fetched_at"
    )


def first_array_element(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each item's first album artist, or null if the array is empty."""
    return _read_items(spark, data_dir, "album_id", "artist_id")


def parse_iso_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each item's ``played_at`` as a timestamp; malformed values become null."""
    return _read_items(spark, data_dir, "played_at")


def to_local_wall_clock(
    spark: SparkSession, data_dir: str, zone: str = LOCAL_ZONE
) -> DataFrame:
    """Convert each item's timestamp to local time."""
    local_time = clock.to_local_time("played_at", zone)
    return _read_items(spark, data_dir, "played_at").withColumn(
        "date_time_played", local_time
    )


def epoch_seconds(
    spark: SparkSession, data_dir: str, zone: str = LOCAL_ZONE
) -> DataFrame:
    """Add each item's epoch seconds in local time and in UTC. Play keys can use either."""
    zones = {"local_seconds": zone, "utc_seconds": "UTC"}
    epoch_columns = {
        name: clock.epoch_seconds("played_at", tz) for name, tz in zones.items()
    }
    return _read_items(spark, data_dir, "played_at").withColumns(epoch_columns)


def build_event_key(
    spark: SparkSession, data_dir: str, zone: str = LOCAL_ZONE
) -> DataFrame:
    """Add the play key to each item; the key is null for invalid items."""
    return with_play_key(_read_items(spark, data_dir, "song_id", "played_at"), zone)


def dedup_keep_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate albums, keeping the first occurrence in page order."""
    return extract_albums(play_pages(spark, data_dir))


def latest_n_per_key(spark: SparkSession, data_dir: str, count: int = 50) -> DataFrame:
    """Return each song's most recent plays across all listeners."""
    plays = extract_plays(play_pages(spark, data_dir)).select(
        "song_id", "listener_id", "played_at"
    )
    return top_n_per_key(
        plays, ["song_id"], [desc("played_at"), "listener_id"], count, "recency"
    )


def _read_items(spark: SparkSession, data_dir: str, *fields: str) -> DataFrame:
    return extract_items(play_pages(spark, data_dir), fields).select(
        "page_id", "item_no", *fields
    )
