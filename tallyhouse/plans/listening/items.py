"""Flattening and deduplication of polled pages into plays.

A *page* is one poll of a listener's latest plays, and its *items* are the raw play records. An
item is *usable* if it has a song id and a parseable timestamp. Polls overlap, so many items are
duplicates of one *play*, which takes its values from the first occurrence in ``PAGE_ORDER``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_compact,
    arrays_zip,
    col,
    posexplode,
    unix_micros,
    when,
    zip_with,
)

from tallyhouse.functions.clock import event_key
from tallyhouse.functions.nested import first_element
from tallyhouse.functions.parsing import parse_instant
from tallyhouse.operators.dedup import keep_first
from tallyhouse.operators.sequences import build_balanced_block_expr
from tallyhouse.operators.shaping import drop_rows_with_nulls, evaluate_once

LOCAL_ZONE = "America/New_York"
URL_KEY = "web"
PAGE_ORDER = ("fetched_at", "page_id", "item_no")
PLAY_KEY = ("listener_id", "unique_identifier")

# Maps each flattened field name to its nested path within an item.
_FIELD_PATHS = {
    "played_at": "played_at",
    "song_id": "track.id",
    "song_name": "track.name",
    "duration_ms": "track.duration_ms",
    "popularity": "track.popularity",
    "url": "track.external_urls",
    "artists": "track.artists",
    "album_id": "track.album.id",
    "album_name": "track.album.name",
    "release_date": "track.album.release_date",
    "total_tracks": "track.album.total_tracks",
    "album_url": "track.album.external_urls",
    "artist_id": "track.album.artists",
}
ALBUM_FIELDS = ("album_id", "album_name", "release_date", "total_tracks", "album_url")


def extract_items(
    pages: DataFrame,
    fields: Sequence[str],
    url_key: str = URL_KEY,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Return one row per item, with its listener, ``PAGE_ORDER`` columns and flattened ``fields``.

    ``played_at`` is parsed to a timestamp, and ``artist_id`` is the album's first artist. Fields
    are selected before the items are exploded, so a columnar source can prune the rest. ``carry``
    lists additional page columns to keep.
    """
    page_columns = "listener_id", "fetched_at", "page_id", *carry
    field_arrays = (
        col(f"play_items.{_FIELD_PATHS[name]}").alias(name) for name in fields
    )
    items = posexplode(arrays_zip(*fields)).alias("item_no", "item")
    exploded = pages.select(*page_columns, *field_arrays).select(*page_columns, items)

    def extract_field(name: str) -> Column:
        value = col("item")[name]
        if name in ("url", "album_url"):
            return value[url_key]
        if name == "artist_id":
            return first_element(value)["id"]
        return parse_instant(value) if name == "played_at" else value

    field_exprs = {name: extract_field(name) for name in fields}
    return evaluate_once(exploded, item_no=col("item_no") + 1, **field_exprs).drop(
        "item"
    )


def usable_items(
    pages: DataFrame, fields: Sequence[str] = (), url_key: str = URL_KEY
) -> DataFrame:
    """Return the usable items with ``song_id``, ``played_at`` and the requested fields."""
    items = extract_items(pages, ["song_id", "played_at", *fields], url_key)
    return drop_rows_with_nulls(items, ["listener_id", "song_id", "played_at"])


def with_play_key(items: DataFrame, key_time_zone: str = LOCAL_ZONE) -> DataFrame:
    """Add ``unique_identifier``, built from the song id and the local play time to the second."""
    return evaluate_once(
        items, unique_identifier=event_key("song_id", "played_at", key_time_zone)
    )


def extract_plays(
    pages: DataFrame,
    fields: Sequence[str] = (),
    key_time_zone: str = LOCAL_ZONE,
    url_key: str = URL_KEY,
    origin: Sequence[str] = (),
) -> DataFrame:
    """Return one row per play, with its key, ``song_id``, ``played_at`` and the requested fields.

    Here and below, ``origin`` lists columns to keep from the page in which a row first occurs.
    """
    keyed_items = with_play_key(usable_items(pages, fields, url_key), key_time_zone)
    page_columns = [name for name in origin if name not in PLAY_KEY]
    return keep_first(
        keyed_items,
        PLAY_KEY,
        PAGE_ORDER,
        ["song_id", "played_at", *fields, *page_columns],
    )


def extract_albums(
    pages: DataFrame, url_key: str = URL_KEY, origin: Sequence[str] = ()
) -> DataFrame:
    """Return each album's first occurrence in page order, across all items and listeners."""
    items = drop_rows_with_nulls(
        extract_items(pages, ALBUM_FIELDS, url_key), ["album_id"]
    )
    albums = keep_first(items, ["album_id"], PAGE_ORDER, [*ALBUM_FIELDS[1:], *origin])
    return albums.withColumnsRenamed({"album_name": "name", "album_url": "url"})


def extract_credits(pages: DataFrame, url_key: str = URL_KEY) -> DataFrame:
    """Return one row per item and track artist, with a 1-based ``artist_no``."""
    exploded = extract_items(pages, ["artists"]).select(
        "*", posexplode("artists").alias("index", "one")
    )
    return exploded.select(
        "listener_id",
        *PAGE_ORDER,
        (col("index") + 1).alias("artist_no"),
        col("one.id").alias("artist_id"),
        "one.name",
        col("one.external_urls")[url_key].alias("url"),
    )


def extract_artists(
    pages: DataFrame, url_key: str = URL_KEY, origin: Sequence[str] = ()
) -> DataFrame:
    """Return each track artist's first occurrence in page order, ignoring album credits."""
    credits = drop_rows_with_nulls(extract_credits(pages, url_key), ["artist_id"])
    return keep_first(
        credits, ["artist_id"], [*PAGE_ORDER, "artist_no"], ["name", "url", *origin]
    )


def build_page_block_expr(pages: DataFrame) -> Column:
    """Build an expression that splits pages into similarly sized contiguous blocks in page order."""
    return build_balanced_block_expr(pages, [unix_micros("fetched_at"), col("page_id")])


def valid_play_timestamps() -> Column:
    """Return an array column with the timestamps of each page's usable items."""

    def parse_item_timestamp(played_at: Column, song_id: Column) -> Column:
        return when(song_id.isNotNull(), parse_instant(played_at))

    return array_compact(
        zip_with("play_items.played_at", "play_items.track.id", parse_item_timestamp)
    )
