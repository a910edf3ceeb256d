"""Star schema extensions: the play-artist bridge table and SCD Type 2 album history."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, posexplode

from tallyhouse.operators.sequences import build_scd2_history
from tallyhouse.operators.shaping import drop_rows_with_nulls, evaluate_once
from tallyhouse.plans.listening.items import (
    PAGE_ORDER,
    PLAY_KEY,
    extract_items,
    build_page_block_expr,
    extract_plays,
)


def build_play_artist_bridge(pages: DataFrame) -> DataFrame:
    """Return one row per play and track artist, with the artist's 1-based ``position``."""
    credited_artist_id = col("artist.id")
    return (
        extract_plays(pages, ["artists", "artist_id"])
        .select("*", posexplode("artists").alias("index", "artist"))
        .filter(credited_artist_id.isNotNull())
        .select(
            *PLAY_KEY,
            (col("index") + 1).alias("position"),
            credited_artist_id.alias("credited_artist_id"),
            col("artist.name").alias("artist_name"),
            credited_artist_id.eqNullSafe(col("artist_id")).alias("is_album_artist"),
        )
    )


def album_versions(pages: DataFrame) -> DataFrame:
    """Return one row per album version, with its validity period as observed in the polls."""
    fields = "album_id", "album_name", "release_date", "total_tracks"
    items = extract_items(
        evaluate_once(pages, block=build_page_block_expr(pages)),
        fields,
        carry=["block"],
    )
    return build_scd2_history(
        drop_rows_with_nulls(items, ["album_id", "block"]).withColumnRenamed(
            "album_name", "name"
        ),
        key=["album_id"],
        order=PAGE_ORDER,
        block=col("block"),
        values=["name", "release_date", "total_tracks"],
    )
