"""Graph and similarity analysis of artists and listeners."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    col,
    count,
    count_distinct,
    explode,
    get,
    sort_array,
    unix_micros,
    when,
)

from tallyhouse.functions.clock import to_micros
from tallyhouse.operators.graph import page_rank, with_connected_component
from tallyhouse.operators.overlap import find_similar_sets, find_top_overlaps
from tallyhouse.operators.partitioning import balanced_join
from tallyhouse.operators.sequences import with_bounded_lag
from tallyhouse.operators.shaping import drop_rows_with_nulls
from tallyhouse.plans.listening.items import extract_items, extract_plays, usable_items
from tallyhouse.plans.listening.sessions import MAX_SESSION_GAP
from tallyhouse.scratch import materialize


def compute_co_listening(
    pages: DataFrame, top_n: int = 10, min_shared: int = 3
) -> DataFrame:
    """For each artist, return the ``top_n`` other artists with the most shared listeners."""
    artist_listeners = extract_plays(pages, ["artist_id"]).select(
        "artist_id", "listener_id"
    )
    memberships = (
        drop_rows_with_nulls(artist_listeners).distinct().toDF("set_id", "member")
    )
    top_overlaps = find_top_overlaps(memberships, top_n, min_shared)
    return top_overlaps.toDF(
        "artist_id", "rank", "other_artist_id", "shared_listeners", "jaccard"
    )


def find_similar_listeners(pages: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Find listener pairs whose song sets have a Jaccard similarity of at least ``threshold``."""
    listener_songs = usable_items(pages).select("listener_id", "song_id").distinct()
    pairs = find_similar_sets(listener_songs.toDF("set_id", "member"), threshold)
    return pairs.toDF("listener_a", "listener_b", "shared_songs", "jaccard")


def find_collaboration_groups(pages: DataFrame) -> DataFrame:
    """Find the connected components of artists linked by shared track credits."""
    lineup = sort_array(array_distinct(array_compact("artists.id"))).alias("lineup")
    lineups = materialize(
        extract_items(pages, ["artists"]).select(lineup).distinct(), "lineups"
    )
    members = lineups.withColumn("artist_id", explode("lineup"))
    # A lineup is one track's credit list. Lineups are deduplicated to avoid exploding repeats.
    artists = (
        members.withColumn("fellow", explode("lineup"))
        .groupBy("artist_id")
        .agg((count_distinct("fellow") - 1).alias("collaborators"))
    )
    edges = members.select("artist_id", get("lineup", 0).alias("first"))
    components = with_connected_component(artists, "artist_id", edges, "group_id")
    component_sizes = components.groupBy("group_id").agg(count("*").alias("group_size"))
    with_sizes = balanced_join(components, component_sizes, ["group_id"])
    return with_sizes.select("artist_id", "collaborators", "group_id", "group_size")


def compute_artist_pagerank(
    pages: DataFrame, iterations: int = 20, max_gap: timedelta = MAX_SESSION_GAP
) -> DataFrame:
    """Score artists by PageRank over the artist transitions between consecutive plays."""
    plays = extract_plays(pages, ["artist_id"]).drop("unique_identifier")
    with_previous = with_bounded_lag(
        plays,
        key=["listener_id"],
        order=["played_at", "song_id"],
        clock=unix_micros("played_at"),
        reach=to_micros(max_gap),
        columns=["artist_id"],
    )
    source = col("previous.artist_id")
    target = col("artist_id")
    # Plays that are not transitions get a null source, so their artists still become nodes.
    transition_counts = materialize(
        with_previous.filter(target.isNotNull())
        .groupBy(when(source != target, source).alias("source"), target.alias("target"))
        .agg(count("*").alias("weight")),
        "moves",
    )
    is_transition = col("source").isNotNull()
    artists = transition_counts.groupBy(col("target").alias("node")).agg(
        F.sum(when(is_transition, col("weight")).otherwise(0)).alias("moves_in")
    )
    scores = page_rank(
        artists.select("node"), transition_counts.filter(is_transition), iterations
    )
    return artists.join(scores, "node").withColumnRenamed("node", "artist_id")
