"""Entry points that run the listening history reports, audits and models on a data directory.

Queries that write a table use ``database``, or a scratch database if none is given.
"""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.plans.listening import (
    audit,
    habits,
    history,
    network,
    recommend,
    reports,
    sessions,
)
from tallyhouse.plans.listening.inputs import play_pages, play_responses
from tallyhouse.sources.tables import Database, create_scratch_database


def latest_plays_per_listener(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listener's 50 most recent plays."""
    return reports.get_latest_plays(play_pages(spark, data_dir))


def top_songs_per_listener(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listener's ten most played songs, with their listening time."""
    return reports.rank_top_songs(play_pages(spark, data_dir))


def listening_clock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each listener's plays by local weekday and hour."""
    return reports.count_plays_by_weekday_hour(play_pages(spark, data_dir))


def listening_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each listener's plays, splitting at gaps of more than 30 minutes."""
    return sessions.listening_sessions(play_pages(spark, data_dir))


def listening_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listener's number of active days and longest daily streak."""
    return habits.find_longest_streaks(play_pages(spark, data_dir))


def monthly_discoveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each listener's monthly artists and plays, overall and for first-time artists."""
    return habits.monthly_discoveries(play_pages(spark, data_dir))


def song_skip_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each song's skip rate from the time until the next play."""
    return habits.compute_skip_rates(play_pages(spark, data_dir))


def album_completion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how much of each album each listener has played."""
    return reports.compute_album_completion(play_pages(spark, data_dir))


def artist_monthly_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the 20 most played artists per month, with their rank in the previous month."""
    return reports.build_monthly_chart(play_pages(spark, data_dir))


def approx_artist_audience(
    spark: SparkSession, data_dir: str, database: Database | None = None
) -> DataFrame:
    """Store monthly listener sketches per artist and estimate audience sizes from them."""
    sketches = reports.audience_sketches(play_pages(spark, data_dir))
    stored_sketches = (database or create_scratch_database(spark)).replace(
        sketches, "audience_sketches"
    )
    return reports.estimate_audiences(stored_sketches)


def play_artist_credits(
    spark: SparkSession, data_dir: str, database: Database | None = None
) -> DataFrame:
    """Write the bridge table that links each play to its track artists."""
    credits = history.build_play_artist_bridge(play_pages(spark, data_dir))
    return (database or create_scratch_database(spark)).replace(credits, "play_artists")


def album_version_history(
    spark: SparkSession, data_dir: str, database: Database | None = None
) -> DataFrame:
    """Write the table of album versions, each with its validity period."""
    versions = history.album_versions(play_pages(spark, data_dir))
    return (database or create_scratch_database(spark)).replace(
        versions, "album_versions"
    )


def play_response_checks(
    spark: SparkSession, data_dir: str, database: Database | None = None
) -> DataFrame:
    """Validate raw responses before loading, and quarantine the invalid and empty ones."""
    responses = play_responses(spark, data_dir)
    return audit.check_responses(responses, database or create_scratch_database(spark))


def play_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find distinct plays that share a fact table key."""
    return audit.find_key_collisions(play_pages(spark, data_dir))


def poll_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps where polling was too infrequent and plays may have been missed."""
    return audit.find_poll_gaps(play_pages(spark, data_dir))


def orphan_album_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find artists that are referenced by plays but missing from the artist table."""
    return audit.find_orphan_artists(play_pages(spark, data_dir))


def artist_co_listening(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each artist, return the ten other artists with the most shared listeners."""
    return network.compute_co_listening(play_pages(spark, data_dir))


def artist_collaboration_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of artists linked by shared track credits."""
    return network.find_collaboration_groups(play_pages(spark, data_dir))


def artist_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score artists by PageRank over the artist transitions between consecutive plays."""
    return network.compute_artist_pagerank(play_pages(spark, data_dir))


def similar_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of listeners who play largely the same songs."""
    return network.find_similar_listeners(play_pages(spark, data_dir))


def recommend_artists(
    spark: SparkSession, data_dir: str, hide_latest: bool = True
) -> DataFrame:
    """Recommend ten new artists to each listener.

    With ``hide_latest``, each listener's latest discovery is held out from training to evaluate
    the model. Disable it to train on the full history and recommend to all listeners.
    """
    discoveries = recommend.extract_discoveries(play_pages(spark, data_dir))
    if hide_latest:
        return recommend.Recommender().recommend(
            *recommend.hold_out_latest(discoveries)
        )
    return recommend.Recommender().recommend(discoveries)
