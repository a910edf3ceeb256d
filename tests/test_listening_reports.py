"""Edge case tests for listening reports, with hand-calculated results."""

import re
from datetime import date

from tallyhouse.plans.listening import (
    audit,
    habits,
    history,
    queries,
    reports,
    sessions,
)
from tests.support import assert_rows_equal, item, page, get_query_plan, utc


def make_play_item(played_at: str, artist_id: str) -> dict:
    return item(played_at, album={"id": "b1", "artists": [{"id": artist_id}]})


def test_session_ends_only_when_gap_exceeds_thirty_minutes(spark):
    timestamps = (
        "2022-07-01T23:40:00Z",
        "2022-07-02T00:10:00Z",
        "2022-07-02T00:40:00.000001Z",
    )
    sessions_df = sessions.listening_sessions(
        page(spark, 1, *map(item, timestamps), item(timestamps[0], "s0"))
    )
    expected = [(1, "s0", 3, 2), (2, "s1", 1, 1)]
    assert_rows_equal(
        sessions_df.select("session_no", "first_song_id", "plays", "songs"), expected
    )


def test_monthly_chart_includes_previous_rank_outside_top_n(spark):
    june_plays = [("2022-06-01T12:00:00Z", "a1"), ("2022-06-02T12:00:00Z", "a2")]
    # 03:00 UTC on July 1 is still June in the local time zone.
    plays = [
        *june_plays,
        ("2022-07-01T03:00:00Z", "a3"),
        ("2022-07-01T05:00:00Z", "a3"),
    ]
    chart_df = reports.build_monthly_chart(
        page(spark, 1, *(make_play_item(*play) for play in plays)), count=1
    )
    assert_rows_equal(
        chart_df.select("month_start", "artist_id", "artist_name", "previous_rank"),
        [(date(2022, 6, 1), "a1", "Ann", None), (date(2022, 7, 1), "a3", None, 3)],
    )


def test_album_artist_without_track_credit_is_an_orphan(spark):
    plays = make_play_item("2022-06-01T12:00:00Z", "a1"), make_play_item(
        "2022-06-02T12:00:00Z", "A1"
    )
    assert_rows_equal(
        audit.find_orphan_artists(page(spark, 1, *plays)), [("A1", 1, 1, 1)]
    )


def test_poll_gap_requires_full_page_without_overlap(spark):
    pages_df = page(spark, 9)
    for page_id, hours in enumerate([(10, 11), (11, 12), (14,), (16, 17), (16, 17)], 1):
        pages_df = pages_df.union(
            page(spark, page_id, *(item(f"2022-07-01T{h}:00:00Z") for h in hours))
        )
    assert_rows_equal(
        audit.find_poll_gaps(pages_df, page_size=2).select("page_id", "gap_seconds"),
        [(4, 7200)],
    )


def test_reverted_album_name_creates_new_version(spark):
    pages_df = page(spark, 9)
    for page_id, name in enumerate(["First", "First", "Second", "First"], 1):
        pages_df = pages_df.union(
            page(spark, page_id, item("unknown", album_name=name))
        )
    assert_rows_equal(
        history.album_versions(pages_df).select(
            "version", "name", "valid_from", "valid_to"
        ),
        [
            (1, "First", utc(2023, 1, 1), utc(2023, 1, 3)),
            (2, "Second", utc(2023, 1, 3), utc(2023, 1, 4)),
            (3, "First", utc(2023, 1, 4), None),
        ],
    )


def test_play_counts_as_skipped_if_next_starts_before_halfway(spark):
    timestamps = (f"2022-07-01T12:{mm_ss}Z" for mm_ss in ("00:00", "00:59", "01:59"))
    page_df = page(
        spark, 1, *(item(played_at, duration_ms=120_000) for played_at in timestamps)
    )
    assert_rows_equal(habits.compute_skip_rates(page_df), [("s1", 2, 1, 0.5)])


def test_report_prunes_unused_nested_fields(spark, small_data):
    plan = get_query_plan(queries.latest_plays_per_listener(spark, small_data))
    (schema,) = re.findall(r"ReadSchema: (.*)", plan)
    assert "track:struct<id:string,name:string>" in schema
    assert "WindowGroupLimit" in plan
