"""Tests for loading the star schema and the related incrementally maintained tables."""

import json

import pytest
from tallyhouse.plans.listening.audit import check_responses
from tallyhouse.plans.listening.live_tables import HourlyPlays, StoredSessions
from tallyhouse.sources.responses import RESPONSE_SCHEMA, land_responses
from tallyhouse.sources.tables import Table
from tests.support import (
    InjectedFailure,
    assert_rows_equal,
    interrupt,
    item,
    page,
    unreadable,
    utc,
)

NOON = "2022-07-01T16:00:56Z"
LATER = "2022-07-01T17:00:00Z"
DST_FALL_BACK_TIMESTAMPS = "2022-11-06T05:30:00.900Z", "2022-11-06T06:30:00.100Z"


def test_late_arriving_play_merges_sessions_across_month_boundary(
    spark, database, monkeypatch
):
    sessions = StoredSessions(database)
    sessions.add(
        page(spark, 1, item("2022-06-30T23:20:00Z"), item("2022-07-01T00:20:00Z"))
    )
    assert sessions.read().count() == 2
    late_page_df = page(
        spark, 2, item("2022-06-30T23:50:00Z"), item("2022-07-01T00:20:00Z")
    )
    with monkeypatch.context() as patch, pytest.raises(InjectedFailure):
        patch.setattr(Table, "rewrite", interrupt)
        sessions.add(late_page_df)
    for _ in range(2):
        sessions.add(late_page_df)
    assert_rows_equal(
        sessions.read(), [(1, utc(2022, 6, 30, 23, 20), utc(2022, 7, 1, 0, 20), 3)]
    )


def test_hourly_listeners_are_distinct_across_batches(spark, database):
    hourly_plays = HourlyPlays(database)
    hourly_plays.add(page(spark, 1, item(NOON), item(LATER)))
    second_batch_df = page(spark, 2, item(NOON), item(NOON, "s2")).union(
        page(spark, 3, item(NOON), listener=2)
    )
    for _ in range(2):
        hourly_plays.add(second_batch_df)
    assert_rows_equal(
        hourly_plays.read(), [(utc(2022, 7, 1, 16), 3, 2), (utc(2022, 7, 1, 17), 1, 1)]
    )


def test_invalid_responses_are_quarantined_with_raw_payload(spark, database):
    # The responses are synthetic test data.
    status_by_payload = {
        '{"items": [{': "unreadable",
        '{"error": 1}': "no_items",
        '{"items": []}': "empty",
    }
    responses = [
        (n, 1, utc(2023, 1, 1), payload)
        for n, payload in enumerate([*status_by_payload, '{"items": [{}]}'])
    ]
    checked_df = check_responses(
        spark.createDataFrame(responses, RESPONSE_SCHEMA), database
    )
    assert_rows_equal(
        checked_df.filter("passed").select("item_count", "usable_items"), [(1, 0)]
    )
    assert_rows_equal(
        database.read("response_quarantine").select("json_text", "status"),
        status_by_payload.items(),
    )


def create_response_df(spark, response_id: int, *items: dict):
    row = response_id, 1, utc(2023, 1, response_id), json.dumps({"items": items})
    return spark.createDataFrame([row], RESPONSE_SCHEMA).coalesce(1)


def test_new_plays_rewrite_only_affected_month_partitions(spark, database):
    sessions = StoredSessions(database)
    sessions.add(
        page(
            spark, 1, *(item(f"2022-{month:02}-10T12:00:00Z") for month in range(1, 13))
        )
    )
    unaffected_files = set(sessions.sessions.read(range(202202, 202212)).inputFiles())
    sessions.add(
        page(spark, 2, item("2022-01-10T12:10:00Z"), item("2022-12-20T12:00:00Z"))
    )
    assert unaffected_files < set(sessions.read().inputFiles())
    assert_rows_equal(sessions.read().groupBy("plays").count(), [(1, 12), (2, 1)])
