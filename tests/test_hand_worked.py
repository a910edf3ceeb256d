"""Report tests on a small dataset with hand-calculated results. All contacts are synthetic."""

from datetime import date

import pytest

from tallyhouse.catalog import discover_queries
from tests.odd_tables import write_data_dir
from tests.support import assert_rows_equal, item, utc

CHECKING_HEADER = "Details,Posting Date,Description,Amount,Balance\n"


def make_play_item(played_at: str, artist_id: str) -> dict:
    return item(played_at, album={"artists": [{"id": artist_id}]})


TABLES = {
    "staged_transactions": [
        *(
            (1, 1, utc(2023, 1, 1), f"1/{day}/2022", "diner a", None, "-1")
            for day in (1, 1, 2)
        ),
        (1, 1, utc(2023, 1, 2), "1/3/2022", "diner b", None, "-1"),
        (2, 2, utc(2023, 1, 2), "1/3/2022", "diner a", None, "-1"),
        (1, 1, utc(2023, 1, 2), "2/30/2022", "diner b", None, "?"),
        (1, 1, utc(2023, 1, 2), "1/4/2022", None, None, None),
    ],
    "category_rules": [(7, "warehouse", 1, "%diner%", None, None, None, "DINING")],
    "category_reviews": [
        (1, 1, utc(2022, 1, 1), "diner a", "DINING"),
        (2, 1, utc(2022, 2, 1), "diner a", "WORK"),
        (3, 1, utc(2022, 1, 1), "diner b", "DINING"),
    ],
    "statement_files": [
        (
            1,
            1,
            5,
            utc(2022, 3, 1),
            "bank",
            f"{CHECKING_HEADER},2/3/2022,c,1,30\n,1/31/2022,b,1,20",
        ),
        (
            2,
            1,
            5,
            utc(2022, 4, 1),
            "bank",
            f"{CHECKING_HEADER},1/31/2022,b,1,21\n,1/31/2022,a,1,10",
        ),
    ],
    # In New York time, these plays fall on January 30 and 31 (twice), and February 1, 3 and 4.
    "play_pages": [
        (1, 9, utc(2022, 3, 1), [make_play_item("2022-01-30T17:00:00Z", "ann")] * 2),
        (
            2,
            9,
            utc(2022, 3, 2),
            [
                make_play_item("2022-01-31T17:00:00Z", "ann"),
                make_play_item("2022-02-01T03:00:00Z", "bob"),
            ],
        ),
        (
            3,
            9,
            utc(2022, 3, 3),
            [
                make_play_item("2022-02-01T17:00:00Z", "bob"),
                make_play_item("2022-02-03T17:00:00Z", "cy"),
            ],
        ),
        (4, 9, utc(2022, 3, 4), [make_play_item("2022-02-04T17:00:00Z", "cy")]),
    ],
    "roster_files": [
        (1, "email\nal@example.com\nbo@example.com\n \n "),
        (2, "zip,email\n1, BO@example.com\n2,bo@example.com\n3,\n4,"),
    ],
}
EXPECTED = {
    "check_batch_counts": [
        (utc(2023, 1, 1), 3, 3, 3, 3, True),
        (utc(2023, 1, 2), 4, 3, 3, 2, False),
    ],
    "rule_review_agreement": [(7, "DINING", 3, 1, "WORK", 1 / 3)],
    "account_month_end_balances": [
        (1, 5, date(2022, 1, 1), date(2022, 1, 31), 21, 2),
        (1, 5, date(2022, 2, 1), date(2022, 2, 3), 30, 1),
    ],
    "listening_streaks": [(9, 5, 3, date(2022, 1, 30))],
    "monthly_discoveries": [
        (9, date(2022, 1, 1), 2, 2, 3, 3),
        (9, date(2022, 2, 1), 2, 1, 3, 2),
    ],
    "roster_repeated_contacts": [("bo@example.com", 3, 2, 1, 3)],
}


@pytest.mark.parametrize("name", EXPECTED)
def test_report_matches_hand_calculated_result(spark, tmp_path, name):
    assert_rows_equal(
        discover_queries()[name](spark, write_data_dir(tmp_path, TABLES)),
        EXPECTED[name],
    )
