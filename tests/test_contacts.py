"""Tests for greetings and roster validation. All people are fictional."""

from tallyhouse.plans.contacts import greetings, roster_audit
from tallyhouse.sources import rosters
from tallyhouse.sources.datasets import SCHEMAS
from tests.support import assert_rows_equal, get_query_plan

CARDS = ["Ada One\nJuly 1", "Bo Two\nJuly 1", "Ada Three\nJuly 1", "Cy Four\nJuly 2"]
BOARDS = [
    (1, 7, None, CARDS, ["t1", "t2", "t3"]),
    (2, 7, None, CARDS[:1], ["t1", "t2"]),
]


def test_greeting_uses_last_target_for_selected_name(spark):
    boards = spark.createDataFrame(BOARDS, SCHEMAS["birthday_boards"])
    choice_rows = [(7, "Ada"), (7, "Ada"), (7, "Cy"), (8, "Bo")]
    choices = spark.createDataFrame(choice_rows, SCHEMAS["greeting_choices"])
    result_df = greetings.build_greetings(boards, choices, "Cheers, {first_name}.")
    assert_rows_equal(result_df, [(1, 7, "Ada", "t3", "Cheers, Ada.")])


def test_board_with_too_few_cards_fails_validation_and_yields_no_pairs(spark):
    boards = spark.createDataFrame(BOARDS, SCHEMAS["birthday_boards"])
    checks = greetings.validate_boards(boards).select(
        "board_id", "surplus_cards", "passed"
    )
    assert_rows_equal(checks, [(1, 1, True), (2, 0, False)])
    pairs = greetings.pair_names_with_targets(boards).select(
        "first_name", "target", "superseded"
    )
    assert_rows_equal(
        pairs, [("Ada", "t1", True), ("Bo", "t2", False), ("Ada", "t3", False)]
    )
    assert "Exchange" not in get_query_plan(pairs)


def test_roster_passes_only_when_non_empty_and_all_contacts_are_complete(spark):
    header = "first_name,last_name,email,phone1,zip\n"
    csv_texts = [
        "",
        header,
        f"{header}Ada,One,a@example.com,,07001",
        f"{header}Ada,One,a, ,07001",
    ]
    files = spark.createDataFrame(list(enumerate(csv_texts)), SCHEMAS["roster_files"])
    checks = roster_audit.check_field_completeness(rosters.extract_lines(files))
    expected = [(0, 0, 0, False), (1, 0, 0, False), (2, 1, 0, False), (3, 1, 1, True)]
    assert_rows_equal(
        checks.select("roster_id", "contacts", "phones", "passed"), expected
    )
