"""Queries that run the greeting job and the contact list checks against a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.plans.contacts import greetings, roster_audit
from tallyhouse.sources import rosters
from tallyhouse.sources.datasets import read_table


def birthday_board_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each board's names and message boxes can be paired."""
    return greetings.validate_boards(read_table(spark, data_dir, "birthday_boards"))


def birthday_name_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair first names with message boxes, flagging pairs superseded by a later duplicate name."""
    pairs = greetings.pair_names_with_targets(
        read_table(spark, data_dir, "birthday_boards")
    )
    return pairs.select("board_id", "position", "first_name", "target", "superseded")


def birthday_greetings(
    spark: SparkSession, data_dir: str, template: str = greetings.GREETING_TEMPLATE
) -> DataFrame:
    """Build a message for each friend a member has chosen to greet. Nothing is sent."""
    boards = read_table(spark, data_dir, "birthday_boards")
    return greetings.build_greetings(
        boards, read_table(spark, data_dir, "greeting_choices"), template
    )


def roster_field_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each contact list is non-empty and has all five fields populated."""
    return roster_audit.check_field_completeness(
        rosters.extract_lines(read_table(spark, data_dir, "roster_files"))
    )


def roster_repeated_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate contacts within and across lists."""
    lines = rosters.extract_lines(read_table(spark, data_dir, "roster_files"))
    return roster_audit.find_duplicate_contacts(rosters.extract_contacts(lines))
