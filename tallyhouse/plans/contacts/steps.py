"""Individual steps of the contact jobs, as standalone queries for inspecting a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode

from tallyhouse.functions.text import first_token
from tallyhouse.operators.dedup import keep_last
from tallyhouse.plans.contacts import greetings
from tallyhouse.sources import rosters
from tallyhouse.sources.datasets import read_table

_PAIR_COLUMNS = ("board_id", "position", "first_name", "target")


def project_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the five contact fields in a fixed order, regardless of each file's column order."""
    lines = rosters.extract_lines(read_table(spark, data_dir, "roster_files"))
    return rosters.extract_contacts(lines).select(*rosters.CONTACT_FIELDS)


def extract_first_token(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the first name from each card."""
    boards = read_table(spark, data_dir, "birthday_boards")
    cards = boards.select("board_id", explode("cards").alias("card"))
    return cards.withColumn("first_name", first_token("card"))


def join_by_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair each message box with the first name at the same position."""
    return _pairs(spark, data_dir).select(*_PAIR_COLUMNS)


def dedup_keep_last(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate pairs by board and first name, keeping the last."""
    pairs = _pairs(spark, data_dir).filter(col("first_name").isNotNull())
    return keep_last(
        pairs, ["board_id", "first_name"], ["position"], ["position", "target"]
    )


def filter_allow_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the pairs whose first name is on the member's allow list."""
    choices = read_table(spark, data_dir, "greeting_choices")
    return greetings.filter_chosen_pairs(_pairs(spark, data_dir), choices).select(
        *_PAIR_COLUMNS
    )


def render_template(
    spark: SparkSession, data_dir: str, template: str = greetings.GREETING_TEMPLATE
) -> DataFrame:
    """Preview the message for every pair, without applying the allow list."""
    return _pairs(spark, data_dir).select(
        "board_id", "position", greetings.message(template)
    )


def _pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return greetings.pair_names_with_targets(
        read_table(spark, data_dir, "birthday_boards")
    )
