"""CSV contact lists, parsed using each file's header. Values stay strings to keep leading zeros."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, get, lit, when

from tallyhouse.functions.csv_text import get_field, find_header_positions, split_fields
from tallyhouse.operators.shaping import evaluate_once
from tallyhouse.sources import text_files

# The header names of the contact fields.
CONTACT_FIELDS = ("first_name", "last_name", "email", "phone1", "zip")


def read_rosters(spark: SparkSession, folder: str) -> DataFrame:
    """Read the rosters in a folder and return one row per contact.

    The roster ID comes from a ``roster_id=<n>`` subfolder, falling back to a hash of the file path.
    """

    def add_file_metadata(heads: DataFrame) -> DataFrame:
        return _locate_fields(heads).withColumn(
            "roster_id", text_files.extract_path_id("roster_id")
        )

    return extract_contacts(
        text_files.read_lines(spark, folder, add_file_metadata, head_lines=1)
    )


def extract_lines(files: DataFrame) -> DataFrame:
    """Split a DataFrame with ``roster_id`` and ``file_text`` into one row per line."""
    return text_files.split_lines(files, _locate_fields, head_lines=1)


def is_contact() -> Column:
    """Return a predicate matching non-empty lines after the header."""
    return (col("line_no") > 1) & (col("line") != "")


def with_fields(lines: DataFrame) -> DataFrame:
    """Add the contact fields to each line. Empty or missing fields are null."""
    tokenized = evaluate_once(
        lines, _cells=when(is_contact(), split_fields(col("line")))
    )
    field_columns = {
        name: get_field(col("_cells"), get("positions", index))
        for index, name in enumerate(CONTACT_FIELDS)
    }
    return tokenized.withColumns(field_columns).drop("_cells")


def extract_contacts(lines: DataFrame) -> DataFrame:
    """Parse lines into contacts, keeping duplicate and incomplete records."""
    return with_fields(lines.filter(is_contact())).select(
        "roster_id", "line_no", *CONTACT_FIELDS
    )


def _locate_fields(heads: DataFrame) -> DataFrame:
    headers = evaluate_once(heads, _names=split_fields(get("head", 0)))
    positions = find_header_positions(col("_names"), lit(list(CONTACT_FIELDS)))
    return headers.withColumn("positions", positions).drop("_names")
