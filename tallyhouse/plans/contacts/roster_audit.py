"""Data quality checks for contact lists."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    least,
    lower,
    struct,
    trim,
)

from tallyhouse.sources.rosters import CONTACT_FIELDS, is_contact, with_fields

_COUNT_COLUMNS = ("first_names", "last_names", "emails", "phones", "zips")


def check_field_completeness(lines: DataFrame) -> DataFrame:
    """Count contacts and non-null fields per list. A list passes if non-empty and complete."""
    field_counts = (
        count(field).alias(name) for field, name in zip(CONTACT_FIELDS, _COUNT_COLUMNS)
    )
    contact_count = count_if(is_contact()).alias("contacts")
    roster_counts = (
        with_fields(lines).groupBy("roster_id").agg(contact_count, *field_counts)
    )
    is_complete = least(*_COUNT_COLUMNS) == col("contacts")
    return roster_counts.withColumn("passed", (col("contacts") > 0) & is_complete)


def find_duplicate_contacts(contacts: DataFrame) -> DataFrame:
    """Find email addresses that appear on multiple lines, ignoring case and surrounding spaces.

    Each result includes the location of the first occurrence, so later duplicates can be dropped.
    """
    first_occurrence = F.min(struct("roster_id", "line_no"))
    return (
        contacts.groupBy(trim(lower("email")).alias("email"))
        .agg(
            count("*").alias("lines"),
            count_distinct("roster_id").alias("rosters"),
            first_occurrence["roster_id"].alias("first_roster_id"),
            first_occurrence["line_no"].alias("first_line_no"),
        )
        .filter((col("email") != "") & (col("lines") > 1))
    )
