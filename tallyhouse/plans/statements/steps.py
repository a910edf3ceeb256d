"""Individual statement parsing steps, as standalone queries for inspecting a data directory."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyhouse.operators import shaping
from tallyhouse.plans.statements.inputs import read_statement_lines
from tallyhouse.sources.statements import (
    LAYOUTS,
    PREAMBLE,
    REQUIRED_FIELDS,
    Layout,
    extract_entries,
)

_LINE_KEY = ("file_id", "line_no")


def scan_csv_by_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read each statement using the column mapping detected from its file name and header."""
    entries = extract_entries(read_statement_lines(spark, data_dir))
    return entries.select(*_LINE_KEY, "layout", *REQUIRED_FIELDS)


def scan_csv_skip_preamble(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the statements that have a summary preamble before the header."""
    return _entries(
        read_statement_lines(spark, data_dir), PREAMBLE, [*REQUIRED_FIELDS, "balance"]
    )


def add_default_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill in a default bank category so that entries without one survive null filtering.

    The default applies to all layouts without that column. Card entries keep their own category.
    """
    fields = [*REQUIRED_FIELDS, "bank_category"]
    return extract_entries(read_statement_lines(spark, data_dir), fields).select(
        *_LINE_KEY, *fields
    )


def union_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the entries of all layouts by column name, filling missing columns with null."""
    lines = read_statement_lines(spark, data_dir)
    return shaping.union_by_name(
        _entries(lines, layout, ["description", "amount", *layout.columns])
        for layout in LAYOUTS
    )


def _entries(lines: DataFrame, layout: Layout, fields: Sequence[str]) -> DataFrame:
    return extract_entries(lines.filter(col("layout") == layout.name), fields).select(
        *_LINE_KEY, *fields
    )
