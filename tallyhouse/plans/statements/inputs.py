"""Readers for the downloaded statement files in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.sources.datasets import read_parallelized, read_table
from tallyhouse.sources.statements import extract_lines


def statement_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per downloaded file, including its text."""
    return read_parallelized(spark, data_dir, "statement_files")


def read_statement_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per line of each downloaded file."""
    return extract_lines(read_table(spark, data_dir, "statement_files"))
