"""Readers for the listening history datasets in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.sources.datasets import read_parallelized


def play_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the decoded pages, one per poll."""
    return read_parallelized(spark, data_dir, "play_pages")


def play_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw API responses."""
    return read_parallelized(spark, data_dir, "play_responses")
