"""Bounded text sampling for model training."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    approx_count_distinct,
    broadcast,
    col,
    row_number,
    shiftrightunsigned,
    xxhash64,
)

MAX_LABELS = 1_000
_OVERSAMPLING = 2


def hash_to_unit_interval(column: str) -> Column:
    """Hash a column's value to a deterministic number in [0, 1)."""
    return shiftrightunsigned(xxhash64(column), 11) / 2**53


def sample_texts(labelled_df: DataFrame, sample_size: int) -> DataFrame:
    """Return up to ``sample_size`` distinct ``text`` values per ``label``, with their ``rank``.

    Sampling uses a hash of the text, so it is independent of IDs, partitioning and duplicates. A
    first pass estimates the distinct count per label so that only about twice the sample size is
    shuffled. Raises ``ValueError`` if there are more than ``MAX_LABELS`` labels.
    """
    hashed_df = labelled_df.withColumn("lot", hash_to_unit_interval("text"))
    estimates_df = hashed_df.groupBy("label").agg(
        approx_count_distinct("lot").alias("population")
    )
    populations = estimates_df.limit(MAX_LABELS + 1).toArrow()
    if populations.num_rows > MAX_LABELS:
        raise ValueError(f"Cannot learn from more than {MAX_LABELS} labels.")
    sampled_df = hashed_df.join(
        broadcast(labelled_df.sparkSession.createDataFrame(populations)), "label"
    )
    sampled_df = sampled_df.filter(
        col("lot") * col("population") < _OVERSAMPLING * sample_size + 20
    ).distinct()
    rank = row_number().over(Window.partitionBy("label").orderBy("lot", "text"))
    ranked_df = sampled_df.select("label", "text", "population", rank.alias("rank"))
    return ranked_df.filter(col("rank") <= sample_size)
