"""Top-N operators that avoid sorting all rows in a single partition."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, xxhash64

from tallyhouse.operators.dedup import SortOrder

_SALT_BUCKETS = 256


def top_n_per_key(
    df: DataFrame, key: Sequence[str], order: SortOrder, n: int, rank_col: str = "rank"
) -> DataFrame:
    """Return the top ``n`` rows per key, with their 1-based rank in ``rank_col``.

    Spark applies a small limit within each task before the shuffle. For limits above its window
    group limit threshold, each key is first reduced with a salted top-N pass instead.
    """

    def take_top_n(input_df: DataFrame, partition_cols: SortOrder) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*order)
        )
        return input_df.withColumn(rank_col, row_number).filter(col(rank_col) <= n)

    if n > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        df = take_top_n(
            df, [*key, pmod(xxhash64(*df.columns), lit(_SALT_BUCKETS))]
        ).drop(rank_col)
    return take_top_n(df, key)


def top_n_overall(
    df: DataFrame, order: SortOrder, n: int, rank_col: str = "rank"
) -> DataFrame:
    """Return the global top ``n`` rows. The limit is applied before the ranking window."""
    top_df = df.orderBy(*order).limit(n)
    return top_df.select(
        F.row_number().over(Window.orderBy(*order)).alias(rank_col), "*"
    )
