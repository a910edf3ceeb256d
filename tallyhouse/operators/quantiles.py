"""Per-key medians and quantiles that avoid collecting all of a key's values in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    floor,
    log1p,
    log2,
    percentile_approx,
    shiftright,
    signum,
    transform,
)

from tallyhouse.functions.money import AMOUNT_TYPE
from tallyhouse.operators.partitioning import balanced_join

# Histogram bins per factor of e, so each bin is about 13% wide.
_RANGE_DENSITY = 8
_EXACT_BITS = 51


def lower_median(df: DataFrame, key: Sequence[str], value_col: str) -> DataFrame:
    """Return each key's ``size`` and exact ``median``, the value at rank ceil(size / 2).

    A log-scale histogram locates the bin containing the median, and only the distinct values in
    that bin are sorted. ``df`` is read twice.
    """
    numeric_value = col(value_col).cast("double")
    bin_id = floor(signum(numeric_value) * log1p(F.abs(numeric_value)) * _RANGE_DENSITY)
    binned_df = df.filter(numeric_value.isNotNull()).select(
        *key, value_col, bin_id.alias("_range")
    )

    def locate_target_rank(counts_df: DataFrame, order_col: str) -> DataFrame:
        """Keep the row that covers rank ``_wanted`` and make the rank relative to that row."""
        preceding_count = F.sum("count").over(
            Window.partitionBy(*key).orderBy(order_col)
        ) - col("count")
        relative_ranks_df = counts_df.withColumn(
            "_wanted", col("_wanted") - preceding_count
        )
        return relative_ranks_df.filter(col("_wanted").between(1, col("count")))

    histogram_df = (
        binned_df.groupBy(*key, "_range")
        .count()
        .withColumn("size", F.sum("count").over(Window.partitionBy(*key)))
        .withColumn("_wanted", shiftright(col("size") + 1, 1))
    )
    median_bins_df = locate_target_rank(histogram_df, "_range").drop("count")
    candidates_df = balanced_join(binned_df, median_bins_df, [*key, "_range"])
    value_counts_df = candidates_df.groupBy(*key, "size", "_wanted", value_col).count()
    return locate_target_rank(value_counts_df, value_col).select(
        *key, "size", col(value_col).alias("median")
    )


def approx_amount_quantiles(
    amount_col: str, quantiles: Sequence[float], accuracy: int
) -> Column:
    """Estimate quantiles of non-negative amounts with a mergeable sketch.

    Each estimate is an input amount with a relative rank error of at most 1 / ``accuracy``. The
    sketch stores doubles, which would round the largest amounts. To preserve both order and
    precision, the low bits of the cents are encoded in the mantissa and the high bits in the
    exponent.
    """
    radix = 1 << _EXACT_BITS
    cents = (col(amount_col) * 100).cast("bigint")
    encoded = (cents % radix + 2 * radix) * F.pow(2, shiftright(cents, _EXACT_BITS))

    def decode_amount(estimate: Column) -> Column:
        high_bits = F.round(log2(estimate / (2.5 * radix))).cast("bigint")
        low_bits = (estimate / F.pow(2, high_bits)).cast("bigint") - 2 * radix
        return ((high_bits * radix + low_bits).cast("decimal(20,0)") / 100).cast(
            AMOUNT_TYPE
        )

    return transform(
        percentile_approx(encoded, list(quantiles), accuracy), decode_amount
    )
