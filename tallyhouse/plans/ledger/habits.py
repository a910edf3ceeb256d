"""Spending patterns per owner: subscriptions, outliers and monthly forecasts."""

from datetime import date

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    datediff,
    get,
    lag,
    lit,
    max_by,
    sort_array,
    when,
)

from tallyhouse.functions.clock import month_index
from tallyhouse.functions.money import cast_total, safe_divide, total
from tallyhouse.functions.text import merchant_of
from tallyhouse.operators.partitioning import balanced_join
from tallyhouse.operators.quantiles import lower_median
from tallyhouse.plans.ledger.entries import TRANSACTION_KEY
from tallyhouse.scratch import materialize

MONTHLY_GAP_DAYS = (25, 35)


def find_recurring_charges(
    charges: DataFrame, min_days: int = 4, min_share: float = 0.75
) -> DataFrame:
    """Find merchants that charge an owner roughly monthly, regardless of amount.

    Requires charges on at least ``min_days`` distinct days, with at least ``min_share`` of the gaps
    between them about a month long.
    """
    merchant_stats = (
        _aggregate_daily_spend(charges)
        .groupBy("owner_id", "merchant")
        .agg(
            count("*").cast("int").alias("charge_days"),
            count_if("a_month_later").cast("int").alias("monthly_gaps"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            cast_total(max_by("spend", "date")).alias("last_spend"),
            total("spend").alias("total_spend"),
        )
    )
    is_monthly = col("monthly_gaps") >= min_share * (col("charge_days") - 1)
    return merchant_stats.filter((col("charge_days") >= min_days) & is_monthly)


def find_price_changes(charges: DataFrame, min_repeats: int = 3) -> DataFrame:
    """Detect subscription price changes, which are easy to miss on a statement.

    A change is a monthly charge with a new amount after ``min_repeats`` equal monthly charges.
    """
    window = _charge_series_window()
    lookback_window = window.rowsBetween(-min_repeats, -1)
    monthly_gaps = count_if("a_month_later").over(
        window.rowsBetween(1 - min_repeats, 0)
    )
    old_price = F.max("spend").over(lookback_window)
    is_stable = (monthly_gaps == min_repeats) & (
        F.min("spend").over(lookback_window) == old_price
    )
    return (
        _aggregate_daily_spend(charges)
        .withColumn("old_price", when(is_stable, old_price))
        .filter(col("spend") != col("old_price"))
        .select(
            "owner_id", "merchant", "date", "old_price", col("spend").alias("new_price")
        )
        .withColumn(
            "change", safe_divide(col("new_price") - col("old_price"), col("old_price"))
        )
    )


def _aggregate_daily_spend(charges: DataFrame) -> DataFrame:
    """Sum spend per owner, merchant and day, limiting window partitions to one row per day."""
    by_day = charges.groupBy(
        "owner_id", merchant_of("description").alias("merchant"), "date"
    )
    gap_days = datediff("date", lag("date").over(_charge_series_window()))
    daily_spend = by_day.agg(total("spend").alias("spend"))
    return daily_spend.withColumn("a_month_later", gap_days.between(*MONTHLY_GAP_DAYS))


def _charge_series_window() -> WindowSpec:
    return Window.partitionBy("merchant", "owner_id").orderBy("date")


def find_spend_outliers(
    charges: DataFrame, factor: int = 10, min_charges: int = 10
) -> DataFrame:
    """Find labelled charges above ``factor`` times the owner's exact median for the category."""
    group_keys = ["owner_id", "category"]
    charges = materialize(
        charges.select(*TRANSACTION_KEY, "category", "spend"), "charges"
    )
    medians = lower_median(charges, group_keys, "spend").filter(
        col("size") >= min_charges
    )
    return (
        balanced_join(charges, medians, group_keys)
        .filter(col("spend") > factor * col("median"))
        .withColumnsRenamed({"size": "charges", "median": "median_spend"})
        .select(*TRANSACTION_KEY, "category", "charges", "median_spend")
    )


def forecast_spend(
    charges: DataFrame, month: date, lookback_months: int = 6
) -> DataFrame:
    """Forecast each owner's spend per category in ``month`` from earlier labelled charges only.

    The ``forecast`` is the median of the last ``lookback_months`` monthly totals, including months
    with no spend. The median minimizes absolute error and is robust to one-off purchases.
    ``last_month_spend`` is included for comparison.
    """
    months_back = month_index(lit(month)) - month_index("date")
    monthly_totals = (
        total("spend", col("back") == offset)
        for offset in range(1, lookback_months + 1)
    )
    spend_history = (
        charges.withColumn("back", months_back)
        .filter(col("back") > 0)
        .groupBy("owner_id", "category")
        .agg(array(*monthly_totals).alias("totals"))
    )
    ordered = sort_array("totals")
    median = (
        get(ordered, (lookback_months - 1) // 2) + get(ordered, lookback_months // 2)
    ).cast("double") / 2
    last_month_spend = get("totals", 0).alias("last_month_spend")
    return spend_history.select(
        "owner_id", "category", last_month_spend, median.alias("forecast")
    )
