"""Totals of the ledger by month and label.

Windows here run over monthly totals and never over transactions, so the calendar and the number
of categories bound them however large an owner is.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    bit_count,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    explode,
    get,
    grouping_id,
    last_day,
    lead,
    lit,
    sequence,
    to_date,
    when,
    year,
)

from tallyhouse.functions.clock import (
    month_index,
    month_start,
    to_local_time,
    year_and_month,
)
from tallyhouse.functions.money import TOTAL_TYPE, cast_total, safe_divide, total
from tallyhouse.operators.quantiles import approx_amount_quantiles
from tallyhouse.operators.rules import RuleSet
from tallyhouse.operators.shaping import LOAD_TIMESTAMP_COLUMN
from tallyhouse.plans.ledger.entries import get_charges

# The label of money that only moves to another account of its owner.
EXTERNAL_TRANSFER = "TRANSFER_TO_EXTERNAL_ACCOUNT"
ALL = "ALL"


def label_for_report(
    transactions: DataFrame, rules: RuleSet, excluded: str = EXTERNAL_TRANSFER
) -> DataFrame:
    """Label transactions and leave out one category."""
    return rules.label(transactions).filter(col("category") != excluded)


def compute_monthly_totals(labelled: DataFrame) -> DataFrame:
    """Sum the amounts per owner, month and category. Months without transactions are absent."""
    groups = labelled.groupBy("owner_id", *year_and_month("date"), "category")
    return groups.agg(total("amount").alias("amount_sum"))


def order_by_period(totals: DataFrame) -> DataFrame:
    """Sort by year and month. Owner and category break ties and let a month span many tasks."""
    return totals.orderBy("year", "month", "owner_id", "category")


def monthly_category_report(
    transactions: DataFrame, rules: RuleSet, excluded: str = EXTERNAL_TRANSFER
) -> DataFrame:
    """Label transactions and total them by month and category, in calendar order."""
    return order_by_period(
        compute_monthly_totals(label_for_report(transactions, rules, excluded))
    )


def pivot_by_month(labelled: DataFrame) -> DataFrame:
    """Lay out each owner's year as a budget sheet. A month without transactions is null."""
    sums = {n: F.sum(when(col("month") == n, col("amount_sum"))) for n in range(1, 13)}
    months = (
        amount.cast(TOTAL_TYPE).alias(f"m{month:02}") for month, amount in sums.items()
    )
    years = compute_monthly_totals(labelled).groupBy("owner_id", "year", "category")
    return years.agg(*months, total("amount_sum").alias("year_sum"))


def compute_month_over_month(labelled: DataFrame) -> DataFrame:
    """Put earlier totals beside each monthly total. A month without transactions counts as 0."""
    series = Window.partitionBy("owner_id", "category").orderBy("month_no")

    def months(first: int, last: int) -> Column:
        return cast_total(F.sum("amount_sum").over(series.rangeBetween(first, last)))

    return (
        labelled.groupBy(
            "owner_id", "category", month_start("date").alias("month_start")
        )
        .agg(total("amount").alias("amount_sum"))
        .withColumn("month_no", month_index("month_start"))
        .withColumns(
            {
                "previous_month": months(-1, -1),
                "previous_year": months(-12, -12),
                "three_month_sum": months(-2, 0),
            }
        )
        .withColumn("change", cast_total(col("amount_sum") - col("previous_month")))
        .drop("month_no")
    )


def compute_cash_flow(transactions: DataFrame) -> DataFrame:
    """Give money in, money out and the running net for every month of each owner's history."""
    amount = col("amount")
    in_order = Window.partitionBy("owner_id").orderBy("month_start")
    net = col("money_in") - col("money_out")
    until_next = month_index(lead("month_start").over(in_order)) - month_index(
        "month_start"
    )
    active = (
        transactions.groupBy("owner_id", month_start("date").alias("month_start"))
        .agg(
            total(amount, amount > 0).alias("money_in"),
            total(-amount, amount < 0).alias("money_out"),
        )
        .withColumn("running_net", cast_total(F.sum(net).over(in_order)))
        .withColumn("quiet_months", coalesce(until_next - 1, lit(0)))
    )
    # Each active month also stands in for the quiet months that follow it.
    filled = active.withColumn("ahead", explode(sequence(lit(0), "quiet_months")))
    flows = {"money_in": col("money_in"), "money_out": col("money_out"), "net": net}
    return filled.select(
        "owner_id",
        add_months("month_start", col("ahead")).alias("month_start"),
        *(
            cast_total(when(col("ahead") == 0, flow)).alias(name)
            for name, flow in flows.items()
        ),
        "running_net",
    )


def needs_vs_wants(levelled: DataFrame) -> DataFrame:
    """Divide each owner's monthly spending by its ``needs_vs_wants`` level."""
    whole_month = F.sum("spend").over(Window.partitionBy("owner_id", "year", "month"))
    return (
        get_charges(levelled)
        .groupBy("owner_id", *year_and_month("date"), "needs_vs_wants")
        .agg(total("spend").alias("spend"))
        .withColumn("spend_share", safe_divide(col("spend"), whole_month))
    )


def compute_hierarchy_totals(levelled: DataFrame) -> DataFrame:
    """Total each owner's year at every label level. A level that a row sums over reads ``ALL``."""
    levels = ["needs_vs_wants", "general_categories", "category"]
    depths = [["owner_id", "year", *levels[:depth]] for depth in range(len(levels) + 1)]
    # Grouping sets copy their input once per depth, so they get totals and not transactions.
    finest = levelled.groupBy("owner_id", year("date").alias("year"), *levels).agg(
        count("*").alias("row_count"), F.sum("amount").alias("amount_sum")
    )
    totals = finest.groupingSets(depths, *depths[-1]).agg(
        (len(levels) - bit_count(grouping_id())).alias("depth"),
        F.sum("row_count").alias("row_count"),
        total("amount_sum").alias("amount_sum"),
    )
    columns = "owner_id", "year", "depth", *levels, "row_count", "amount_sum"
    return totals.select(*columns).fillna(ALL, levels)


def find_late_restatements(stamped: DataFrame, grace_days: int = 45) -> DataFrame:
    """Show the months that changed more than ``grace_days`` after their end, and by how much."""
    late = (
        datediff(to_date(to_local_time(LOAD_TIMESTAMP_COLUMN)), last_day("date"))
        > grace_days
    )
    months = stamped.groupBy("owner_id", *year_and_month("date")).agg(
        total("amount", ~late).alias("closed_sum"),
        count_if(late).alias("late_transactions"),
        total("amount", late).alias("late_sum"),
        total("amount").alias("final_sum"),
        F.max(LOAD_TIMESTAMP_COLUMN).alias("last_changed"),
    )
    return months.filter(col("late_transactions") > 0)


def estimate_spend_quantiles(
    charges: DataFrame, percents: Sequence[int] = (50, 90, 99), accuracy: int = 10_000
) -> DataFrame:
    """Estimate percentiles of spend per category and year over all owners, as ``p50`` and so on."""
    estimates = approx_amount_quantiles(
        "spend", [percent / 100 for percent in percents], accuracy
    )
    groups = charges.groupBy("category", year("date").alias("year"))
    sketched = groups.agg(count("*").alias("charges"), estimates.alias("estimates"))
    columns = {
        f"p{percent}": get("estimates", index) for index, percent in enumerate(percents)
    }
    return sketched.withColumns(columns).drop("estimates")
