"""Match related transactions: transfers, refunds and duplicate charges.

An active owner can have many rows with the same amount, so incoming transactions are aggregated by
day before any join to bound the fan-out. Charges, which make up most of a ledger, are shuffled
once, and only those with a match are processed further.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    datediff,
    explode,
    floor,
    lit,
    lower,
    min_by,
    sequence,
    struct,
    trim,
    unix_date,
    when,
)

from tallyhouse.functions.text import merchant_of
from tallyhouse.operators.dedup import keep_last
from tallyhouse.operators.partitioning import balanced_join
from tallyhouse.operators.ranking import top_n_per_key
from tallyhouse.operators.sequences import with_bounded_lag
from tallyhouse.operators.shaping import drop_rows_with_nulls
from tallyhouse.plans.ledger.entries import (
    ACCOUNT_KEY,
    TRANSACTION_KEY,
    get_charges,
    get_distinct_transactions,
)
from tallyhouse.scratch import materialize


class _DateRangeIndex:
    """Per-key lookup of ``to_date`` values ``min_days`` to ``max_days`` after a row's ``date``.

    Turns a range join into an equi-join by binning dates into periods. Each period stores the
    bounded set of ``to_date`` values that its rows can match.
    """

    def __init__(
        self,
        incoming: DataFrame,
        match_keys: Sequence[str],
        min_days: int,
        max_days: int,
    ):
        period_days = 4 * (max_days - min_days + 1)
        period_bounds = (
            floor((unix_date("to_date") - offset) / period_days)
            for offset in (max_days, min_days)
        )
        self._key = [*match_keys, "period"]
        self._period = floor(unix_date("date") / period_days)
        self._in_reach = datediff("to_date", "date").between(min_days, max_days)
        self._lists = (
            incoming.withColumn("period", explode(sequence(*period_bounds)))
            .groupBy(*self._key)
            .agg(collect_set("to_date").alias("days"))
        )

    def nearby(self, df: DataFrame) -> DataFrame:
        """Keep rows whose key and period are indexed. Deduplicate them before ``with_days``."""
        return self._joined(df, "left_semi").select(*df.columns)

    def with_days(self, df: DataFrame) -> DataFrame:
        """Explode each row into one row per ``to_date`` within its date range."""
        to_date = explode("days").alias("to_date")
        return (
            self._joined(df, "inner")
            .select(*df.columns, to_date)
            .filter(self._in_reach)
        )

    def _joined(self, df: DataFrame, how: str) -> DataFrame:
        return balanced_join(
            df.withColumn("period", self._period), self._lists, self._key, how
        )


def match_internal_transfers(entries: DataFrame, max_days: int = 3) -> DataFrame:
    """Match debits to credits of the same amount on another account of the same owner.

    A *leg* is a transaction on one account. Each matched outgoing leg is returned with its number
    of ``candidates`` within ``max_days`` and the best match: the closest date, with ties broken by
    earliest date, lowest account ID and then smallest description.
    """
    match_keys = ["owner_id", "spend"]
    daily_keys = ["owner_id", "spend", "to_date"]
    incoming = materialize(
        get_distinct_transactions(entries.filter(col("amount") > 0), ACCOUNT_KEY)
        .withColumnsRenamed({"amount": "spend", "date": "to_date"})
        .groupBy(*daily_keys, "account_id")
        .agg(count("*").alias("legs"), F.min("description").alias("to_description")),
        "incoming",
    )
    # Keep two accounts per day, because the lowest may be the outgoing leg's own account.
    candidate = struct(
        col("account_id").alias("to_account_id"), "to_date", "to_description"
    )
    daily_summary = (
        top_n_per_key(incoming, daily_keys, ["account_id"], 2)
        .groupBy(*daily_keys)
        .agg(F.min(candidate).alias("lowest"), F.max(candidate).alias("runner_up"))
        .join(
            incoming.groupBy(*daily_keys).agg(F.sum("legs").alias("all_legs")),
            daily_keys,
        )
    )
    outgoing = get_charges(drop_rows_with_nulls(entries.select(*ACCOUNT_KEY)))
    date_index = _DateRangeIndex(incoming, match_keys, -max_days, max_days)
    matches = balanced_join(
        date_index.with_days(date_index.nearby(outgoing).distinct()),
        daily_summary,
        daily_keys,
    )
    matches = balanced_join(matches, incoming, [*daily_keys, "account_id"], "left")

    other_account_legs = col("all_legs") - coalesce("legs", lit(0))
    is_same_account = col("lowest.to_account_id") == col("account_id")
    daily_best = when(is_same_account, col("runner_up")).otherwise(col("lowest"))
    sort_key = struct(F.abs(datediff("to_date", "date")), "to_date")
    return (
        matches.filter(other_account_legs > 0)
        .groupBy(*ACCOUNT_KEY)
        .agg(
            min_by(daily_best, sort_key).alias("best"),
            F.sum(other_account_legs).alias("candidates"),
        )
        .select(*ACCOUNT_KEY, "best.*", "candidates")
    )


def match_refunds(entries: DataFrame, max_days: int = 60) -> DataFrame:
    """Match each credit to the latest charge with the same owner, merchant and amount.

    The charge must be at most ``max_days`` older. Date ties are broken by smallest description.
    """
    match_keys = ["owner_id", "merchant", "spend"]
    valid_entries = drop_rows_with_nulls(entries.select(*TRANSACTION_KEY))
    valid_entries = valid_entries.withColumn("merchant", merchant_of("description"))
    incoming = materialize(
        valid_entries.filter(col("amount") > 0).distinct(), "incoming"
    )
    incoming = incoming.withColumns({"spend": col("amount"), "to_date": col("date")})
    date_index = _DateRangeIndex(incoming, match_keys, 0, max_days)
    daily_purchases = (
        date_index.nearby(get_charges(valid_entries))
        .groupBy(*match_keys, "date")
        .agg(F.min("description").alias("purchase_description"))
    )
    latest_purchases = keep_last(
        date_index.with_days(daily_purchases), [*match_keys, "to_date"], ["date"]
    )
    latest_purchases = latest_purchases.withColumnRenamed("date", "purchase_date")
    return (
        balanced_join(incoming, latest_purchases, [*match_keys, "to_date"])
        .select(*TRANSACTION_KEY, "purchase_date", "purchase_description")
        .withColumn("days_after", datediff("date", "purchase_date"))
    )


def find_duplicate_charges(charges: DataFrame, max_days: int = 3) -> DataFrame:
    """Find charges repeated within ``max_days``, ignoring case and surrounding spaces."""
    with_previous = with_bounded_lag(
        charges.select(*TRANSACTION_KEY, trim(lower("description")).alias("text")),
        key=["amount", "owner_id", "text"],
        order=["date", "description"],
        clock=unix_date("date"),
        reach=max_days,
        columns=["date", "description"],
    )
    return with_previous.filter(col("previous").isNotNull()).select(
        *TRANSACTION_KEY,
        col("previous.date").alias("previous_date"),
        col("previous.description").alias("previous_description"),
    )
