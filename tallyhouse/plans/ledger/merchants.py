"""Merchant rankings and fuzzy clustering of merchant names."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    desc,
    explode,
    length,
    lit,
    min_by,
    overlay,
    sequence,
    struct,
)

from tallyhouse.functions.money import total
from tallyhouse.functions.text import digest, merchant_of
from tallyhouse.operators.graph import with_connected_component
from tallyhouse.operators.partitioning import balanced_join
from tallyhouse.operators.ranking import top_n_overall, top_n_per_key
from tallyhouse.scratch import materialize


def rank_merchants_by_spend(charges: DataFrame, top_n: int = 3) -> DataFrame:
    """Return the top merchants by spend for each owner and category."""
    totals = charges.groupBy("owner_id", "category", _merchant()).agg(
        count("*").alias("charges"), total("spend").alias("spend")
    )
    ranked = top_n_per_key(
        totals, ["owner_id", "category"], [desc("spend"), "merchant"], top_n
    )
    return ranked.select("owner_id", "category", "rank", "merchant", "charges", "spend")


def rank_merchants_by_count(transactions: DataFrame, top_n: int = 100) -> DataFrame:
    """Return the top merchants by transaction count across all owners."""
    totals = transactions.groupBy(_merchant()).agg(
        count("*").alias("transactions"),
        count_distinct("owner_id").alias("owners"),
        total("amount").alias("amount_sum"),
        F.min("description").alias("example"),
    )
    return top_n_overall(totals, [desc("transactions"), "merchant"], top_n)


def find_frequent_merchants(
    transactions: DataFrame, min_share: float = 0.005
) -> DataFrame:
    """Return the merchants with at least ``min_share`` of all transactions, using exact counts."""
    counts = materialize(_count_by_merchant(transactions), "merchants")
    total_count = counts.agg(F.sum("transactions")).scalar()
    return counts.filter(col("transactions") / total_count >= min_share)


def cluster_merchant_names(transactions: DataFrame, min_length: int = 8) -> DataFrame:
    """Cluster merchant names into connected components linked by single-character edits.

    Each cluster is named after its most frequent merchant. Two names are one edit apart if and
    only if they share a blocking key: the same prefix and suffix around at most one deleted
    character. Linking every name in a block to one representative avoids pairwise comparisons,
    so the work is linear in the number of names.
    """
    name = col("merchant")
    offset = col("cut")
    delete_len = col("skip")
    merchants = materialize(
        _count_by_merchant(transactions).withColumn("id", digest(name)), "names"
    )
    blocking_keys = (
        merchants.filter(length(name) >= min_length)
        .withColumn("cut", explode(sequence(lit(0), length(name))))
        .withColumn("skip", explode(array(lit(0), lit(1))))
        .filter(offset + delete_len <= length(name))
        .select(
            "id",
            offset,
            digest(overlay(name, lit(""), offset + 1, delete_len)).alias("rest"),
        )
    )
    # Names in a block differ by one character, so the alphabet size bounds each window partition.
    edges = blocking_keys.select(
        "id", F.min("id").over(Window.partitionBy("rest", "cut")).alias("anchor")
    )
    clustered = with_connected_component(merchants, "id", edges, "group").drop("id")
    clusters = clustered.groupBy("group").agg(
        min_by(name, struct(-col("transactions"), name)).alias("group_name"),
        count("*").alias("group_size"),
    )
    return balanced_join(clustered, clusters, ["group"]).drop("group")


def _merchant() -> Column:
    return merchant_of("description").alias("merchant")


def _count_by_merchant(transactions: DataFrame) -> DataFrame:
    return transactions.groupBy(_merchant()).agg(count("*").alias("transactions"))
