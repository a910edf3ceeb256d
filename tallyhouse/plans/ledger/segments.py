"""Owner segmentation by spend distribution across categories."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    broadcast,
    coalesce,
    col,
    collect_list,
    desc,
    lit,
    map_from_entries,
    posexplode,
    sort_array,
    sqrt,
    struct,
    transform,
    try_element_at,
    when,
    zip_with,
)

from tallyhouse.functions.money import safe_divide, total
from tallyhouse.functions.nested import collection_literal
from tallyhouse.operators.rules import RuleSet
from tallyhouse.scratch import materialize


def build_spending_profiles(charges: DataFrame, rules: RuleSet) -> DataFrame:
    """Compute each owner's ``total_spend`` and ``profile``, an array of spend shares by category."""

    def to_share(category: Column) -> Column:
        spend = coalesce(try_element_at("by_category", category), lit(0))
        return safe_divide(spend, col("total_spend"))

    spend_by_category = map_from_entries(collect_list(struct("category", "spend")))
    return (
        rules.label(charges)
        .groupBy("owner_id", "category")
        .agg(total("spend").alias("spend"))
        .groupBy("owner_id")
        .agg(
            total("spend").alias("total_spend"), spend_by_category.alias("by_category")
        )
        .withColumn(
            "profile",
            transform(collection_literal(rules.categories, "ARRAY<STRING>"), to_share),
        )
        .drop("by_category")
    )


def segment_owners(
    profiles: DataFrame, num_segments: int = 5, seed: int = 1
) -> DataFrame:
    """Cluster profiles with k-means, adding a 1-based ``segment`` and ``distance`` to its centroid.

    No segment is empty if there are at least ``num_segments`` distinct profiles.
    """
    points = materialize(profiles, "profiles").withColumn(
        "features", array_to_vector("profile")
    )
    if points.isEmpty():
        clustered = points.withColumn("segment", lit(0))
    else:
        # The block solver fails when there are fewer distinct profiles than segments.
        kmeans = KMeans(
            k=num_segments,
            seed=seed,
            maxIter=100,
            solver="row",
            predictionCol="segment",
        )
        clustered = _fill_empty_segments(
            kmeans.fit(points).transform(points).drop("features"), num_segments
        )
    return _with_distance(clustered).select(
        "owner_id", "total_spend", (col("segment") + 1).alias("segment"), "distance"
    )


def _fill_empty_segments(clustered: DataFrame, num_segments: int) -> DataFrame:
    """Fill each empty segment by reassigning the profile farthest from its centroid."""
    used_segments = {
        row.segment for row in clustered.select("segment").distinct().collect()
    }
    for segment in sorted(set(range(num_segments)) - used_segments):
        mixed_flags = clustered.groupBy("segment").agg(
            (F.min("profile") < F.max("profile")).alias("mixed")
        )
        candidates = _with_distance(clustered).join(
            broadcast(mixed_flags.filter("mixed")), "segment"
        )
        outlier = candidates.orderBy(desc("distance"), "profile").first()
        if outlier is None:
            break
        new_segment = when(col("profile") == lit(outlier.profile), segment)
        clustered = clustered.withColumn(
            "segment", new_segment.otherwise(col("segment"))
        )
    return clustered


def _with_distance(clustered: DataFrame) -> DataFrame:
    centroids = (
        clustered.select("segment", posexplode("profile").alias("axis", "share"))
        .groupBy("segment", "axis")
        .agg(avg("share").alias("share"))
        .groupBy("segment")
        .agg(sort_array(collect_list(struct("axis", "share")))["share"].alias("centre"))
    )
    squared_diffs = zip_with(
        "profile", "centre", lambda share, mean: F.pow(share - mean, 2)
    )
    distance = sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x))
    # Safe to broadcast: there is one centroid per segment regardless of the number of owners.
    return clustered.join(broadcast(centroids), "segment").withColumn(
        "distance", distance
    )
