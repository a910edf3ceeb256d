"""Update stored labels from new rules or from owners' reviews."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, isnotnull, lit, when

from tallyhouse.operators.dedup import keep_last
from tallyhouse.operators.following import changed_partitions, mark_followed
from tallyhouse.operators.incremental import LOAD_NO, insert_new
from tallyhouse.operators.membership import with_bloom_filter_match
from tallyhouse.operators.partitioning import balanced_join, bounded_if_large
from tallyhouse.operators.rules import RuleSet
from tallyhouse.operators.shaping import drop_rows_with_nulls
from tallyhouse.plans.ledger.warehouse import (
    BY_REVIEW,
    BY_RULE,
    REVIEW_KEY,
    LedgerWarehouse,
)
from tallyhouse.scratch import materialized
from tallyhouse.sources.tables import Table

# Maximum number of owners to push down to the scan as an IN filter. Above this, rely on the join.
MAX_LISTED_OWNERS = 1_000

_MERGES = "merges"


def relabel(warehouse: LedgerWarehouse, rules: RuleSet, revision: str) -> DataFrame:
    """Apply a rule set to the stored history and return the changes logged under ``revision``.

    Only month partitions with changes are rewritten, and reviewed rows keep the owner's category.
    The change log is written first, so retrying an interrupted revision logs no duplicates.
    """
    labelled = warehouse.labelled
    change_log = warehouse.changes
    labelled.open()
    change_log.open()
    changed_rows = (
        rules.label(labelled.read(), "new_category")
        .filter(col("new_category") != col("rule_category"))
        .withColumns({"old_category": col("rule_category"), "revision": lit(revision)})
    )
    with materialized(change_log.conform(changed_rows), "changes") as changes:
        insert_new(change_log, changes)
        months = labelled.partition_sizes(changes)
    if months:
        # The seed row has a null source and stays unlabelled.
        new_category = when(col("source").isNotNull(), col("new_category"))
        effective_category = when(
            col("source") == BY_REVIEW, col("category")
        ).otherwise(new_category)
        relabelled = rules.label(labelled.read(months), "new_category")
        updates = {"rule_category": new_category, "category": effective_category}
        labelled.rewrite(months, relabelled.withColumns(updates), clustered=True)
    return change_log.read().filter(col("revision") == revision).drop("revision")


def get_latest_reviews(reviews: DataFrame) -> DataFrame:
    """Return the latest review per owner and description, breaking ties by highest review ID."""
    return keep_last(
        drop_rows_with_nulls(reviews, REVIEW_KEY),
        REVIEW_KEY,
        ["reviewed_at", "review_id"],
    )


def get_verdicts(latest_reviews: DataFrame) -> DataFrame:
    """Return each review's category as ``verdict``, excluding cleared (null) categories."""
    return drop_rows_with_nulls(
        latest_reviews.select(*REVIEW_KEY, col("category").alias("verdict"))
    )


def merge_reviews(warehouse: LedgerWarehouse, reviews: DataFrame) -> None:
    """Override rule-based labels with owners' reviews. No labelled rows are inserted or deleted.

    A review applies to all of its owner's transactions with that description, and a null category
    reverts them to the rule-based label. Reviews are persisted, so they can arrive in any order and
    any number of batches. Each run also applies them to transactions loaded since the previous run.

    New reviews are appended. Only their matching transactions and the month partitions written
    since the last merge are compared with the verdicts, and only changed partitions are rewritten.
    For large ledgers, a Bloom filter excludes rows that cannot match a review before any shuffle.
    """
    labelled = warehouse.labelled
    review_table = warehouse.reviews
    labelled.open()
    review_table.open()
    last_merge_no = review_table.notes(_MERGES).get("last", 0)
    insert_new(
        review_table,
        get_latest_reviews(reviews).withColumn(LOAD_NO, lit(last_merge_no + 1)),
    )

    changed_months = changed_partitions(labelled, review_table)
    new_review_keys = (
        review_table.read().filter(col(LOAD_NO) > last_merge_no).select(*REVIEW_KEY)
    )
    reviewers = new_review_keys.select("owner_id").distinct()
    owner_ids = [row.owner_id for row in reviewers.take(MAX_LISTED_OWNERS + 1)]
    owner_filter = (
        col("owner_id").isin(owner_ids)
        if len(owner_ids) <= MAX_LISTED_OWNERS
        else lit(True)
    )
    older_rows = labelled.read(labelled.partitions() - changed_months.keys()).filter(
        owner_filter
    )
    recent_rows = labelled.read(changed_months)
    relevant_reviews = review_table.read().filter(
        owner_filter | lit(bool(changed_months))
    )
    with bounded_if_large(labelled.bucket_count(), labelled.read()) as large:
        if large:
            # Bloom filter false positives are harmless: those rows are already up to date.
            matched_rows = (
                _flag_review_candidates(older_rows, new_review_keys)
                .filter("_reviewed")
                .drop("_reviewed")
            )
            is_candidate = col("_reviewed") | (col("source") == BY_REVIEW)
            recent_rows = (
                _flag_review_candidates(recent_rows, relevant_reviews)
                .filter(is_candidate)
                .drop("_reviewed")
            )
        else:
            matched_rows = balanced_join(
                older_rows, new_review_keys, REVIEW_KEY, "left_semi"
            )
        verdicts = get_verdicts(get_latest_reviews(relevant_reviews))
        _apply_verdicts(
            labelled, recent_rows.unionByName(matched_rows), verdicts, large
        )

    mark_followed(review_table, labelled.versions())
    review_table.note(_MERGES, {"last": last_merge_no + 1})


def _flag_review_candidates(df: DataFrame, reviews: DataFrame) -> DataFrame:
    return with_bloom_filter_match(df, reviews.select(*REVIEW_KEY), "_reviewed")


def _apply_verdicts(
    labelled: Table, candidates: DataFrame, verdicts: DataFrame, large: bool
) -> None:
    """Rewrite the month partitions in which a candidate row's label differs from its verdict."""
    applied_verdict = when(col("source") == BY_REVIEW, col("category")).alias("applied")
    current_labels = candidates.select(
        *REVIEW_KEY, applied_verdict, labelled.partition_of().alias("month")
    ).distinct()
    outdated = current_labels.join(verdicts, list(REVIEW_KEY), "left").filter(
        "NOT applied <=> verdict"
    )
    with materialized(outdated, "verdicts") as stale_labels:
        months = [
            row.month for row in stale_labels.select("month").distinct().collect()
        ]
        if not months:
            return
        changes = stale_labels.select(
            *REVIEW_KEY, "verdict", lit(True).alias("changed")
        ).distinct()
        source = when(isnotnull("verdict"), BY_REVIEW).otherwise(BY_RULE)
        updates = {"category": coalesce("verdict", "rule_category"), "source": source}
        is_changed = col("changed")
        updates = {
            name: when(is_changed, value).otherwise(col(name))
            for name, value in updates.items()
        }
        rows, unchanged_rows = labelled.read(months), None
        if large:
            flagged_rows = _flag_review_candidates(rows, stale_labels)
            rows, unchanged_rows = flagged_rows.filter(
                "_reviewed"
            ), flagged_rows.filter("NOT _reviewed")
        rows = balanced_join(rows, changes, REVIEW_KEY, "left")
        labelled.rewrite(months, rows.withColumns(updates), kept=unchanged_rows)
