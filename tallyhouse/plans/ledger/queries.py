"""Entry points that run the ledger's reports, audits and models on a data directory."""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from tallyhouse.functions.clock import timestamp_literal
from tallyhouse.operators.adhoc import run_sql
from tallyhouse.plans.ledger import (
    businesses,
    habits,
    inputs,
    keyword_mining,
    matching,
    merchants,
    reports,
    rule_audit,
    segments,
)
from tallyhouse.plans.ledger.entries import (
    BANK_CATEGORY_KEY,
    get_charges,
    first_copies,
    get_distinct_transactions,
    parse_entries,
)
from tallyhouse.plans.ledger.inputs import (
    REPORT_RULES,
    STATELESS_RULES,
    WAREHOUSE_RULES,
)
from tallyhouse.plans.ledger.learning import CategoryModel, get_valid_reviews
from tallyhouse.scratch import materialize, scratch_path
from tallyhouse.sources.datasets import (
    read_rule_set,
    read_rule_sets,
    read_parallelized,
    read_table,
)

TRAIN_BEFORE = datetime(2022, 7, 1)

FLOWS_BY_PERIOD_SQL = """
    WITH directed AS (
        SELECT
            substring(CAST(date AS STRING), 1, 7) AS period,
            category,
            CASE WHEN amount > 0 THEN 'in' WHEN amount < 0 THEN 'out' ELSE 'zero' END AS direction,
            amount
        FROM {ledger}
    )
    SELECT
        period, category, direction,
        count(*) AS transactions,
        sum(amount) AS amount_sum,
        CAST(sum(amount) AS DOUBLE) / count(*) AS amount_mean
    FROM directed
    GROUP BY period, category, direction
"""


def monthly_category_report(
    spark: SparkSession,
    data_dir: str,
    rule_set: str = REPORT_RULES,
    excluded_category: str = reports.EXTERNAL_TRANSFER,
) -> DataFrame:
    """Total each owner's ledger by month and category, without external transfers."""
    rules = read_rule_set(spark, data_dir, rule_set)
    return reports.monthly_category_report(
        inputs.transactions(spark, data_dir), rules, excluded_category
    )


def category_month_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the monthly report to have categories as rows and months as columns."""
    return reports.pivot_by_month(inputs.read_report_transactions(spark, data_dir))


def category_month_over_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each monthly total with the prior month, prior year and rolling three-month sum."""
    return reports.compute_month_over_month(
        inputs.read_report_transactions(spark, data_dir)
    )


def monthly_cash_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each owner's monthly inflow, outflow and cumulative net cash flow."""
    return reports.compute_cash_flow(inputs.read_report_transactions(spark, data_dir))


def needs_vs_wants_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each owner's monthly spend into needs, wants and other spending."""
    return reports.needs_vs_wants(
        inputs.read_transactions_with_hierarchy(spark, data_dir)
    )


def category_hierarchy_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up each owner's yearly totals at every level of the category hierarchy."""
    return reports.compute_hierarchy_totals(
        inputs.read_transactions_with_hierarchy(spark, data_dir)
    )


def late_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find closed months that were restated by late-arriving transactions."""
    return reports.find_late_restatements(first_copies(inputs.entries(spark, data_dir)))


def approx_spend_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, p90 and p99 spend per category and year."""
    return reports.estimate_spend_quantiles(
        get_charges(inputs.labelled(spark, data_dir))
    )


def ledger_sql_query(
    spark: SparkSession, data_dir: str, query: str = FLOWS_BY_PERIOD_SQL
) -> DataFrame:
    """Run a SQL query against the labelled transactions, referenced as ``{ledger}``."""
    return run_sql(query, ledger=inputs.labelled(spark, data_dir))


def transaction_search(
    spark: SparkSession,
    data_dir: str,
    any_of: Sequence[str] = ("%petrol%", "%crêpe%", "%.example"),
    none_of: Sequence[str] = ("%falls%",),
) -> DataFrame:
    """Preview draft patterns by listing the matching transactions with their current labels."""
    matches = rule_audit.search(
        read_parallelized(spark, data_dir, "staged_transactions"), any_of, none_of
    )
    rules = read_rule_set(spark, data_dir, WAREHOUSE_RULES)
    return rules.label(get_distinct_transactions(parse_entries(matches)))


def classify_with_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label every staged row, including invalid ones, and report which rule was applied."""
    df = inputs.entries(spark, data_dir)
    df = df.select("owner_id", "description", "bank_category", "amount")
    return rule_audit.trace_rule_matches(
        df, read_rule_set(spark, data_dir, STATELESS_RULES)
    )


def rule_hit_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each rule matches and is applied, to find unused and shadowed rules."""
    transactions = inputs.transactions(spark, data_dir, BANK_CATEGORY_KEY)
    return rule_audit.count_rule_hits(
        transactions, read_table(spark, data_dir, "category_rules")
    )


def rule_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rules that shadow later matching rules with a different category."""
    rules = read_rule_set(spark, data_dir, WAREHOUSE_RULES)
    return rule_audit.count_rule_conflicts(inputs.transactions(spark, data_dir), rules)


def rule_review_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each rule's agreement rate with owner reviews and its most common correction."""
    rules = read_rule_set(spark, data_dir, WAREHOUSE_RULES)
    reviews = read_table(spark, data_dir, "category_reviews")
    return rule_audit.compute_review_agreement(
        inputs.transactions(spark, data_dir), reviews, rules
    )


def rule_set_disagreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the categories that the three rule sets assign to the same rows."""
    rule_sets = read_rule_sets(
        spark, data_dir, [WAREHOUSE_RULES, REPORT_RULES, STATELESS_RULES]
    )
    return rule_audit.compare_rule_sets(
        inputs.transactions(spark, data_dir, BANK_CATEGORY_KEY), rule_sets
    )


def rule_coverage_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly rule coverage by transaction count and by amount."""
    rule_sets = read_rule_sets(spark, data_dir, [WAREHOUSE_RULES, REPORT_RULES])
    return rule_audit.compute_monthly_coverage(
        inputs.transactions(spark, data_dir), rule_sets
    )


def unclassified_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the 100 merchants with the most unlabelled transactions."""
    return merchants.rank_merchants_by_count(
        inputs.read_unlabelled_transactions(spark, data_dir)
    )


def suggest_rule_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the 20 keywords that cover the most unlabelled transactions."""
    return keyword_mining.suggest_keywords(
        inputs.read_unlabelled_transactions(spark, data_dir)
    )


def top_merchants_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three merchants by spend for each owner and category."""
    return merchants.rank_merchants_by_spend(
        get_charges(inputs.labelled(spark, data_dir))
    )


def frequent_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the merchants that account for at least 0.5% of all transactions."""
    return merchants.find_frequent_merchants(inputs.transactions(spark, data_dir))


def merchant_name_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the truncated and misspelt variants of each merchant name."""
    return merchants.cluster_merchant_names(inputs.transactions(spark, data_dir))


def resolve_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each raw description to a business entity with a display name."""
    return businesses.resolve_businesses(
        read_table(spark, data_dir, "staged_transactions")
    )


def own_transfer_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match outgoing and incoming transfers between accounts of the same owner."""
    return matching.match_internal_transfers(inputs.entries(spark, data_dir))


def refund_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each refund to its original purchase."""
    return matching.match_refunds(inputs.entries(spark, data_dir))


def suspected_double_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag suspected duplicate charges within three days, allowing for spelling variations."""
    return matching.find_duplicate_charges(
        get_charges(inputs.transactions(spark, data_dir))
    )


def recurring_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each owner's subscriptions and monthly bills."""
    return habits.find_recurring_charges(
        get_charges(inputs.transactions(spark, data_dir))
    )


def subscription_price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the months in which a previously stable monthly charge changed price."""
    return habits.find_price_changes(get_charges(inputs.transactions(spark, data_dir)))


def unusual_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag outlier charges far above the owner's typical spend in the category."""
    return habits.find_spend_outliers(get_charges(inputs.labelled(spark, data_dir)))


def forecast_category_spend(
    spark: SparkSession, data_dir: str, year: int = 2022
) -> DataFrame:
    """Forecast December spend per owner and category, alongside November actuals."""
    charges = get_charges(inputs.labelled(spark, data_dir))
    forecast = habits.forecast_spend(charges, date(year, 12, 1))
    return forecast.withColumnRenamed("last_month_spend", "november_spend")


def owner_spending_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster owners into five segments by their spend distribution across categories."""
    charges = get_charges(inputs.transactions(spark, data_dir))
    rules = read_rule_set(spark, data_dir, WAREHOUSE_RULES)
    return segments.segment_owners(segments.build_spending_profiles(charges, rules))


def learn_categories(
    spark: SparkSession,
    data_dir: str,
    train_before: datetime = TRAIN_BEFORE,
    model_path: str | None = None,
) -> DataFrame:
    """Train and save a category model on reviews before ``train_before``, then score later ones."""
    reviews = read_table(spark, data_dir, "category_reviews")
    holdout = get_valid_reviews(
        reviews.filter(col("reviewed_at") >= timestamp_literal(train_before))
    )
    predictions = _train_and_save_model(reviews, train_before, model_path).predict(
        holdout
    )
    return predictions.select(
        "review_id", "description", "category", "predicted_category"
    )


def suggest_missing_categories(
    spark: SparkSession, data_dir: str, train_before: datetime = TRAIN_BEFORE
) -> DataFrame:
    """Predict a category for each distinct description among the unlabelled charges."""
    model = _train_and_save_model(
        read_table(spark, data_dir, "category_reviews"), train_before
    )
    charges = get_charges(inputs.read_unlabelled_transactions(spark, data_dir))
    counts = materialize(
        charges.groupBy("description").agg(count("*").alias("charges"))
    )
    return model.predict(counts).withColumnRenamed(
        "predicted_category", "suggested_category"
    )


def _train_and_save_model(
    reviews: DataFrame, cutoff: datetime, path: str | None = None
) -> CategoryModel:
    model = CategoryModel.fit(
        reviews.filter(col("reviewed_at") < timestamp_literal(cutoff))
    )
    return model.save(path or scratch_path(reviews.sparkSession, "category-model"))
