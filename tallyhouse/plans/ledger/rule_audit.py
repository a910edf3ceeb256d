"""Coverage, conflict and accuracy audits for maintainers of the ledger's rule sets."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    col,
    concat,
    count_distinct,
    count_if,
    explode,
    inline,
    lit,
    lower,
    size,
    struct,
    transform,
    when,
)

from tallyhouse.functions.clock import year_and_month
from tallyhouse.functions.money import cast_total, safe_divide, total
from tallyhouse.functions.text import matches_like_pattern
from tallyhouse.operators.partitioning import balanced_join
from tallyhouse.operators.rules import (
    UNCLASSIFIED,
    RuleSet,
    build_rule_sets,
    with_categories,
    with_matching_rules,
)
from tallyhouse.operators.shaping import evaluate_once
from tallyhouse.plans.ledger.corrections import get_latest_reviews, get_verdicts
from tallyhouse.plans.ledger.warehouse import REVIEW_KEY


def search(
    df: DataFrame, any_of: Sequence[str], none_of: Sequence[str] = ()
) -> DataFrame:
    """Filter to rows whose description matches a pattern in ``any_of`` and none in ``none_of``."""

    def matches_any(patterns: Sequence[str]) -> Column:
        condition = lit(False)
        for pattern in patterns:
            condition |= matches_like_pattern(col("_lowered"), pattern)
        return condition

    lowercased = evaluate_once(df, _lowered=lower("description"))
    return lowercased.filter(matches_any(any_of) & ~matches_any(none_of)).drop(
        "_lowered"
    )


def trace_rule_matches(df: DataFrame, rules: RuleSet) -> DataFrame:
    """Add the ID and category of the first matching rule, and the number of matching rules."""
    first_match = array_min("holding")
    return with_matching_rules(df, holding=rules).select(
        *df.columns,
        rules.rule_id_at(first_match).alias("rule_id"),
        rules.category_at(first_match).alias("category"),
        size("holding").alias("rules_holding"),
    )


def count_rule_hits(df: DataFrame, rule_table: DataFrame) -> DataFrame:
    """Count the rows that each rule matches and those where it is the first match in its rule set."""
    rule_sets = {
        f"set_{index}": rules
        for index, rules in enumerate(build_rule_sets(rule_table).values())
    }
    rule_sets = rule_sets or {"set_0": RuleSet([])}

    def build_hits(name: str) -> Column:
        def build_hit(position: Column) -> Column:
            is_first = position == array_min(name)
            return struct(
                rule_sets[name].rule_id_at(position).alias("rule_id"),
                is_first.alias("won"),
            )

        return transform(name, build_hit)

    hits = (
        with_matching_rules(df, **rule_sets)
        .groupBy(*rule_sets)
        .agg(F.count("*").alias("rows"), F.sum("amount").alias("amount"))
        .select("rows", "amount", inline(concat(*map(build_hits, rule_sets))))
        .groupBy("rule_id")
        .agg(
            F.sum("rows").alias("rows_held"),
            F.sum(when(col("won"), col("rows"))).alias("rows_won"),
            total("amount", col("won")).alias("amount_won"),
        )
    )
    status = when(col("rows_won") > 0, "active").when(col("rows_held") > 0, "hidden")
    return (
        rule_table.select("rule_id", "rule_set")
        .join(hits, "rule_id", "left")
        .fillna(0, ["rows_held", "rows_won"])
        .withColumns(
            {
                "amount_won": cast_total("amount_won"),
                "status": status.otherwise("unused"),
            }
        )
    )


def count_rule_conflicts(transactions: DataFrame, rules: RuleSet) -> DataFrame:
    """Count transactions where the first match shadows a later rule with a different category."""
    first_match = array_min("holding")
    shadowed_match = col("hidden")
    return (
        with_matching_rules(transactions, holding=rules)
        .filter(size("holding") > 1)
        .groupBy("holding")
        .agg(F.count("*").alias("transactions"), F.min("description").alias("example"))
        .withColumn("hidden", explode("holding"))
        .filter(rules.category_at(first_match) != rules.category_at(shadowed_match))
        .groupBy(
            rules.rule_id_at(first_match).alias("winner_rule_id"),
            rules.rule_id_at(shadowed_match).alias("hidden_rule_id"),
            rules.category_at(first_match).alias("winner_category"),
            rules.category_at(shadowed_match).alias("hidden_category"),
        )
        .agg(
            F.sum("transactions").alias("transactions"),
            F.min("example").alias("example"),
        )
    )


def compute_review_agreement(
    transactions: DataFrame, reviews: DataFrame, rules: RuleSet
) -> DataFrame:
    """Compute each rule's agreement rate with owner reviews, to find inaccurate rules.

    Of the transactions that a rule labels, ``reviewed`` counts those with an active review and
    ``confirmed`` those where the review agrees. ``usual_correction`` is the most common category
    among the reviews that disagree.
    """
    verdicts = get_verdicts(get_latest_reviews(reviews))
    is_confirmed = col("verdict") == col("category")
    count = col("count")
    top_correction = F.min(when(~is_confirmed, struct(-count, "verdict")))
    return (
        trace_rule_matches(balanced_join(transactions, verdicts, REVIEW_KEY), rules)
        .filter(col("rule_id").isNotNull())
        .groupBy("rule_id", "category", "verdict")
        .count()
        .groupBy("rule_id", "category")
        .agg(
            F.sum(count).alias("reviewed"),
            F.sum(when(is_confirmed, count).otherwise(0)).alias("confirmed"),
            top_correction["verdict"].alias("usual_correction"),
        )
        .withColumn("agreement", col("confirmed") / col("reviewed"))
    )


def compare_rule_sets(df: DataFrame, rule_sets: Mapping[str, RuleSet]) -> DataFrame:
    """Cross-tabulate the categories assigned by each rule set, as ``<name>_category`` columns."""
    rules_by_column = {f"{name}_category": rules for name, rules in rule_sets.items()}
    return (
        with_categories(df, **rules_by_column)
        .groupBy(*rules_by_column)
        .agg(
            F.count("*").alias("row_count"),
            count_distinct("owner_id").alias("owners"),
            total("amount").alias("amount_sum"),
        )
    )


def compute_monthly_coverage(
    transactions: DataFrame, rule_sets: Mapping[str, RuleSet]
) -> DataFrame:
    """Compute each rule set's monthly coverage by transaction count and by absolute amount."""
    is_unclassified = col("category") == UNCLASSIFIED
    abs_amount = F.abs("amount")
    return (
        with_categories(transactions, **rule_sets)
        .unpivot(["date", "amount"], list(rule_sets), "rule_set", "category")
        .groupBy("rule_set", *year_and_month("date"))
        .agg(
            F.count("*").alias("transactions"),
            count_if(is_unclassified).alias("unclassified"),
            safe_divide(count_if(~is_unclassified), F.count("*")).alias("row_coverage"),
            safe_divide(total(abs_amount, ~is_unclassified), total(abs_amount)).alias(
                "money_coverage"
            ),
        )
    )
