"""Rule-based row classification, where the first matching rule determines the category.

Rule sets are configuration embedded in the query plan, so classification needs no join or shuffle
and works on both streaming and batch DataFrames.
"""

import re
from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import (
    array,
    array_min,
    coalesce,
    col,
    concat,
    get,
    lit,
    lower,
    signum,
    try_element_at,
    when,
)

from tallyhouse.functions.nested import collection_literal
from tallyhouse.functions.text import matches_like_pattern
from tallyhouse.operators.keywords import match_keywords
from tallyhouse.operators.shaping import evaluate_once, with_defaults

UNCLASSIFIED = "UNCLASSIFIED"
CATEGORY_LEVELS = ("general_categories", "needs_vs_wants")
MAX_CONFIGURATION_ROWS = 100_000


@dataclass(frozen=True)
class Rule:
    """A category and the conditions for assigning it. Conditions set to ``None`` are skipped.

    Patterns are case-insensitive, while ``bank_category`` is case-sensitive. A condition on a null
    value never matches.
    """

    rule_id: int
    category: str
    like_pattern: str | None = None
    exclude_patterns: tuple[str, ...] = ()
    amount_sign: int | None = None
    bank_category: str | None = None

    @property
    def keyword(self) -> str | None:
        """The substring that a description must contain, if that is the rule's only condition."""
        if (
            self.exclude_patterns
            or self.amount_sign is not None
            or self.bank_category is not None
        ):
            return None
        match = re.fullmatch(r"%+([^%_]+)%+", (self.like_pattern or "").lower())
        return match[1] if match else None

    def holds(self, lowercase_description: Column) -> Column:
        """Build the rule's match predicate. Requires ``amount`` and ``bank_category`` columns."""
        condition = lit(True)
        if self.amount_sign is not None:
            condition &= signum("amount") == self.amount_sign
        if self.bank_category is not None:
            condition &= col("bank_category") == self.bank_category
        if self.like_pattern is not None:
            condition &= matches_like_pattern(lowercase_description, self.like_pattern)
        for pattern in self.exclude_patterns:
            condition &= ~matches_like_pattern(lowercase_description, pattern)
        return condition


class RuleSet:
    """Rules in evaluation order, each referenced by its index in that order."""

    def __init__(self, rules: Iterable[Rule]):
        self.rules = tuple(rules)

    @property
    def categories(self) -> list[str]:
        """All categories that this rule set can assign, sorted."""
        return sorted({UNCLASSIFIED, *(rule.category for rule in self.rules)})

    def label(self, df: DataFrame, output_col: str = "category") -> DataFrame:
        """Add the category of the first matching rule, or ``UNCLASSIFIED`` if none matches."""
        return with_categories(df, **{output_col: self})

    def holding(self, lowercase_description: Column) -> Column:
        """Return the indices of all rules that match a row, in no guaranteed order."""
        indices_by_keyword = defaultdict(list)
        predicate_matches = []
        for index, rule in enumerate(self.rules):
            if rule.keyword:
                indices_by_keyword[rule.keyword].append(index)
            else:
                match_expr = when(rule.holds(lowercase_description), array(lit(index)))
                predicate_matches.append(match_expr.otherwise(array()))
        return concat(
            match_keywords(lowercase_description, dict(indices_by_keyword)),
            *predicate_matches,
        )

    def category_at(self, index: Column) -> Column:
        """Return the category of the rule at ``index``, or ``UNCLASSIFIED`` for a null index."""
        categories = collection_literal(
            [rule.category for rule in self.rules], "ARRAY<STRING>"
        )
        return coalesce(get(categories, index), lit(UNCLASSIFIED))

    def rule_id_at(self, index: Column) -> Column:
        """Return the ID of the rule at ``index``."""
        return get(
            collection_literal([rule.rule_id for rule in self.rules], "ARRAY<BIGINT>"),
            index,
        )


def build_rule_sets(rules: DataFrame) -> dict[str, RuleSet]:
    """Build named rule sets from a rule table, each ordered by ``priority``, then ``rule_id``."""
    rules_by_set = defaultdict(list)
    for row in sorted(
        _collect_config_rows(rules), key=lambda row: (row.priority, row.rule_id)
    ):
        exclude_patterns = tuple(
            pattern for pattern in row.exclude_patterns or () if pattern is not None
        )
        conditions = (
            row.like_pattern,
            exclude_patterns,
            row.amount_sign,
            row.bank_category,
        )
        rules_by_set[row.rule_set].append(Rule(row.rule_id, row.category, *conditions))
    return {
        name: RuleSet(ordered_rules) for name, ordered_rules in rules_by_set.items()
    }


def with_matching_rules(df: DataFrame, **rule_sets: RuleSet) -> DataFrame:
    """Add a column of matching rule indices per rule set. The lowest index takes precedence.

    ``df`` must have ``description`` and ``amount``. A missing ``bank_category`` is treated as null.
    """
    prepared_df = with_defaults(df, bank_category=None)
    prepared_df = evaluate_once(prepared_df, _lowered=lower("description"))
    match_exprs = {
        name: rule_set.holding(col("_lowered")) for name, rule_set in rule_sets.items()
    }
    other_cols = [name for name in df.columns if name not in rule_sets]
    return evaluate_once(prepared_df, **match_exprs).select(*other_cols, *rule_sets)


def with_categories(df: DataFrame, **rule_sets: RuleSet) -> DataFrame:
    """Add one category column per rule set in a single pass."""
    category_exprs = {
        name: rule_set.category_at(array_min(name))
        for name, rule_set in rule_sets.items()
    }
    return with_matching_rules(df, **rule_sets).withColumns(category_exprs)


def with_category_levels(df: DataFrame, levels: DataFrame) -> DataFrame:
    """Add the two parent categories of each row's ``category``.

    The mapping with the lowest ``mapping_id`` is used. Unmapped categories pass through unchanged.
    """
    mappings: dict[str, Row] = {}
    for row in sorted(_collect_config_rows(levels), key=lambda row: row.mapping_id):
        mappings.setdefault(row.category, row)

    def map_to_level(level: str) -> Column:
        labels = {category: row[level] for category, row in mappings.items()}
        mapped = try_element_at(
            collection_literal(labels, "MAP<STRING, STRING>"), "category"
        )
        return coalesce(mapped, "category")

    return df.withColumns({level: map_to_level(level) for level in CATEGORY_LEVELS})


def _collect_config_rows(table: DataFrame) -> list[Row]:
    rows = table.limit(MAX_CONFIGURATION_ROWS + 1).collect()
    if len(rows) > MAX_CONFIGURATION_ROWS:
        raise ValueError(
            f"A rule or level table may have at most {MAX_CONFIGURATION_ROWS} rows."
        )
    return rows
