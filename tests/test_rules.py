"""Tests for the categorization rule language."""

import re
from decimal import Decimal

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, sort_array

from tallyhouse.operators import keywords, rules
from tallyhouse.operators.rules import Rule, RuleSet, with_category_levels
from tallyhouse.sources.datasets import SCHEMAS, read_rule_set, read_table
from tests.support import RULES, get_query_plan, rows

ROW_SCHEMA = "description STRING, amount DECIMAL(18, 2), bank_category STRING"


def test_first_matching_rule_takes_precedence(spark):
    cases = [
        ("red bolt", 10, "Groceries", "INCOME"),
        ("red bolt", -10, "Groceries", "GROCERY"),
        ("red BOLT", -10, "groceries", "HOME"),
        ("red bolt", 0, "None", "HOME"),
        ("blue anvil", -5, "None", "TRANSFER"),
        ("blue anvil", 5, "None", "UNCLASSIFIED"),
        ("cold gear", -1, "None", "DINING"),
        ("rod Brand#1", -1, "None", "TRAVEL"),
        ("rod Brand#12", -1, "None", "UNCLASSIFIED"),
        (None, 9, "None", "UNCLASSIFIED"),
        (None, 9, "Groceries", "GROCERY"),
    ]
    df = spark.createDataFrame([(d, Decimal(a), b) for d, a, b, _ in cases], ROW_SCHEMA)
    assert rows(RULES.label(df)) == cases


def test_empty_rule_set_leaves_rows_unclassified(spark):
    df = spark.createDataFrame([("old", Decimal(1), None)], ROW_SCHEMA)
    assert rows(RuleSet([]).label(df), "category") == [("UNCLASSIFIED",)]


@given(
    texts=st.lists(
        st.none() | st.text("abÉé\\%\n", max_size=6), min_size=40, max_size=60
    ),
    patterns=st.lists(st.text("abÉ\\%_", max_size=4), min_size=10, max_size=14),
)
def test_like_patterns_agree_with_equivalent_regexes(spark, texts, patterns):
    def matches_pattern(pattern: str, text: str | None) -> bool:
        regex_parts = (
            {"%": ".*", "_": "."}.get(char, re.escape(char)) for char in pattern.lower()
        )
        return text is not None and bool(
            re.fullmatch("".join(regex_parts), text.lower(), re.DOTALL)
        )

    patterns = patterns + [f"%{pattern}%" for pattern in patterns]
    rule_set = RuleSet(
        Rule(index, "X", pattern) for index, pattern in enumerate(patterns)
    )
    df = spark.createDataFrame([(text, None, None) for text in texts], ROW_SCHEMA)
    for text, matched_rules in rows(
        rules.with_matching_rules(df, found=rule_set), "description", "found"
    ):
        assert sorted(matched_rules) == [
            i for i, pattern in enumerate(patterns) if matches_pattern(pattern, text)
        ]


@pytest.mark.parametrize("find", [keywords.hits_by_search, keywords.hits_by_automaton])
def test_finds_overlapping_and_repeated_keywords(spark, find):
    tags = {"old": [0, 5], "cold": [1], "colder": [2], "🙂": [3], "der c": [4]}
    cases = {"colder cold": [0, 1, 2, 4, 5], "\0🙂": [3], "ol d": [], "": [], None: []}
    df = spark.createDataFrame([(text,) for text in cases], "text STRING")
    assert dict(rows(df.select("text", sort_array(find(col("text"), tags))))) == cases


def test_labelling_avoids_shuffle_and_is_evaluated_once_when_filtered(
    spark, small_data
):
    staged_df = read_table(spark, small_data, "staged_transactions").withColumn(
        "amount", lit(-1)
    )
    labelled_df = read_rule_set(spark, small_data, "report").label(staged_df)
    plan = get_query_plan(labelled_df.filter("category <> 'HOME'"))
    assert "Exchange" not in plan
    assert plan.count("find_keywords") == 1


def test_category_levels_use_first_mapping_and_pass_through_unmapped_categories(spark):
    mappings = [(2, "DINING", "LATER", "LATER"), (1, "DINING", "FOOD", "WANTS")]
    levels_df = spark.createDataFrame(mappings, SCHEMAS["category_levels"])
    df = spark.createDataFrame([("DINING",), ("INCOME",)], "category STRING")
    assert rows(with_category_levels(df, levels_df)) == [
        ("DINING", "FOOD", "WANTS"),
        ("INCOME",) * 3,
    ]


def test_oversized_rule_table_is_rejected_instead_of_truncated(
    spark, small_data, monkeypatch
):
    monkeypatch.setattr(rules, "MAX_CONFIGURATION_ROWS", 10)
    with pytest.raises(ValueError, match="at most 10 rows"):
        read_rule_set(spark, small_data, "report")
