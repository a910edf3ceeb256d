"""Schemas and readers for input tables, each stored as ``<name>.parquet`` in a data directory."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators.partitioning import rebalance_scan, repartition_small_scan
from tallyhouse.operators.rules import RuleSet, build_rule_sets
from tallyhouse.sources.responses import RESPONSE_SCHEMA, build_items_schema

SCHEMAS = {
    "staged_transactions": """
        owner_id BIGINT, account_id BIGINT, dwh_insert_date TIMESTAMP, date_text STRING,
        description STRING, bank_category STRING, amount_text STRING""",
    "statement_files": """
        file_id BIGINT, owner_id BIGINT, account_id BIGINT, landed_at TIMESTAMP,
        file_name STRING, file_text STRING""",
    "category_rules": """
        rule_id BIGINT, rule_set STRING, priority INT, like_pattern STRING,
        exclude_patterns ARRAY<STRING>, amount_sign INT, bank_category STRING, category STRING""",
    "category_levels": """
        mapping_id BIGINT, category STRING, general_categories STRING, needs_vs_wants STRING""",
    "category_reviews": """
        review_id BIGINT, owner_id BIGINT, reviewed_at TIMESTAMP, description STRING,
        category STRING""",
    "play_pages": f"""
        page_id BIGINT, listener_id BIGINT, fetched_at TIMESTAMP,
        play_items {build_items_schema(urls="STRUCT<web: STRING>")}""",
    "play_responses": RESPONSE_SCHEMA,
    "birthday_boards": """
        board_id BIGINT, member_id BIGINT, captured_at TIMESTAMP, cards ARRAY<STRING>,
        targets ARRAY<STRING>""",
    "greeting_choices": "member_id BIGINT, first_name STRING",
    "roster_files": "roster_id BIGINT, file_text STRING",
}
_JSON_EXTENSIONS = (".json", ".jsonl")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return read_file(spark, f"{data_dir}/{name}.parquet", name)


def read_file(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read a table as Parquet or JSON Lines (useful for hand-edited rules), by file extension."""
    reader = spark.read.schema(SCHEMAS[name])
    if path.endswith(_JSON_EXTENSIONS):
        return reader.option("timeZone", "UTC").json(path, mode="FAILFAST")
    return reader.parquet(path)


def read_parallelized(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table whose rows are costly to process, repartitioning small scans to use all cores."""
    return repartition_small_scan(read_table(spark, data_dir, name))


def read_bounded(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read a table like ``read_file``, rebalancing Parquet row groups too large for one task."""
    df = read_file(spark, path, name)
    return df if path.endswith(_JSON_EXTENSIONS) else rebalance_scan(df)


def read_rule_sets(
    spark: SparkSession, data_dir: str, names: Sequence[str]
) -> dict[str, RuleSet]:
    """Load the named rule sets from ``category_rules``. Unknown names map to an empty rule set."""
    rule_sets = build_rule_sets(read_table(spark, data_dir, "category_rules"))
    return {name: rule_sets.get(name, RuleSet([])) for name in names}


def read_rule_set(spark: SparkSession, data_dir: str, name: str) -> RuleSet:
    """Load a single rule set from ``category_rules``."""
    return read_rule_sets(spark, data_dir, [name])[name]
