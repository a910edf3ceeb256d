"""Tests for approximate and model-based queries, using brute-force results and held-out data."""

import re
from datetime import date

import numpy as np
import pytest

from tallyhouse.plain_sql import prepend_ctes
from tallyhouse.plans.ledger import segments
from tallyhouse.plans.ledger import queries as ledger
from tallyhouse.plans.ledger.businesses import resolve_businesses
from tallyhouse.plans.ledger.learning import CategoryModel
from tallyhouse.plans.listening import recommend
from tallyhouse.plans.listening.recommend import Recommender
from tallyhouse.sources.datasets import SCHEMAS
from tests.comparison import run_in_duckdb
from tests.support import assert_rows_equal, rows, utc


@pytest.fixture(params=["small_data", "odd_data"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def run_reference_query(data_dir: str, cte_names: str, sql: str) -> list[tuple]:
    table = run_in_duckdb(prepend_ctes(f"-- uses: {cte_names}\n{sql}"), data_dir)
    return [tuple(row.values()) for row in table.to_pylist()]


@pytest.mark.parametrize("artists_per_pass", [2, 100])
def test_each_listener_gets_recommendations_from_full_history(
    spark, monkeypatch, artists_per_pass
):
    monkeypatch.setattr(recommend, "ARTISTS_PER_PASS", artists_per_pass)
    histories = {1: "ab", 2: "ab", 3: "a", 4: "z", 5: "z", 6: "z"}
    interactions = [
        (listener, artist, utc(2022, 1, 1))
        for listener in histories
        for artist in histories[listener]
    ]
    schema = "listener_id INT, artist_id STRING, found_at TIMESTAMP"
    recommendations = Recommender().recommend(
        spark.createDataFrame(interactions, schema)
    )
    assert_rows_equal(
        recommendations.filter("listener_id <= 3"),
        [(1, 1, "z"), (2, 1, "z"), (3, 1, "b"), (3, 2, "z")],
    )


def test_predicted_categories_match_later_reviews(spark, small_data):
    predictions = rows(ledger.learn_categories(spark, small_data))
    assert len({row[0] for row in predictions}) == len(predictions) > 400
    assert (
        np.mean([actual == predicted for _, _, actual, predicted in predictions])
        >= 0.85
    )


def test_saved_model_is_case_insensitive_and_predicts_for_any_text(spark, tmp_path):
    examples = [
        ("Mill Diner 1", "DINING"),
        ("Hill Diner", "DINING"),
        ("Straße Petrol", "FUEL"),
    ]
    examples += [("Cleared", None), (None, "FUEL")]
    reviews = [(n, 1, utc(2022, 1, 1), *example) for n, example in enumerate(examples)]
    reviews_with_duplicates = spark.createDataFrame(
        reviews + [reviews[2]] * 5, SCHEMAS["category_reviews"]
    )
    CategoryModel.fit(reviews_with_duplicates).save(str(tmp_path / "model"))
    cases = {
        "NEW DINER": "DINING",
        "STRASSE": "FUEL",
        "lake petr": "FUEL",
        "": "DINING",
        None: "DINING",
    }
    descriptions = spark.createDataFrame(
        [(text,) for text in cases], "description STRING"
    )
    predictions = CategoryModel.load(spark, str(tmp_path / "model")).predict(
        descriptions
    )
    assert_rows_equal(predictions.drop("confidence"), cases.items())


def test_every_segment_is_used_even_if_nearly_all_profiles_are_equal(spark):
    shares = [0.0] * 200 + [1e-9, 2e-9, 3e-9, 1.0]
    owners = [(owner, 1, [share, 1 - share]) for owner, share in enumerate(shares)]
    profiles = spark.createDataFrame(
        owners, "owner_id INT, total_spend INT, profile ARRAY<DOUBLE>"
    )
    assert set(rows(segments.segment_owners(profiles), "segment")) == {
        (n,) for n in range(1, 6)
    }


def test_spelling_variants_resolve_to_canonical_business_name(spark):
    businesses = {
        "Mill's Orchard": [
            "MILL'S ORCHARD #12 TOWN",
            "PX *Mill's Orchar",
            "MILL'SORCHARD 7 FALLS",
        ],
        'Hill "Old" Tea': ['HILL  "OLD" TEA 100% LOCAL_1', 'hill"old" t'],
        "Lake Fund": ["LAKE FUND.EXAMPLE GIFT", "LAKE FUND.EXAM"],
        "Durwick Water": ["DURWICK WATER"],
        "Nurwick Water": ["NURWICK WATER"],
        "Harbour Tea": ["HARBOUR TEA"],
        "Harbour Tyres": ["HARBOUR TYRES", "HARBOUR TY"],
        "Harbour T": ["HARBOUR T"],
        "Acme Ltd": ["ACME LTD WAGES ID 1342039", "acme ltd wages id 7"],
        "Quay Books": ["QUAY BOOKS #1 EAST HAM", "QUAY BOOKS EAST HAM"],
        "Quay Films": ["QUAY FILMS 22 EAST HAM", "Quay Films  East Ham"],
        "Quay Ham": ["QUAY HAM #3 EAST HAM", "QUAY HAM"],
        "7 Seas": ["7 SEAS #4"],
        None: ["", "#99"],
    }
    expected = [
        (text, name) for name, variants in businesses.items() for text in variants
    ]
    entries = spark.createDataFrame(
        [row[:1] for row in expected] * 2 + [(None,)], "description STRING"
    )
    assert_rows_equal(
        resolve_businesses(entries).select("description", "business_name"), expected
    )


def test_name_is_completed_only_with_evidence_of_truncation(spark):
    cases = [
        ("CORNER CAFE #12", 50, "cornercafe", "Corner Cafe"),
        ("CORNER CAFETERIA #3", 1, "cornercafeteria", "Corner Cafeteria"),
        ("PIER BAR #1", 1, "pierbar", "Pier Bar"),
        ("PIER BARBER", 9, "pierbarber", "Pier Barber"),
        ("HARBOUR BAKERY", 20, "harbourbakery", "Harbour Bakery"),
        ("HARBOUR BAKERYY", 1, "harbourbakery", "Harbour Bakery"),
        ("HARBOUR BAK", 2, "harbourbakery", "Harbour Bakery"),
        ("ACME LTD WAGES ID 1", 1, "acmeltd", "Acme Ltd"),
        ("ACME LTD INVOICE 2", 1, "acmeltd", "Acme Ltd"),
        ("ACME LTD WAG", 1, "acmeltd", "Acme Ltd"),
    ]
    descriptions = [(text,) for text, count, _, _ in cases for _ in range(count)]
    assert_rows_equal(
        resolve_businesses(spark.createDataFrame(descriptions, "description STRING")),
        cases,
    )


def test_every_description_is_resolved_once(spark, data_dir):
    sql = """
        SELECT description, count(*) FROM staged_transactions
        WHERE description IS NOT NULL GROUP BY ALL"""
    resolved = ledger.resolve_merchants(spark, data_dir)
    assert_rows_equal(
        resolved.select("description", "entries"),
        run_reference_query(data_dir, "", sql),
    )
