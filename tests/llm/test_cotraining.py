"""Tests for co-training on corpora where the content and metadata views are complementary."""

import numpy as np
import pytest

from tallyhouse.llm.cotraining import cotrain_quality, fit_logistic
from tests.llm.support import (
    documents,
    generate_text,
    collect_sorted_rows,
    with_conflicting_columns,
)


def create_labels_df(spark, labels):
    return spark.createDataFrame(list(labels), "doc_id BIGINT, quality INT").coalesce(1)


def test_cotraining_propagates_labels_between_views(spark):
    # Synthetic low-quality text: uppercase text is labelled bad; number-heavy text is unlabelled.
    def make_uppercase_text(seed: int) -> str:
        return generate_text(seed, 80).upper()

    def make_numbered_text(seed: int) -> str:
        return " ".join(
            f"{word}{n}" * (1 + n % 2)
            for n, word in enumerate(generate_text(seed, 80).split())
        )

    def make_clean_text(seed: int) -> str:
        return generate_text(seed, 80)

    categories = [
        (make_clean_text, "press", 1),
        (make_uppercase_text, "farm", 0),
        (make_numbered_text, "farm", None),
        (make_uppercase_text, "new farm", None),
    ]
    categories += [(make_clean_text, "new press", None)]
    doc_specs = [(n, *categories[n % 5]) for n in range(3_000)]
    docs_df = documents(
        spark,
        [(n, make_text(n), "en", source) for n, make_text, source, _ in doc_specs],
    )
    labels_df = create_labels_df(spark, ((n, label) for n, _, _, label in doc_specs))
    baseline, cotrained = (
        collect_sorted_rows(cotrain_quality(docs_df, labels_df, ["source"], rounds))
        for rounds in (0, 2)
    )

    def mean_score(rows: list[dict], category: int, column: str) -> float:
        return np.mean([row[column] for row in rows[category::5]])

    assert (
        mean_score(baseline, 2, "content_score")
        > 0.2
        > 0.05
        > mean_score(cotrained, 2, "content_score")
    )
    assert (
        mean_score(baseline, 3, "metadata_score")
        > 0.3
        > 0.05
        > mean_score(cotrained, 3, "metadata_score")
    )
    assert all(row["kept"] == (row["doc_id"] % 5 in (0, 4)) for row in cotrained)
    assert 0.15 < np.mean([row["held_out"] for row in cotrained]) < 0.25

    flipped_labels = [
        (n, label if label is None else label ^ cotrained[n]["held_out"])
        for n, _, _, label in doc_specs
    ]
    assert (
        collect_sorted_rows(
            cotrain_quality(
                docs_df, create_labels_df(spark, flipped_labels), ["source"], 2
            )
        )
        == cotrained
    )


def test_calibration_recovers_the_true_slope_and_bias():
    rng = np.random.default_rng(1)
    raw_scores = rng.normal(0, 20, 20_000)
    labels = (rng.random(20_000) < 1 / (1 + np.exp(-0.1 * raw_scores - 1))).astype(int)
    assert fit_logistic(raw_scores[:, None], labels) == pytest.approx(
        [0.1, 1], rel=0.07
    )


def test_edge_case_rows_get_neutral_score_without_valid_labels(spark):
    data = [
        (1, None),
        (2, ""),
        (3, generate_text(1, 50_000)),
        (4, "a a"),
        (4, "a a"),
        (None, "b"),
    ]
    labels_df = create_labels_df(
        spark, [(1, None), (2, 7), (3, 0), (3, 1), (None, 1), (99, 1)]
    )
    docs_df = with_conflicting_columns(
        documents(spark, data), "score", "fold", "content"
    )
    result = collect_sorted_rows(
        cotrain_quality(docs_df, labels_df, ["source", "lang"], rounds=1)
    )
    assert [(row["score"], row["kept"]) for row in result] == [(0.5, True)] * 6
