"""Tests for near-duplicate clustering, checked against brute-force connected components."""

import re
from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from tallyhouse.llm import near_duplicates
from tallyhouse.llm.minhash import TensoredBanding, shingle_sets
from tallyhouse.llm.near_duplicates import drop_near_duplicates, cluster_near_duplicates
from tests.llm.support import (
    assert_clashing_columns_preserved,
    documents,
    replace_words,
    generate_text,
    collect_sorted_rows,
    make_documents,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal


def cluster_by_brute_force(texts: list[str | None]) -> list[tuple]:
    shingles = []
    for text in texts:
        words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
        shingles.append(
            {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}
        )
    labels = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if shingles[a] and 100 * len(shingles[a] & shingles[b]) >= 75 * len(
            shingles[a] | shingles[b]
        ):
            low, high = sorted((labels[a], labels[b]))
            labels = [low if label == high else label for label in labels]
    return [(n, len(shingles[n]), label, n == label) for n, label in enumerate(labels)]


def make_edge_case_corpus() -> list[str | None]:
    """Build near-threshold variants, chained matches, shared prefixes, duplicates and edge cases."""
    rng = Random(4)
    base_text = generate_text(1, 120)
    chain_words = generate_text(2, 400).split()
    texts = [
        replace_words(base_text, rng.sample(range(120), rng.randint(1, 4)), f"x{n}")
        for n in range(150)
    ]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 10)]
    texts += [
        f"{generate_text(3, 60)} {generate_text(100 + n, n)}" for n in range(1, 60)
    ]
    texts += [generate_text(5, 30)] * 100 + [
        generate_text(6, 20_000),
        replace_words(generate_text(6, 20_000), range(0, 20_000, 50)),
    ]
    # A Jaccard similarity of 3/4 is exactly at the threshold; 2/3 is below it.
    texts += ["a b c d e f g", "a b c d e f g h", "i j k l m n", "i j k l m n o"]
    texts += [
        None,
        None,
        "",
        " \n",
        "One\ttwo",
        "one two",
        "one two three",
        "É",
        "é",
        "one\xa0two",
    ]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize("pivots, block_shingles", [(3, 200_000), (0, 9_000)])
def test_clusters_match_brute_force_connected_components(
    spark, monkeypatch, pivots, block_shingles
):
    monkeypatch.setattr(near_duplicates, "_PIVOTS_PER_NODE", pivots)
    monkeypatch.setattr(near_duplicates, "_BLOCK_SHINGLES", block_shingles)
    texts = make_edge_case_corpus()
    assert_rows_equal(
        cluster_near_duplicates(make_documents(spark, texts)),
        cluster_by_brute_force(texts),
    )


def test_half_key_collisions_match_theoretical_rate():
    paired_texts = [
        " ".join(f"w{n}-{i}" for i in range(size))
        for n in range(2_000)
        for size in (34, 44)
    ]
    keys = TensoredBanding().half_keys(shingle_sets(pa.array(paired_texts), 5))
    collision_counts = (keys[::2] == keys[1::2]).sum(axis=1)
    assert collision_counts.mean() == pytest.approx(30 * 0.75**3, rel=0.02)
    assert np.var(collision_counts) == pytest.approx(
        30 * 0.75**3 * (1 - 0.75**3), rel=0.15
    )
    assert (
        collision_counts.min() >= 2 and TensoredBanding().miss_probability(0.75) < 2e-6
    )


def test_keeps_one_row_per_cluster_with_duplicate_input_rows(spark):
    text_a = generate_text(1, 80)
    text_b = generate_text(2, 80)
    data = [
        (5, text_a),
        (5, text_a),
        (9, replace_words(text_a, [3])),
        (7, text_b),
        (None, text_b),
        (8, None),
    ]
    docs_df = with_conflicting_columns(documents(spark, data), "kept")
    clusters_df = cluster_near_duplicates(docs_df)
    assert_rows_equal(
        clusters_df.drop("n_shingles"),
        [
            (5, 5, True),
            (5, 5, True),
            (9, 5, False),
            (7, 7, True),
            (None, None, True),
            (8, 8, True),
        ],
    )
    deduplicated = collect_sorted_rows(drop_near_duplicates(docs_df, clusters_df))
    assert [row["doc_id"] for row in deduplicated] == [5, 7, 8, None]
    assert_clashing_columns_preserved(deduplicated)
