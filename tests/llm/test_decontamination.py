"""Tests for SimHash window fingerprints and the detection of injected benchmark items."""

from collections import Counter
from itertools import pairwise
from math import log
from random import Random

import pytest
from pyspark.sql.functions import array, col, lit

from tallyhouse.llm.decontamination import flag_contamination
from tallyhouse.llm.simhash import (
    block_flip_masks,
    block_keys,
    plan_search,
    with_window_fingerprints,
)
from tests.llm.support import (
    assert_clashing_columns_preserved,
    documents,
    replace_words,
    generate_text,
    collect_sorted_rows,
    make_documents,
    with_conflicting_columns,
)

WINDOW_SIZES = (1, 3, 5, 7, 11, 15, 23, 31, 47)


def benchmark(spark, items):
    return spark.createDataFrame(list(items), "item_id BIGINT, text STRING").coalesce(1)


def assert_matches_brute_force(spark, texts, items, threshold=0.5):
    """Check the search against brute-force scoring of all window-item pairs and return its rows."""

    def get_shingles(text):
        return list(pairwise(text.lower().replace(".", "").split()))

    shingled_items = [
        (set(shingles), len(shingles)) for shingles in map(get_shingles, items)
    ]
    item_frequency = Counter(
        shingle for item_shingles, _ in shingled_items for shingle in item_shingles
    )

    def sum_weights(shingles):
        return sum(1 / (1 + log(item_frequency[shingle])) for shingle in shingles)

    def max_similarity(doc_shingles, item_shingles, length):
        windows = (set(doc_shingles[i : i + length]) for i in range(len(doc_shingles)))
        item_weight = sum_weights(item_shingles)
        return max(
            sum_weights(item_shingles & window)
            / (item_weight + len(window - item_shingles))
            for window in windows
        )

    docs_df = make_documents(spark, texts)
    benchmark_df = benchmark(spark, enumerate(items))
    result = collect_sorted_rows(flag_contamination(docs_df, benchmark_df, threshold))
    for row, doc_shingles in zip(result, map(get_shingles, texts), strict=True):
        scores = enumerate(
            max_similarity(doc_shingles, *item) for item in shingled_items
        )
        matches = {n: score for n, score in scores if score >= threshold}
        assert row["item_ids"] == list(matches)
        assert row["similarity"] == pytest.approx(max(matches.values(), default=0))
    return result


def test_fingerprints_match_bitwise_majority_vote(spark):
    rng = Random(1)
    hashes = [rng.getrandbits(64) - 2**63 for _ in range(60)]
    starts_df = spark.createDataFrame(
        [(n, hashes) for n in range(10)], "start INT, hashes ARRAY<BIGINT>"
    )
    for row in collect_sorted_rows(
        with_window_fingerprints(starts_df, WINDOW_SIZES), "start"
    ):
        for size in WINDOW_SIZES:
            window = hashes[row["start"] :][:size]
            bits = (
                2 * sum(value >> bit & 1 for value in window) > size
                for bit in range(64)
            )
            assert row[f"fingerprint_{size}"] % 2**64 == sum(
                is_set << bit for bit, is_set in enumerate(bits)
            )


@pytest.mark.parametrize("radius", [3, 8, 11])
def test_block_keys_find_all_fingerprints_within_hamming_radius(spark, radius):
    rng = Random(radius)
    flip_masks = set(block_flip_masks(radius))
    evenly_spread_mask = sum(1 << (16 * (n % 4) + n // 4) for n in range(radius))
    error_masks = [
        0,
        evenly_spread_mask,
        *(sum(1 << bit for bit in rng.sample(range(64), radius)) for _ in range(500)),
    ]
    fingerprints = [
        (n, (mask ^ 0xFEDCBA9876543210) - 2**63) for n, mask in enumerate(error_masks)
    ]
    keys = array(*block_keys(col("value"), lit(7))).alias("keys")
    query, *neighbours = collect_sorted_rows(
        spark.createDataFrame(fingerprints, "n INT, value BIGINT").select("n", keys),
        "n",
    )
    assert all(
        flip_masks & {a ^ b for a, b in zip(query["keys"], row["keys"])}
        for row in neighbours
    )


@pytest.mark.parametrize(
    "fingerprints, indexed, scans",
    [(0, 137, 1), (3_000, 137, 2), (14_000, 17, 1), (40_000, 17, 3), (249_000, 1, 1)],
)
def test_index_and_probe_masks_cover_all_variants(fingerprints, indexed, scans):
    index_masks, probe_masks, num_batches = plan_search(11, fingerprints, 1_000_000)
    assert (len(index_masks), num_batches) == (indexed, scans)
    assert {a ^ b for a in index_masks for b in probe_masks} == set(
        block_flip_masks(11)
    )


def test_flags_injected_items_but_not_clean_documents(spark):
    items = [generate_text(1_000 + n, 14 + n) for n in range(60)]
    verbatim = [
        f"{generate_text(n, n % 7)} {item} {generate_text(-n, n % 3 * 40)}"
        for n, item in enumerate(items)
    ]
    edited = [
        f"{generate_text(n, 30)} {replace_words(item, [n // 2])} {generate_text(-n, 9)}"
        for n, item in enumerate(items)
    ]
    clean = [
        f"{generate_text(n, 200)} {' '.join(item.split()[:5])}"
        for n, item in enumerate(items)
    ]
    docs_df = make_documents(spark, verbatim + edited + clean)
    benchmark_df = benchmark(spark, enumerate(items))
    result = collect_sorted_rows(flag_contamination(docs_df, benchmark_df))
    # These limits index all variants (batched), some variants, and no variants (batched).
    for index_rows in (50_000, 15_000, 400):
        assert (
            collect_sorted_rows(
                flag_contamination(docs_df, benchmark_df, index_rows=index_rows)
            )
            == result
        )
    assert [(row["item_ids"], row["similarity"]) for row in result[:60]] == [
        ([n], 1) for n in range(60)
    ]
    assert sum(row["item_ids"] == [n] for n, row in enumerate(result[60:120])) >= 57
    assert all(row["similarity"] < 1 for row in result[60:120])
    assert not any(row["contaminated"] for row in result[120:])


@pytest.mark.parametrize("threshold", [0.3, 0.5])
def test_detects_all_edited_items_meeting_threshold(spark, threshold):
    rng, texts = Random(1), []
    items = [
        generate_text(2_000 + n, n) for n in (2, 3, 4, 7, 12, 16, 24, 30, 32, 48, 90)
    ]
    items += [f"{generate_text(1, 8)} {generate_text(3_000 + n, 10)}" for n in range(3)]
    for n, item in enumerate(items * 20):
        num_words = len(item.split())
        edited = replace_words(
            item, rng.sample(range(num_words), rng.randint(0, num_words // 4 + 1))
        )
        texts.append(
            f"{generate_text(n, n % 5 * 13)} {edited} {generate_text(-n, n % 3 * 20)}"
        )
    result = assert_matches_brute_force(spark, texts, items, threshold)
    assert any(threshold <= row["similarity"] < threshold + 0.05 for row in result)
    assert not all(row["contaminated"] for row in result)


def test_detects_75_percent_overlap_across_lengths_and_offsets(spark):
    items = [generate_text(4_000 + n, n) for n in (16, 24, 30, 32, 40, 48)]
    excerpts = [
        (n, " ".join(words[start : start + len(words) * 3 // 4]))
        for n, words in enumerate(map(str.split, items))
        for start in range(len(words) // 4 + 1)
    ]
    texts = [
        f"{generate_text(n, 20 + n)} {excerpt} {generate_text(-n, 30)}"
        for n, (_, excerpt) in enumerate(excerpts)
    ]
    result = assert_matches_brute_force(spark, texts, items)
    assert [row["item_ids"] for row in result] == [[n] for n, _ in excerpts]


def test_handles_edge_cases_and_computes_exact_weighted_similarity(spark):
    letters = " ".join("abcdefghijklmnopqrst")
    items = [
        (1, letters),
        (2, letters),
        (2, letters),
        (3, None),
        (4, ""),
        (5, "a"),
        (6, "a b zz"),
    ]
    data = [
        (0, None),
        (1, ""),
        (2, "a"),
        (3, f"{generate_text(1, 50_000)} {letters.upper().replace(' ', ',  ')}!"),
        (4, letters.replace("t", "other")),
        *[(5, "这是一个测试题目吗")] * 2,
        (None, letters),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, data), "similarity", "words", "start"
    )
    result = collect_sorted_rows(
        flag_contamination(docs_df, benchmark(spark, [*items, (None, "一个测试题目")]))
    )
    assert [row["contaminated"] for row in result] == [False] * 3 + [True] * 5
    assert [row["item_ids"] for row in result] == [
        [],
        [],
        [],
        [1, 2],
        [1, 2],
        [],
        [],
        [1, 2],
    ]
    # "a b" occurs in two items, so it is down-weighted. One of the 19 shingles no longer matches.
    shared_weight = 1 / (1 + 0.693147)
    assert result[4]["similarity"] == pytest.approx(
        (17 + shared_weight) / (19 + shared_weight)
    )
    assert_clashing_columns_preserved(result)


def test_empty_benchmark_flags_no_documents(spark):
    (row,) = collect_sorted_rows(
        flag_contamination(
            make_documents(spark, [generate_text(1, 50)]), benchmark(spark, [])
        )
    )
    assert (row["contaminated"], row["item_ids"], row["similarity"]) == (False, [], 0)
