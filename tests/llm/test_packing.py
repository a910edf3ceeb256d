"""Tests for tokenization and sequence packing, checked against the tokenizer and brute force."""

from collections import Counter
from itertools import combinations
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import spark_partition_id
from tokenizers import Tokenizer

from tallyhouse.llm.packing import (
    assemble_sequences,
    minimum_slack_bins,
    pack_pieces,
    tokenize_into_pieces,
)
from tallyhouse.llm.queries import vocabulary_file
from tallyhouse.session import session_settings
from tests.llm.support import (
    assert_clashing_columns_preserved,
    documents,
    generate_text,
    collect_sorted_rows,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, rows


@pytest.mark.parametrize("seed", range(20))
def test_each_bin_contains_longest_remaining_item_with_minimum_slack(seed):
    rng = Random(seed)
    remaining = Counter(rng.randint(1, 40) for _ in range(11))
    for contents, num_bins in minimum_slack_bins(dict(remaining), 40):
        for _ in range(num_bins):
            longest, *others = sorted(remaining.elements(), reverse=True)
            candidate_totals = (
                longest + sum(c) for n in range(11) for c in combinations(others, n)
            )
            assert sum(contents.elements()) == max(
                total for total in candidate_totals if total <= 40
            )
            assert longest in contents and contents <= remaining
            remaining -= contents
    assert not remaining


def test_minimum_slack_needs_two_bins_where_best_fit_needs_three():
    assert list(minimum_slack_bins({4: 2, 3: 4}, 10)) == [({4: 1, 3: 2}, 2)]


@pytest.mark.parametrize(
    "name, by_word", [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)]
)
def test_token_ids_round_trip_through_packed_sequences(spark, name, by_word):
    rng = Random(3)
    fragments = [
        *"aZÉßÿ7.,!$'sİΣ \t\n\v\f\r\xa0\x1c\x85 ́山🙂",
        "<|endoftext|>",
        "'ll",
        "Word",
    ]
    texts = [
        None,
        "",
        " \n",
        generate_text(1, 5_000),
        *(generate_text(n, n, "de") for n in range(1, 40)),
    ]
    texts += ["".join(rng.choices(fragments, k=30)) for _ in range(200)]
    docs_df = with_conflicting_columns(
        documents(spark, enumerate(texts)), "length", "ids", "pieces"
    )
    packed_df = pack_pieces(
        tokenize_into_pieces(docs_df, vocabulary_file(name), 64, 1, by_word), 64
    )
    sequences = [
        np.frombuffer(row["ids"], "<u4")
        for row in collect_sorted_rows(assemble_sequences(packed_df), "sequence_id")
    ]

    unpacked_ids = [[] for _ in texts]
    for piece in collect_sorted_rows(packed_df, "piece"):
        assert (
            piece["start"] == len(unpacked_ids[piece["doc_id"]]) == 64 * piece["piece"]
        )
        unpacked_ids[piece["doc_id"]] += list(
            sequences[piece["sequence_id"]][piece["offset"] :][: piece["length"]]
        )
    tokenizer = Tokenizer.from_file(vocabulary_file(name))
    assert unpacked_ids == [
        tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        for text in texts
    ]
    assert max(map(len, sequences)) == 64 and sum(map(len, sequences)) == sum(
        map(len, unpacked_ids)
    )


def test_packing_is_optimal_with_skewed_lengths_and_duplicate_or_null_keys(spark):
    data = [(n, 0, 5 if n < 900 else n % 20 + 1) for n in range(1_500)] + [
        (7, 0, 5),
        (None, 0, 5),
    ] * 2
    pieces_df = spark.createDataFrame(data, "doc_id BIGINT, piece INT, length BIGINT")
    packed = collect_sorted_rows(
        pack_pieces(with_conflicting_columns(pieces_df, "offset"), 20), "offset"
    )
    sequence_lengths = Counter()
    for piece in packed:
        assert piece["offset"] == sequence_lengths[piece["sequence_id"]]
        sequence_lengths[piece["sequence_id"]] += piece["length"]
    assert sequence_lengths == dict.fromkeys(
        range(sum(row[2] for row in data) // 20), 20
    )
    assert_clashing_columns_preserved(packed)
    assert_rows_equal(
        pack_pieces(pieces_df.repartition(7), 20), rows(pack_pieces(pieces_df, 20))
    )


def test_pieces_with_same_key_are_distributed_across_partitions(spark):
    pieces_df = spark.range(20_000).selectExpr(
        "bigint(NULL) AS doc_id", "0 AS piece", "5 AS length"
    )
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        packed = collect_sorted_rows(
            pack_pieces(pieces_df, 20).withColumn("task", spark_partition_id())
        )
    positions = sorted((piece["sequence_id"], piece["offset"]) for piece in packed)
    assert positions == [divmod(5 * n, 20) for n in range(20_000)]
    assert max(Counter(piece["task"] for piece in packed).values()) < 20_000 / 3


@pytest.mark.parametrize("length", [None, 21])
def test_rejects_null_or_oversized_piece_length(spark, length):
    with pytest.raises(ValueError, match="between 1 and 20"):
        pack_pieces(
            spark.createDataFrame(
                [(1, 0, length)], "doc_id INT, piece INT, length INT"
            ),
            20,
        )
