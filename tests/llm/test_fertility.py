"""Tests for tokenizer fertility metrics, using reference counts and injected outliers."""

import math
import re
from collections import Counter
from random import Random

import pytest
import sentencepiece
from tokenizers import Tokenizer

from tallyhouse.llm.fertility import flag_fertility_outliers, measure_fertility
from tallyhouse.llm.queries import vocabulary_file
from tallyhouse.scratch import materialize
from tests.llm.support import (
    assert_clashing_columns_preserved,
    documents,
    generate_text,
    collect_sorted_rows,
    make_documents,
    with_conflicting_columns,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def compute_fertility(docs_df):
    vocab_paths = map(vocabulary_file, ("piece_bpe_32k.model", "byte_bpe_50k.tiktoken"))
    return materialize(measure_fertility(docs_df, *vocab_paths))


def test_counts_and_metrics_match_reference_implementation(spark):
    rng = Random(1)
    fragments = ["a ", "b ", "a b a b ", "\n", "\r\n", "#", "<|>", "\xa0", "🙂", "\t"]
    texts = [
        None,
        "",
        " \n\n",
        "x " * 8,
        "x " * 9,
        "x " * 9,
        generate_text(1, 30_000),
        "слово и word",
    ]
    texts += ["".join(rng.choices(fragments, k=n)) for n in range(150)]
    piece_tokenizer = sentencepiece.SentencePieceProcessor(
        model_file=vocabulary_file("piece_bpe_32k.model")
    )
    byte_tokenizer = Tokenizer.from_file(vocabulary_file("byte_bpe_50k.json"))
    result = collect_sorted_rows(
        compute_fertility(
            with_conflicting_columns(
                make_documents(spark, texts), "n_words", "n_symbols"
            )
        )
    )
    for text, row in zip((value or "" for value in texts), result, strict=True):
        words, lines = re.findall(WORD_PATTERN, text), [
            x for x in text.split("\n") if re.search(WORD_PATTERN, x)
        ]
        ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
        ngram_counts, num_chars = Counter(ngrams), sum(map(len, words))
        piece_ids = [piece for word in words for piece in piece_tokenizer.encode(word)]
        token_counts = Counter(
            n for word in words for n in byte_tokenizer.encode(f" {word}").ids
        )
        entropy = -sum(
            n / token_counts.total() * math.log2(n / token_counts.total())
            for n in token_counts.values()
        )
        expected = {
            "n_words": len(words),
            "word_chars": num_chars,
            "n_symbols": sum(map(text.count, "#*$%&|<>")),
            "n_dup_lines": len(lines) - len(set(lines)),
            "n_repeat_words": len(
                {
                    i + n
                    for i, ngram in enumerate(ngrams)
                    if ngram_counts[ngram] > 1
                    for n in range(8)
                }
            ),
            "chars_per_piece": num_chars / max(len(piece_ids), 1),
            "chars_per_token": num_chars / max(token_counts.total(), 1),
            "fallback_share": sum(map(piece_tokenizer.is_byte, piece_ids))
            / max(len(piece_ids), 1),
            "token_entropy": entropy
            / math.log2(min(max(token_counts.total(), 2), 256)),
        }
        assert {name: row[name] for name in expected} == pytest.approx(expected)
    assert [result[n]["script"] for n in (0, 6, 7)] == ["Other", "Latin", "Cyrillic"]
    assert_clashing_columns_preserved(result)


def test_flags_outliers_by_language_with_script_fallback(spark):
    rng = Random(2)

    def generate_gibberish(alphabet: str) -> str:
        return " ".join("".join(rng.choices(alphabet, k=4)) for _ in range(80))

    han_chars = "".join(map(chr, range(0x4E00, 0x5000)))
    inliers = [(generate_text(n, 100 + 9 * n), "en") for n in range(60)] + [
        (generate_gibberish(han_chars), "zh") for _ in range(60)
    ]
    inliers += [
        (generate_text(70, 200), None),
        (generate_text(71, 200), "rare"),
        (generate_text(72, 20), "en"),
    ]
    outliers = [
        (generate_gibberish(han_chars), "en"),
        (generate_gibberish("qxzjk#%&"), "en"),
        (generate_gibberish("🙂🚀🧪ᚠᚢ"), None),
    ]
    outliers.append((" ".join(rng.choices("the of and to in".split(), k=200)), "en"))
    base_failures = [
        (None, None),
        ("", "en"),
        (generate_text(1, 19), "en"),
        *[(f"{generate_text(2, 30)} " * 2, "en")] * 2,
    ]
    docs_df = documents(
        spark, [(n, *row) for n, row in enumerate(inliers + outliers + base_failures)]
    )
    result = collect_sorted_rows(
        flag_fertility_outliers(
            with_conflicting_columns(compute_fertility(docs_df), "kept", "language")
        )
    )
    expected = (
        [(False, True)] * len(inliers)
        + [(False, False)] * len(outliers)
        + [(True, False)] * 5
    )
    assert [(row["base_failed"], row["kept"]) for row in result] == expected
    assert (
        "fallback_share" in result[len(inliers)]["outside"]
        and "token_entropy" in result[-6]["outside"]
    )
    assert_clashing_columns_preserved(result)
