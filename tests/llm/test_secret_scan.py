"""Tests for secret scanning. All credentials are synthetic test data."""

import re
import string
from random import Random

import pytest

from tallyhouse.llm.secret_scan import (
    generate_training_samples,
    find_secrets,
    fit_secret_model,
)
from tests.llm.support import (
    assert_clashing_columns_preserved,
    generate_text,
    collect_sorted_rows,
    make_documents,
    with_conflicting_columns,
)

IDENTIFIERS = """
    getElementsByClassName AbstractSingletonProxyFactoryBean internationalization MAX_RETRY_ATTEMPTS
    usr/local/lib/python3 convertUtf8ToUtf16String XMLHttpRequestUpload background-attachment
    calculate_monthly_interest NullPointerException shouldComponentUpdate
    report-2021-03-04""".split()


@pytest.fixture(scope="module")
def model(spark):
    docs = with_conflicting_columns(
        make_documents(spark, [None, "", *(generate_text(n, 200) for n in range(40))])
    )
    return fit_secret_model(generate_training_samples(docs, phrases=2_000))


def find_reference_spans(text: str) -> list[tuple]:
    assignment_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    rules = (
        ("assign", assignment_pattern, 2, 8),
        ("access", "AKIA[A-Z0-9]+", 0, 16),
        ("hex", "[0-9a-f]+", 0, 32),
    )
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in rules
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def test_pattern_spans_match_reference_regexes(spark, model):
    rng = Random(1)
    parts = [
        "token",
        "API_KEY",
        "ſecret",
        "paSSwd",
        "AKIA",
        "0123456789",
        "abcdefabcdef",
        "X7",
        *"==: \"'é🙂.\n",
    ]
    texts = ["".join(rng.choices(parts, k=80)) for _ in range(600)]
    texts += ["token=token: abcdefghij", f"token = '{'0a' * 16}'"]
    for text, row in zip(
        texts,
        collect_sorted_rows(find_secrets(make_documents(spark, texts), model)),
        strict=True,
    ):
        actual = [
            (s["kind"], s["start"], s["end"]) for s in row["spans"] if not s["learned"]
        ]
        assert actual == find_reference_spans(text)
    assert {span[0] for text in texts for span in find_reference_spans(text)} == {
        "assign",
        "access",
        "hex",
    }


def test_detects_unseen_random_strings_and_ignores_identifiers(spark, model):
    rng, letters = Random(2), string.ascii_letters
    alphabets = (
        letters,
        letters + string.digits,
        string.ascii_uppercase + "234567",
        string.hexdigits,
    )
    keys = [
        "".join(rng.choices(alphabet, k=24))
        for alphabet in alphabets
        for _ in range(50)
    ]
    non_secrets = [
        *IDENTIFIERS,
        generate_text(99, 3_000),
        "4000123412341234",
        "a" * 20,
        "-" * 40,
    ]
    actual = collect_sorted_rows(
        find_secrets(
            make_documents(spark, [f"é {token} x" for token in keys + non_secrets]),
            model,
        )
    )
    assert sum(row["redacted"] == "é [RANDOM] x" for row in actual[:200]) >= 190
    assert [row["text"] for row in actual[200:] if row["spans"]] == []


def test_handles_edge_case_texts_and_overlapping_spans(spark, model):
    long_text = f"{generate_text(1, 100_000)} {'z' * 200_000} "
    texts = [None, "", *[f"a token={'0f' * 16} b"] * 2, f"{long_text}secret: abcdefgh"]
    actual = collect_sorted_rows(
        find_secrets(
            with_conflicting_columns(make_documents(spark, texts), "spans", "redacted"),
            model,
        )
    )
    assert [row["redacted"] for row in actual] == [
        None,
        "",
        *["a [ASSIGN] b"] * 2,
        f"{long_text}[ASSIGN]",
    ]
    assert [len(row["spans"]) for row in actual] == [0, 0, 2, 2, 1]
    assert_clashing_columns_preserved(actual)


def test_model_learns_labels_and_scores_zero_without_training_data(spark):
    samples = [
        ("abab", True),
        ("xyxy", False),
        (None, True),
        ("", False),
        ("abé", None),
    ]
    samples_df = spark.createDataFrame(samples, "sample STRING, is_secret BOOLEAN")
    trained_model = fit_secret_model(samples_df)
    assert (
        trained_model.bits_per_character("ababab")
        > 0
        > trained_model.bits_per_character("xyxyxy")
    )
    assert fit_secret_model(samples_df.limit(0)).bits_per_character("ababab") == 0
