"""Tests for PII detection and redaction. All names, addresses and numbers are fake."""

import re
from collections.abc import Iterator
from random import Random

import numpy as np
import pytest

from tallyhouse.llm.personal_data import (
    LEARNED_KINDS,
    generate_training_examples,
    find_personal_data,
    fit_personal_data_model,
    predict_spans,
)
from tallyhouse.llm.personal_examples import inject_entities
from tallyhouse.llm.semi_crf import SemiCrf
from tallyhouse.llm.span_features import NUM_FEATURES, TokenBatch
from tests.llm.support import (
    assert_clashing_columns_preserved,
    generate_text,
    collect_sorted_rows,
    make_documents,
    with_conflicting_columns,
)

TOKENS = TokenBatch(["a b c d e f g", "Al 7 @ b.", ""])


@pytest.fixture(scope="module")
def model(spark):
    docs_df = with_conflicting_columns(
        make_documents(spark, [None, *(generate_text(n, 200) for n in range(60))])
    )
    return fit_personal_data_model(
        generate_training_examples(docs_df, sample_documents=60)
    )


def enumerate_labellings(num_tokens: int) -> Iterator[list[tuple]]:
    """Yield every segmentation with labels 0, 1 and 2, where label 0 spans only one token."""
    if num_tokens == 0:
        yield []
    for length, label in (
        (n, label) for n in range(1, num_tokens + 1) for label in range(n > 1, 3)
    ):
        yield from (
            [*prefix, (num_tokens - length, length, label)]
            for prefix in enumerate_labellings(num_tokens - length)
        )


def list_active_weights(labelling: list[tuple]) -> list[tuple]:
    """Return the indices of the weights used by a labelling of the second text in TOKENS."""
    features, indices, prev_label = (
        TOKENS.features(TOKENS.positions(np.array([1])))[0],
        [],
        0,
    )
    for start, length, label in labelling:
        indices += [
            (row, label)
            for row in (
                *features[start + length - 1, length - 1],
                NUM_FEATURES + prev_label,
            )
        ]
        prev_label = label
    return indices


@pytest.mark.parametrize("seed", range(3))
def test_decoding_and_gradient_match_brute_force(seed):
    crf = SemiCrf(np.random.default_rng(seed).normal(0, 0.3, (NUM_FEATURES + 3, 3)))
    labellings = list(enumerate_labellings(5))
    weight_indices = [
        tuple(np.array(list_active_weights(labelling)).T) for labelling in labellings
    ]
    scores = np.array([crf.weights[indices].sum() for indices in weight_indices])
    assert crf.best_segments(TOKENS)[1:] == [
        [s for s in labellings[scores.argmax()] if s[2]],
        [],
    ]

    expected = np.zeros_like(crf.weights)
    for i, (indices, probability) in enumerate(
        zip(weight_indices, np.exp(scores) / np.exp(scores).sum())
    ):
        np.add.at(expected, indices, (i == 100) - probability)
    rows, gradients = crf.gradient(
        TOKENS, np.array([1]), [[], [s for s in labellings[100] if s[2]], []]
    )
    expected[rows] -= gradients
    assert np.abs(expected).max() < 1e-4


def test_detects_held_out_entities_with_exact_spans_and_types(model):
    examples = [
        inject_entities(generate_text(n, 12).split(), Random(n))
        for n in range(10**6, 10**6 + 500)
    ]
    predictions = predict_spans([text for text, _ in examples], model)
    actual = {(n, *span[:3]) for n, spans in enumerate(predictions) for span in spans}
    expected = {
        (n, *span[:3]) for n, (_, spans) in enumerate(examples) for span in spans
    }
    assert len(actual & expected) >= 0.95 * max(len(actual), len(expected))


def test_anchor_window_decoding_matches_full_text_decoding(spark, model):
    names = ["John Smith", "Иван Петров", "Νίκος Παππάς", "Łukasz Żak", "Dr. Šimek"]
    separators = [
        " ",
        "\n",
        "\t",
        "  ",
        "\r\n",
        "\N{NO-BREAK SPACE}",
        "\N{EM SPACE}",
        " " * 200,
    ]
    texts = [
        f"{generate_text(n, 40)} my name is {name.replace(' ', separator)} and {generate_text(-n, 40).lower()}"
        for name in names
        for n, separator in enumerate(separators)
    ]
    tokens = TokenBatch(texts)
    full_text_spans = [
        [
            (
                LEARNED_KINDS[label - 1],
                tokens.starts[offset + start],
                tokens.ends[offset + start + length - 1],
            )
            for start, length, label in segments
        ]
        for offset, segments in zip(tokens.firsts, model.best_segments(tokens))
    ]
    result = collect_sorted_rows(
        find_personal_data(make_documents(spark, texts), model)
    )
    assert [
        [(s["kind"], s["start"], s["end"]) for s in row["spans"]] for row in result
    ] == full_text_spans
    assert all(full_text_spans)


def test_model_redacts_pii_missed_by_regexes_without_false_positives(spark, model):
    cases = {
        "Please call John Smith at (415) 555-2671 today.": (
            "Please call [PERSON] at [TELEPHONE] today."
        ),
        "Dr. Okonkwo lives at 221 Baker Street, we hear.": (
            "Dr. [PERSON] lives at [ADDRESS], we hear."
        ),
        "Ask jane [at] example [dot] org or bo@example.com.": "Ask [MAILBOX] or [EMAIL].",
        "Her SSN is 123-45-6789.": "Her SSN is [SSN].",
    }
    non_pii_texts = [
        "Version 2.0 of 2021-03-04 costs $19.99 under the Apache License.",
        generate_text(999, 5_000),
    ]
    result = collect_sorted_rows(
        find_personal_data(make_documents(spark, [*cases, *non_pii_texts]), model)
    )
    assert [row["redacted"] for row in result] == [*cases.values(), *non_pii_texts]


def by_plain_patterns(text: str) -> list[tuple]:
    def reversed_digits(match: str) -> list[int]:
        return [int(char) for char in reversed(match) if char.isdigit()]

    def is_luhn_valid(match: str) -> bool:
        return (
            sum(
                sum(divmod(d * (1 + n % 2), 10))
                for n, d in enumerate(reversed_digits(match))
            )
            % 10
            == 0
        )

    rules = (
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        ("ip", r"[0-9]+(\.[0-9]+){3}", lambda m: max(map(int, m.split("."))) <= 255),
        (
            "card",
            r"[0-9]([ -]?[0-9])+",
            lambda m: 13 <= len(reversed_digits(m)) <= 19 and is_luhn_valid(m),
        ),
        (
            "phone",
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda m: 9 <= len(reversed_digits(m)) <= 15,
        ),
    )
    return [
        (kind, *m.span())
        for kind, pattern, is_valid in rules
        for m in re.finditer(pattern, text)
        if is_valid(m[0])
    ]


def test_pattern_spans_match_reference_regexes(spark):
    rng = Random(1)
    fragments = [
        "1.",
        "0.",
        "00255",
        "256",
        "4111",
        "+4",
        "a@b",
        ".c",
        "1111 ",
        *"@_- (é🙂",
    ]
    texts = ["".join(rng.choices(fragments, k=120)) for _ in range(600)] + [
        "a@b.c_d@e.f"
    ]
    result = collect_sorted_rows(
        find_personal_data(make_documents(spark, texts), SemiCrf.untrained(2))
    )
    spans = [
        [(s["kind"], s["start"], s["end"]) for s in row["spans"]] for row in result
    ]
    assert spans == list(map(by_plain_patterns, texts))
    assert {span[0] for doc_spans in spans for span in doc_spans} == {
        "email",
        "ip",
        "card",
        "phone",
    }


def test_handles_edge_cases_and_pathological_regex_inputs(spark, model):
    long_prefix = f"{'z' * 300_000} {'7' * 100_000} {'1, ' * 3_000}then write to "
    texts = [None, "", "é 10.0.0.1", "é 10.0.0.1", f"{long_prefix}bo@example.com"]
    result = collect_sorted_rows(
        find_personal_data(
            with_conflicting_columns(make_documents(spark, texts), "spans"), model
        )
    )
    assert [row["redacted"] for row in result[:4]] == [None, "", "é [IP]", "é [IP]"]
    assert result[4]["redacted"].endswith("then write to [EMAIL]")
    assert_clashing_columns_preserved(result)
