"""Tests for cross-parsing language ID, using naive substring search and held-out texts."""

import pyarrow as pa
import pytest

from tallyhouse.llm.language_id import (
    BLOCK_BYTES,
    fit_language_models,
    identify_language,
    normalise_texts,
    phrase_counts,
)
from tests.llm.support import (
    SYLLABLES,
    assert_clashing_columns_preserved,
    documents,
    generate_text,
    collect_sorted_rows,
    make_documents,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def languages(spark):
    labelled_rows = [
        (n, generate_text(n, 150, lang), lang) for lang in SYLLABLES for n in range(30)
    ]
    invalid_rows = [(1, None, "fr"), (2, "123", "fr"), (3, generate_text(0, 50), None)]
    return fit_language_models(
        with_conflicting_columns(documents(spark, labelled_rows + invalid_rows)),
        sample_documents=20,
    )


def test_automaton_phrase_counts_match_greedy_parse(spark):
    training_text = generate_text(1, 30, "de")
    models = fit_language_models(documents(spark, [(1, training_text, "de")]))
    reference, *texts = normalise_texts(
        pa.array(
            [
                training_text,
                training_text,
                "q",
                generate_text(2, 400, "de"),
                generate_text(3, 99),
            ]
        )
    )

    def count_greedy_phrases(block: bytes) -> int:
        num_phrases = start = 0
        while start < len(block):
            end = start + 1
            while end < len(block) and block[start : end + 1] in reference:
                end += 1
            num_phrases, start = num_phrases + 1, end
        return num_phrases

    expected = [
        sum(
            count_greedy_phrases(text[i : i + BLOCK_BYTES])
            for i in range(0, len(text), BLOCK_BYTES)
        )
        for text in texts
    ]
    assert phrase_counts(texts, models)[:, 0].tolist() == expected and expected[0] == 1


def test_identifies_short_held_out_texts_regardless_of_input_label(spark, languages):
    expected = [lang for lang in SYLLABLES for _ in range(50)]
    docs_df = documents(
        spark,
        [
            (n, generate_text(100 + n, 8, lang).upper(), "xx")
            for n, lang in enumerate(expected)
        ],
    )
    assert [
        row["lang_pred"]
        for row in collect_sorted_rows(identify_language(docs_df, languages))
    ] == expected
    assert sorted(language.label for language in languages) == sorted(SYLLABLES)


def test_handles_edge_cases_and_does_not_truncate_long_texts(spark, languages):
    mostly_spanish = f"{generate_text(1, 20_000)} {generate_text(1, 60_000, 'es')}"
    texts = [None, "", "12 + 3 ²", mostly_spanish, mostly_spanish, "совсем другой язык"]
    result = collect_sorted_rows(
        identify_language(
            with_conflicting_columns(make_documents(spark, texts), "score"), languages
        )
    )
    predictions = [(row["lang_pred"], row["score"]) for row in result]
    assert predictions[:3] == [("und", 0.0)] * 3
    assert (
        predictions[3] == predictions[4]
        and predictions[3][0] == "es"
        and 0.5 < predictions[3][1] <= 1
    )
    assert predictions[5][0] in SYLLABLES and predictions[5][1] < 0.05
    assert_clashing_columns_preserved(result)


def test_breaks_ties_alphabetically_and_returns_und_without_models(spark):
    tied_models = fit_language_models(
        documents(spark, [(1, "same words", "b"), (2, "same words", "a")])
    )
    for models, label in ((tied_models, "a"), ([], "und")):
        assert (
            collect_sorted_rows(
                identify_language(make_documents(spark, ["words"]), models)
            )[0]["lang_pred"]
            == label
        )
