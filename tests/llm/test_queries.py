"""Tests for the corpus queries and pipeline, run against complete data directories."""

import hashlib
from pathlib import Path
from random import Random
from zlib import crc32

import pytest

import corpus_pipeline
from tallyhouse.llm import queries
from tallyhouse.scratch import materialize
from tests.llm.support import (
    assert_clashing_columns_preserved,
    documents,
    replace_words,
    generate_text,
    collect_sorted_rows,
    with_conflicting_columns,
)
from tests.support import rows

BENCHMARK_ITEM = generate_text(500, 30)
# The password and email address are synthetic test data.
DOCUMENTS = [
    *(
        (n, generate_text(n, 150, lang), lang, "web")
        for n, lang in enumerate(["en", "de", "es"] * 8)
    ),
    (30, None, "en"),
    (31, "12345", "en"),
    (32, "совсем другой язык"),
    (33, generate_text(0, 150), "en"),
    (34, replace_words(generate_text(1, 150, "de"), [70]), "de"),
    (35, f"{generate_text(35, 80)} {BENCHMARK_ITEM}", "en"),
    (36, f"é password=hunter2hunter2 bo@example.com {generate_text(36, 80)}", "en"),
    (37, generate_text(37, 4_000, "es")),
]
SPANS_SCHEMA = "base_sha256 STRING, spans STRING"
# Expected columns after each query's ID column.
EXPECTED_SCHEMAS = {
    queries.secret_spans: f"n_assign LONG, n_access LONG, n_hex LONG, {SPANS_SCHEMA}",
    queries.personal_data_spans: f"n_email LONG, n_ip LONG, n_card LONG, n_phone LONG, {SPANS_SCHEMA}",
    queries.quality_scores: "content_score DOUBLE, metadata_score DOUBLE, score DOUBLE",
    queries.balanced_shards: """
        size LONG, text_crc32 LONG, law STRING, shard INT, slot LONG, grown_shard INT""",
    queries.fertility_verdicts: """
        n_words LONG, word_chars LONG, n_symbols LONG, n_dup_lines LONG, n_repeat_words LONG,
        base_failed BOOLEAN, kept BOOLEAN""",
    queries.packed_sequences: """
        piece INT, start LONG, length LONG, ids_crc32 LONG, sequence_id LONG, offset LONG""",
    queries.benchmark_contamination: "contaminated BOOLEAN, kept BOOLEAN",
    queries.near_duplicate_components: "n_shingles LONG, component_id LONG, kept BOOLEAN",
    queries.page_main_text: "url STRING, text STRING, n_chars LONG",
    queries.document_languages: "held_out BOOLEAN, lang_pred STRING, score DOUBLE",
}


def write_data_dir(spark, directory: Path, filled: bool) -> str:
    tables = {
        "documents": documents(spark, DOCUMENTS),
        "benchmark": spark.createDataFrame(
            [(1, BENCHMARK_ITEM)], "item_id BIGINT, text STRING"
        ),
        "labels": spark.createDataFrame(
            [(0, 1, 0)], "doc_id BIGINT, quality INT, toxic INT"
        ),
        "pages": spark.createDataFrame(
            [(1, None, None)], "page_id BIGINT, url STRING, html STRING"
        ),
    }
    for name, table in tables.items():
        table.filter(str(filled)).coalesce(1).write.parquet(
            str(directory / f"{name}.parquet")
        )
    return str(directory)


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory) -> str:
    return write_data_dir(spark, tmp_path_factory.mktemp("corpus"), filled=True)


@pytest.fixture(scope="module")
def empty_corpus(spark, tmp_path_factory) -> str:
    return write_data_dir(spark, tmp_path_factory.mktemp("empty_corpus"), filled=False)


@pytest.mark.parametrize(
    "query", [*EXPECTED_SCHEMAS, corpus_pipeline.run], ids=lambda query: query.__name__
)
def test_empty_input_returns_no_rows_with_expected_schema(spark, empty_corpus, query):
    result = query(spark, empty_corpus)
    expected = spark.createDataFrame(
        [], EXPECTED_SCHEMAS.get(query, EXPECTED_SCHEMAS[queries.packed_sequences])
    )
    assert (
        result.dtypes[1:][: len(expected.columns)] == expected.dtypes
        and rows(result) == []
    )


@pytest.mark.parametrize(
    "query, spans",
    [
        (queries.secret_spans, "assign:2:25"),
        (queries.personal_data_spans, "email:26:40"),
    ],
)
def test_span_reports_count_and_hash_spans_per_document(spark, corpus, query, spans):
    actual = rows(query(spark, corpus))
    assert len(actual) == len(DOCUMENTS)
    for doc_id, first_count, *other_counts, digest, serialized_spans in actual:
        assert serialized_spans == (spans if doc_id == 36 else "") and first_count == (
            doc_id == 36
        )
        assert digest == hashlib.sha256(
            serialized_spans.encode()
        ).hexdigest() and not any(other_counts)


def test_shards_include_text_checksums(spark, corpus):
    checksums = [
        row["text_crc32"]
        for row in collect_sorted_rows(queries.balanced_shards(spark, corpus))
    ]
    assert checksums == [crc32((row[1] or "").encode()) for row in DOCUMENTS]


def test_models_are_accurate_on_held_out_documents(spark, small_data):
    docs, labels = (
        spark.read.parquet(f"{small_data}/{name}.parquet")
        for name in ("documents", "labels")
    )
    language_rows = collect_sorted_rows(
        queries.document_languages(spark, small_data).join(docs, "doc_id")
    )
    assert all(
        row["held_out"] == (crc32(b"%d" % row["doc_id"]) % 3 == 1)
        for row in language_rows
    )
    correct = [
        row["lang_pred"] == row["lang"] for row in language_rows if row["held_out"]
    ]
    assert sum(correct) >= 0.98 * len(correct) > 0
    quality_rows = collect_sorted_rows(
        queries.quality_scores(spark, small_data).join(labels, "doc_id")
    )
    correct = [row["kept"] == row["quality"] for row in quality_rows if row["held_out"]]
    assert sum(correct) >= 0.95 * len(correct) > 0


def test_unknown_languages_in_a_known_script_are_dropped(spark, corpus):
    known = [
        (n, generate_text(n, 150, lang), lang)
        for n, lang in enumerate(["en", "de", "es"] * 20)
    ]
    mixed_text = " ".join(generate_text(61, 90, lang) for lang in ("en", "de", "es"))
    known += [(60, generate_text(60, 4)), (61, mixed_text)]
    # Synthetic samples: Finnish, Polish and random letters.
    unknown = [
        (
            70,
            "Huomenna aamulla lähdemme yhdessä järvelle kalastamaan, jos sää pysyy kauniina.",
        ),
        (
            71,
            "Jutro rano pojedziemy razem nad jezioro na ryby, o ile pogoda nadal bedzie dobra.",
        ),
        (72, "".join(Random(1).choices("abcdefghijklmnopqrstuvwxyz    ", k=400))),
    ]
    filtered_df = corpus_pipeline.keep_known_languages(
        spark, documents(spark, known + unknown), corpus
    )
    assert [row["doc_id"] for row in collect_sorted_rows(filtered_df)] == list(
        range(62)
    )


def test_each_stage_processes_previous_stage_output(spark, corpus):
    docs = with_conflicting_columns(
        documents(spark, [*DOCUMENTS, DOCUMENTS[5]]), "score", "spans", "similarity"
    )
    dropped_ids = []
    stages = dict(corpus_pipeline.PIPELINE_STAGES)
    pack = stages.pop("packing")
    for stage in stages.values():
        input_df, docs = docs, materialize(stage(spark, docs, corpus))
        assert docs.dtypes == input_df.dtypes
        dropped_ids.append(
            sorted(
                n
                for n, in rows(
                    input_df.select("doc_id").exceptAll(docs.select("doc_id"))
                )
            )
        )
    assert dropped_ids == [[30, 31, 32], [5, 33, 34], [35], []]
    *_, redacted, relabelled = output_rows = collect_sorted_rows(docs)
    assert redacted["text"].startswith("é [ASSIGN] bo@") and redacted["n_chars"] == len(
        redacted["text"]
    )
    assert relabelled["lang"] == "es"
    assert_clashing_columns_preserved(output_rows)
    packed_rows = collect_sorted_rows(pack(spark, docs, corpus))
    assert {row["doc_id"] for row in packed_rows} == {
        row["doc_id"] for row in output_rows
    }
    assert all(crc32(row["ids"]) == row["ids_crc32"] for row in packed_rows)
