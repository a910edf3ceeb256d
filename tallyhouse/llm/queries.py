"""Corpus operators exposed as ``(spark, data_dir)`` queries with production settings."""

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    floor,
    length,
    lit,
    log2,
    sha2,
    size,
)

from tallyhouse.llm import personal_data, secret_scan
from tallyhouse.llm.cotraining import cotrain_quality
from tallyhouse.llm.decontamination import flag_contamination
from tallyhouse.llm.fertility import (
    METRIC_RANGES,
    flag_fertility_outliers,
    measure_fertility,
)
from tallyhouse.llm.html_text import extract_main_text
from tallyhouse.llm.language_id import fit_language_models, identify_language
from tallyhouse.llm.near_duplicates import cluster_near_duplicates
from tallyhouse.llm.packing import pack_pieces, tokenize_into_pieces
from tallyhouse.llm.sharding import assign_shards
from tallyhouse.llm.spans import filter_pattern_spans, format_spans
from tallyhouse.operators.partitioning import repartition_small_scan
from tallyhouse.scratch import materialize

SHARDS = 16
SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT = 1


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet``, using all cores even if the table is a single split."""
    return repartition_small_scan(spark.read.parquet(f"{data_dir}/{name}.parquet"))


def vocabulary_file(name: str, folder: str | None = None) -> str:
    """Return the path to a public vocabulary file. ``folder`` defaults to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError("Pass the folder of the vocabularies, or set TOKENIZER_DIR.")
    return os.path.join(folder, name)


def tokenize_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenise documents into pieces that fit a sequence, each with a checksum of its token IDs."""
    vocab_path = vocabulary_file("word_bpe_49k.json", tokenizer_dir)
    pieces_df = tokenize_into_pieces(
        docs, vocab_path, SEQUENCE_TOKENS, END_OF_DOCUMENT, by_word=True
    )
    return pieces_df.withColumn("ids_crc32", crc32("ids"))


def is_held_out() -> Column:
    """Flag the third of documents held out to evaluate language identification accuracy."""
    bucket = crc32(col("doc_id").cast("string").cast("binary")) % 3
    return bucket.eqNullSafe(1)


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect passwords, keys and random tokens in each document."""
    docs = read_corpus_table(spark, data_dir, "documents")
    model = secret_scan.fit_secret_model(secret_scan.generate_training_samples(docs))
    return _summarise_spans(
        secret_scan.find_secrets(docs, model), secret_scan.PATTERN_KINDS
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect contact details, account numbers and names in each document."""
    docs = read_corpus_table(spark, data_dir, "documents")
    model = personal_data.fit_personal_data_model(
        personal_data.generate_training_examples(docs)
    )
    return _summarise_spans(
        personal_data.find_personal_data(docs, model), personal_data.PATTERN_KINDS
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality from its text and metadata (source, language and size)."""
    size_bucket = floor(2 * log2("n_chars"))
    return cotrain_quality(
        read_corpus_table(spark, data_dir, "documents"),
        spark.read.parquet(f"{data_dir}/labels.parquet"),
        metadata=["source", "lang", size_bucket],
    )


def fertility_verdicts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Flag documents that are short, repetitive or tokenisation outliers for their language."""
    metrics_df = measure_fertility(
        read_corpus_table(spark, data_dir, "documents").select(
            "doc_id", "lang", "text"
        ),
        vocabulary_file("piece_bpe_32k.model", tokenizer_dir),
        vocabulary_file("byte_bpe_multi_50k.tiktoken", tokenizer_dir),
    )
    flagged_df = flag_fertility_outliers(
        materialize(metrics_df.drop("text"), "fertility")
    )
    count_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    outlier_metrics = array_join("outside", ",").alias("outside")
    return flagged_df.select(
        "doc_id",
        *count_cols,
        "base_failed",
        "kept",
        "script",
        *METRIC_RANGES,
        outlier_metrics,
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain benchmark items and list the matching item IDs."""
    flagged_df = flag_contamination(
        read_corpus_table(spark, data_dir, "documents"),
        spark.read.parquet(f"{data_dir}/benchmark.parquet"),
    )
    is_clean = (~col("contaminated")).alias("kept")
    item_ids = array_join(col("item_ids").cast("array<string>"), ",").alias("items")
    return flagged_df.select("doc_id", "contaminated", is_clean, "similarity", item_ids)


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose five-word shingle similarity is at least 0.75."""
    return cluster_near_duplicates(read_corpus_table(spark, data_dir, "documents"))


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents, ordered by ID, to 16 shards of roughly equal byte size."""
    return assign_shards(
        read_corpus_table(spark, data_dir, "documents"), SHARDS
    ).select(
        "doc_id",
        "size",
        crc32(coalesce("text", lit("")).cast("binary")).alias("text_crc32"),
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all document pieces into training sequences of at most 4096 tokens."""
    pieces_df = tokenize_documents(
        read_corpus_table(spark, data_dir, "documents"), tokenizer_dir
    )
    return pack_pieces(pieces_df.drop("ids"), SEQUENCE_TOKENS)


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    pages_df = extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    return pages_df.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language after training on the two thirds not held out."""
    docs = read_corpus_table(spark, data_dir, "documents")
    predictions_df = identify_language(
        docs, fit_language_models(docs.filter(~is_held_out()))
    )
    return predictions_df.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score"
    )


def _summarise_spans(spans_df: DataFrame, kinds: Sequence[str]) -> DataFrame:
    """Count and hash each document's regex-matched spans, and serialise all of its spans."""
    spans = col("spans")
    return spans_df.select(
        "doc_id",
        *(
            size(filter_pattern_spans(spans, kind)).cast("long").alias(f"n_{kind}")
            for kind in kinds
        ),
        sha2(format_spans(filter_pattern_spans(spans)), 256).alias("base_sha256"),
        format_spans(spans).alias("spans"),
    )
