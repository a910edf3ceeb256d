"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
stages except the last preserve the input columns, regardless of their names. Empty input produces
empty output at every stage, and texts are never truncated.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, size, when

from tallyhouse.llm.columns import nest_row, unnest_row
from tallyhouse.llm.decontamination import flag_contamination
from tallyhouse.llm.language_id import (
    fit_language_models,
    fit_phrase_limits,
    identify_language,
)
from tallyhouse.llm.near_duplicates import drop_near_duplicates, cluster_near_duplicates
from tallyhouse.llm.packing import pack_pieces
from tallyhouse.llm.queries import (
    SEQUENCE_TOKENS,
    tokenize_documents,
    is_held_out,
    read_corpus_table,
)
from tallyhouse.llm.secret_scan import (
    generate_training_samples,
    find_secrets,
    fit_secret_model,
)
from tallyhouse.scratch import materialize

MIN_LANGUAGE_SCORE = 0.2

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or matches no language in the corpus.

    Each language's match threshold is calibrated on its held-out documents. A null ``lang`` is
    filled with the predicted language. If no language model can be trained, only texts without
    letters are dropped.
    """
    language_models = fit_language_models(docs.filter(~is_held_out()))
    if not language_models:
        return docs.filter(col("text").rlike(r"\p{L}"))
    limits = fit_phrase_limits(docs.filter(is_held_out()), language_models)
    predictions_df = identify_language(
        nest_row(docs, text=col("text")), language_models, phrase_limits=limits
    )
    identified_df = predictions_df.filter(col("score") >= MIN_LANGUAGE_SCORE)
    labelled_row = col("row").withField("lang", coalesce("row.lang", "lang_pred"))
    return unnest_row(identified_df.withColumn("row", labelled_row))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the lowest ID per cluster and texts with no words."""
    return drop_near_duplicates(docs, cluster_near_duplicates(docs))


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the benchmark in ``sf_dir``. Null texts are kept."""
    benchmark_df = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    flagged_df = flag_contamination(nest_row(docs, text=col("text")), benchmark_df)
    return unnest_row(flagged_df.filter(~col("contaminated")))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact detected secrets and recompute ``n_chars`` for the modified texts."""
    model = fit_secret_model(generate_training_samples(docs))
    scanned_df = find_secrets(nest_row(docs, text=col("text")), model)
    n_chars = when(size("spans") > 0, length("redacted")).otherwise(col("row.n_chars"))
    redacted_row = (
        col("row").withField("text", col("redacted")).withField("n_chars", n_chars)
    )
    return unnest_row(scanned_df.withColumn("row", redacted_row))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document chunk with its token IDs and its position in a packed sequence."""
    packed_df = pack_pieces(tokenize_documents(docs), SEQUENCE_TOKENS)
    return packed_df.select(*packed_df.drop("ids").columns, "ids")


PIPELINE_STAGES: list[tuple[str, Stage]] = [
    ("language_id", keep_known_languages),
    ("near_dedup", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("secret_scan", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in PIPELINE_STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
