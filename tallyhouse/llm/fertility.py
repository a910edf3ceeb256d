"""Quality filters based on tokenizer fertility: how well public tokenizers compress a text.

Prose has few tokens per character, hardly any byte-fallback tokens, and high token entropy. Typical
values differ by language and script, so the accepted ranges are learned from the whole corpus.
"""

import math
from base64 import b64decode
from dataclasses import dataclass
from functools import reduce
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    coalesce,
    collect_list,
    concat,
    create_map,
    explode,
    greatest,
    lit,
    map_from_entries,
    percentile,
    regexp_count,
    size,
    split,
    struct,
    when,
)

from tallyhouse.llm.columns import (
    Kernel,
    nest_row,
    readable,
    unnest_row,
    with_text_columns,
)
from tallyhouse.llm.tokenizing import WordTokenCache, pack_token_ids
from tallyhouse.llm.words import RaggedArray, WordBatch
from tallyhouse.operators.partitioning import broadcast_if_small
from tallyhouse.scratch import materialize

# Unicode scripts. A word takes the script of its first letter, and a text its most common one.
SCRIPTS = tuple(
    "Latin Cyrillic Greek Arabic Hebrew Devanagari Bengali Tamil Thai Hangul Han Hiragana".split()
)
OTHER_SCRIPT = "Other"
REPEAT_WINDOW = 8

# Pre-tokenisation pattern for byte-level BPE vocabularies.
_BPE_SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# The token entropy of prose stops following the logarithm of its length at about this many tokens.
_ENTROPY_SATURATION_TOKENS = 256
_METRICS_SCHEMA = """
    n_words BIGINT, word_chars BIGINT, n_repeat_words BIGINT, script STRING, chars_per_piece DOUBLE,
    chars_per_token DOUBLE, fallback_share DOUBLE, token_entropy DOUBLE"""


@dataclass(frozen=True)
class MetricRange:
    """Settings for the accepted range of one metric.

    A learned range extends at least ``margin`` beyond the quartiles. With too few documents to
    learn from, the fallback is ``usual`` for Latin and ``Other``, and ``widest`` for the remaining
    scripts.
    """

    margin: float
    usual: tuple[float, float]
    widest: tuple[float, float]
    open_above: bool = False


METRIC_RANGES = {
    "chars_per_piece": MetricRange(0.5, usual=(1.4, 8.0), widest=(0.2, 8.0)),
    "chars_per_token": MetricRange(0.5, usual=(1.4, 8.0), widest=(0.2, 8.0)),
    "fallback_share": MetricRange(0.05, usual=(0.0, 0.15), widest=(0.0, 1.0)),
    "token_entropy": MetricRange(
        0.15, usual=(0.55, 2.0), widest=(0.4, 2.0), open_above=True
    ),
}


def measure_fertility(
    docs: DataFrame, piece_model_file: str, byte_ranks_file: str, text: str = "text"
) -> DataFrame:
    """Add counts and tokenizer metrics for each full text. Words are split on ASCII whitespace.

    The counts are ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (non-blank lines
    that duplicate an earlier one) and ``n_repeat_words`` (words in a repeated 8-gram).

    ``chars_per_piece`` and ``fallback_share`` come from a SentencePiece model with byte fallback.
    ``chars_per_token`` and ``token_entropy`` come from a byte-level BPE vocabulary; the entropy is
    normalised by its maximum for the token count, capped at 256 tokens. Each word is tokenised as
    if preceded by a space. ``script`` is the dominant script.

    A null, empty or blank text gets zero for every metric, and script ``Other``. Duplicate rows get
    equal results, a tie between scripts goes to the one listed first, and empty input returns no
    rows.
    """
    piece_model = Path(piece_model_file).read_bytes()
    byte_ranks = Path(byte_ranks_file).read_bytes()

    def build_kernel() -> Kernel:
        sp = sentencepiece.SentencePieceProcessor(model_proto=piece_model)
        is_fallback = np.array([sp.is_byte(piece_id) for piece_id in range(len(sp))])
        ranks = {
            b64decode(key): int(rank)
            for key, rank in map(bytes.split, byte_ranks.splitlines())
        }
        bpe = tiktoken.Encoding(
            "ranks",
            pat_str=_BPE_SPLIT_PATTERN,
            mergeable_ranks=ranks,
            special_tokens={},
        )
        piece_cache = WordTokenCache(
            lambda word: pack_token_ids(sp.encode(word, num_threads=1))
        )
        token_cache = WordTokenCache(
            lambda word: pack_token_ids(bpe.encode_ordinary(f" {word}"))
        )

        def compute_metrics(texts: pa.Array) -> tuple:
            words = WordBatch(texts)
            char_counts = words.total(pc.utf8_length(words.vocabulary))
            piece_ids = piece_cache.of_texts(words)
            token_ids = token_cache.of_texts(words)
            piece_counts = np.maximum(piece_ids.sizes(), 1)
            return (
                words.ids.sizes(),
                char_counts,
                words.repeated(REPEAT_WINDOW),
                _dominant_script(words),
                char_counts / piece_counts,
                char_counts / np.maximum(token_ids.sizes(), 1),
                piece_ids.total(is_fallback[piece_ids.values]) / piece_counts,
                _normalised_entropy(token_ids),
            )

        return compute_metrics

    lines = F.filter(
        split(readable(text), "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")
    )
    counts = {
        "n_symbols": regexp_count(readable(text), lit("[#*$%&|<>]")).cast("long"),
        "n_dup_lines": (size(lines) - size(array_distinct(lines))).cast("long"),
    }
    return with_text_columns(docs, text, _METRICS_SCHEMA, build_kernel).withColumns(
        counts
    )


def flag_fertility_outliers(
    metrics_df: DataFrame,
    iqr_multiplier: float = 3.0,
    min_group_size: int = 50,
    min_words: int = 20,
    max_repeat_percent: int = 30,
    lang: str = "lang",
) -> DataFrame:
    """Add ``base_failed``, ``outside`` (the names of out-of-range metrics), and ``kept``.

    ``metrics_df`` comes from ``measure_fertility`` and is read twice, so materialize it first. A
    text fails the base rules if it is too short or too repetitive. The ranges are fitted on the
    remaining texts and extend ``iqr_multiplier`` interquartile ranges beyond the quartiles (Tukey's
    far-out fences). A text is checked against the ranges for its language, or for its script if its
    language is null or has fewer than ``min_group_size`` such texts, or against the defaults in
    ``METRIC_RANGES`` if its script also has too few. Bounds are inclusive. Duplicate rows all
    count, and get equal results.
    """
    base_failed = (F.col("n_words") < min_words) | (
        100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words")
    )
    df = nest_row(
        metrics_df,
        base_failed=base_failed,
        language=concat(lit("language "), F.col(lang)),
        script=concat(lit("script "), "script"),
    )
    ranges_df = materialize(
        _fit_metric_ranges(
            df.filter("NOT base_failed"), iqr_multiplier, min_group_size
        ),
        "bands",
    )
    ranges_df = broadcast_if_small(ranges_df, ranges_df.count())
    for level in ("language", "script"):
        df = df.join(ranges_df.toDF(level, f"{level}_bands"), level, "left")
    outlier_metrics = (
        when(_is_out_of_range(name, spec), name) for name, spec in METRIC_RANGES.items()
    )
    flagged_df = df.withColumn("outside", array_compact(array(*outlier_metrics)))
    flagged_df = flagged_df.withColumn(
        "kept", ~F.col("base_failed") & (size("outside") == 0)
    )
    return unnest_row(flagged_df, "base_failed", "kept", "outside")


def _fit_metric_ranges(
    df: DataFrame, iqr_multiplier: float, min_group_size: int
) -> DataFrame:
    """Fit a map of ranges per large enough ``group``, from exact histograms of bin width 0.001."""
    metric_map = create_map(
        *(col for name in METRIC_RANGES for col in (lit(name), F.col("row")[name]))
    )
    histogram = (
        df.select(explode(array("language", "script")).alias("group"), "row")
        .select("group", explode(metric_map).alias("measure", "value"))
        .groupBy("group", "measure", F.round("value", 3).alias("value"))
        .count()
    )
    quartiles = histogram.groupBy("group", "measure").agg(
        percentile("value", [0.25, 0.75], F.col("count")).alias("quartiles"),
        F.sum("count").alias("documents"),
    )
    q1 = F.col("quartiles")[0]
    q3 = F.col("quartiles")[1]
    min_margins = (
        when(F.col("measure") == name, spec.margin)
        for name, spec in METRIC_RANGES.items()
    )
    margin = reduce(greatest, min_margins, iqr_multiplier * (q3 - q1))
    entry = struct("measure", array(q1 - margin, q3 + margin))
    eligible_df = quartiles.filter(
        F.col("group").isNotNull() & (F.col("documents") >= min_group_size)
    )
    return eligible_df.groupBy("group").agg(
        map_from_entries(collect_list(entry)).alias("bands")
    )


def _is_out_of_range(metric: str, spec: MetricRange) -> Column:
    is_known_non_latin = F.col("row.script").isin(*SCRIPTS[1:])
    default_bounds = when(is_known_non_latin, lit(list(spec.widest))).otherwise(
        lit(list(spec.usual))
    )
    bounds = coalesce(
        F.col("language_bands")[metric], F.col("script_bands")[metric], default_bounds
    )
    return ~F.col("row")[metric].between(
        bounds[0], math.inf if spec.open_above else bounds[1]
    )


def _dominant_script(words: WordBatch) -> np.ndarray:
    def count_words(letter_pattern: str) -> np.ndarray:
        first_letter_matches = pc.match_substring_regex(
            words.vocabulary, rf"^\PL*{letter_pattern}"
        )
        return words.total(first_letter_matches)

    remaining, counts = count_words(r"\pL"), []
    for script in SCRIPTS:
        counts.append(count_words(rf"\p{{{script}}}") if remaining.any() else remaining)
        remaining = np.maximum(remaining - counts[-1], 0)
    # The 0.5 floor makes a text without letters resolve to "Other".
    dominant = np.argmax([*counts, np.maximum(remaining, 0.5)], axis=0)
    return np.array([*SCRIPTS, OTHER_SCRIPT])[dominant]


def _normalised_entropy(tokens: RaggedArray) -> np.ndarray:
    n_tokens = tokens.sizes()
    doc_token_keys, counts = np.unique(
        tokens.owners() << 32 | tokens.values, return_counts=True
    )
    probs = counts / n_tokens[doc_token_keys >> 32]
    entropy = np.bincount(doc_token_keys >> 32, -probs * np.log2(probs), len(n_tokens))
    return entropy / np.log2(np.clip(n_tokens, 2, _ENTROPY_SATURATION_TOKENS))
