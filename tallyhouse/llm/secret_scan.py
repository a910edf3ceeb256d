"""Detect secrets with regex patterns and two character-level Markov models.

The patterns match secrets with a known format. Every other long token is scored by the
log-likelihood ratio between second-order models of random strings and ordinary identifiers.
"""

import re
import string
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    base64,
    col,
    concat,
    concat_ws,
    crc32,
    date_from_unix_date,
    explode,
    initcap,
    inline,
    left,
    length,
    lit,
    lower,
    pmod,
    regexp_extract_all,
    regexp_replace,
    replace,
    right,
    sequence,
    sha2,
    split,
    struct,
    substring,
    substring_index,
    translate,
    unhex,
    upper,
    xxhash64,
)

from tallyhouse.llm.columns import readable
from tallyhouse.llm.sampling import sample_texts
from tallyhouse.llm.spans import Span, merge_learned_spans, with_spans

PATTERN_KINDS = ("assign", "access", "hex")
LEARNED_KIND = "random"

_ASSIGNMENT_PATTERN_TEXT = (
    r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
)
_ASSIGNMENT_PATTERN = re.compile(_ASSIGNMENT_PATTERN_TEXT, re.IGNORECASE | re.ASCII)
_AWS_ACCESS_KEY_PATTERN = re.compile(r"AKIA[A-Z0-9]{12,}")
_HEX_PATTERN = re.compile(r"[0-9a-f]{32,}")
_TOKEN_PATTERN = re.compile(r"([A-Za-z0-9+/_-]{16,})={0,2}")
_MIN_VALUE_LENGTH = 8
_MIN_DISTINCT_CHARS = 7

# The models' alphabet, grouped by character class. "^" pads the start of a token.
_CHAR_CLASSES = (
    "^",
    "aeiou",
    "bcdfghjklmnpqrstvwxyz",
    "AEIOU",
    "BCDFGHJKLMNPQRSTVWXYZ",
    string.digits,
    "+/_-",
)
_ALPHABET = "".join(_CHAR_CLASSES)
_CHAR_TO_INDEX = bytes.maketrans(_ALPHABET.encode(), bytes(range(len(_ALPHABET))))
# The character class model's pseudocount per context, and its minimum interpolation weight, which
# accounts for word types missing from the training samples.
_PRIOR_COUNT = 20
_CLASS_SHARE = 0.3

# Common words in source code identifiers.
_CODE_WORDS = """
    abstract access account adapter add application array async attribute authentication backup
    buffer build button cache callback change check class client column component config connection
    context controller copy count create current data default delete directory display document
    download element engine error event exception execute factory field file filter find format
    function get graph group handler helper http image import index input instance interface item
    java job json key label layout length library link list load lock manager map max message method
    model module name network next node number object option output package parser path policy
    property provider proxy public query queue read request response result schema server service
    session set size source start state stream string support system table target task test text
    thread time type update user utils validation value version view window work write zone
""".split()


@dataclass(frozen=True)
class SecretModel:
    """log2 P(c | a, b) of random strings minus that of identifiers, for all characters a, b, c."""

    log_ratios: np.ndarray

    def bits_per_character(self, token: str) -> float:
        """Return a token's mean log-likelihood ratio. Positive values suggest a random string."""
        codes = np.frombuffer(f"^^{token}".encode().translate(_CHAR_TO_INDEX), np.uint8)
        return float(self.log_ratios[codes[:-2], codes[1:-1], codes[2:]].mean())


def fit_secret_model(samples: DataFrame) -> SecretModel:
    """Train both Markov models on any number of ``sample`` and ``is_secret`` rows.

    Trigrams are counted in Spark, so the alphabet size bounds the data collected to the driver.
    Non-token characters and rows with nulls are ignored. A model trained on no samples detects
    nothing.
    """
    token = concat(lit("^^"), regexp_replace("sample", "[^A-Za-z0-9+/_-]", ""))
    trigram_counts = (
        samples.dropna(subset=["sample", "is_secret"])
        .select("is_secret", token.alias("token"))
        .filter(length("token") > 2)
        .withColumn("at", explode(sequence(lit(1), length("token") - 2)))
        .groupBy(
            col("is_secret").cast("int"), substring("token", "at", 3).alias("trigram")
        )
        .count()
        .toArrow()
    )
    trigrams = (
        "".join(trigram_counts["trigram"].to_pylist())
        .encode()
        .translate(_CHAR_TO_INDEX)
    )
    counts = np.zeros((2, *[len(_ALPHABET)] * 3))
    indices = (
        trigram_counts["is_secret"].to_numpy(),
        *np.frombuffer(trigrams, np.uint8).reshape(-1, 3).T,
    )
    counts[indices] = trigram_counts["count"].to_numpy()
    return SecretModel(
        np.log2(
            _smooth_trigram_counts(counts[1]) / _smooth_trigram_counts(counts[0])
        ).astype(np.float32)
    )


def generate_training_samples(
    docs: DataFrame,
    sample_documents: int = 2_000,
    phrases: int = 10_000,
    text_col: str = "text",
) -> DataFrame:
    """Generate synthetic training samples from a corpus when no labelled data is available.

    Samples up to ``phrases`` three-word phrases from up to ``sample_documents`` texts, and builds
    another ``phrases`` from common source code words. Each phrase is formatted in common naming
    styles to produce identifiers, and its hash in common key encodings to produce random strings.
    """
    texts_df = docs.select(lit("").alias("label"), readable(text_col).alias("text"))
    matches = regexp_extract_all(
        "text", lit(r"\b[A-Za-z]{1,40}(?: [A-Za-z]{1,40}){2}\b"), 0
    )
    phrases_df = sample_texts(texts_df, sample_documents).select(
        explode(matches).alias("phrase")
    )
    prose_df = phrases_df.select(lower("phrase").alias("phrase")).distinct()
    prose_df = prose_df.orderBy(xxhash64("phrase")).limit(phrases)
    word_indices = (
        pmod(F.hash("id", lit(pos)), lit(len(_CODE_WORDS))) for pos in range(3)
    )
    vocabulary = split(lit(" ".join(_CODE_WORDS)), " ")
    code_df = docs.sparkSession.range(phrases).select(
        concat_ws(" ", *(vocabulary[i] for i in word_indices))
    )
    sample_structs = [
        struct(variant.alias("sample"), lit(is_secret).alias("is_secret"))
        for is_secret, generate in (
            (False, _generate_identifier_variants),
            (True, _generate_synthetic_keys),
        )
        for variant in generate(col("phrase"))
    ]
    return prose_df.union(code_df).select(inline(array(*sample_structs)))


def find_secrets(
    docs: DataFrame, model: SecretModel, min_bits: float = 0.4, text_col: str = "text"
) -> DataFrame:
    """Add secret ``spans``, sorted by start offset and kind, and the ``redacted`` text.

    The patterns match values of at least 8 characters assigned to a name like ``password``, AWS
    access key IDs, and runs of at least 32 hexadecimal digits. Their matches are always kept and
    may overlap. Any token of at least 16 characters that they do not cover is added as ``random``
    if it scores at least ``min_bits`` per character, unless it has no letters or very few distinct
    characters.

    Null or empty text has no spans and is left unchanged. Long texts are scanned in full in linear
    time, duplicate rows get identical results, and empty input returns no rows.
    """
    kind_order = (*PATTERN_KINDS, LEARNED_KIND)

    def is_random(token: str) -> bool:
        is_candidate = (
            len(set(token)) >= _MIN_DISTINCT_CHARS and token.lower() != token.upper()
        )
        return is_candidate and model.bits_per_character(token) >= min_bits

    def find_spans(text: str) -> list[Span]:
        assignments = (
            m.span()
            for m in _ASSIGNMENT_PATTERN.finditer(text)
            if len(m[2]) >= _MIN_VALUE_LENGTH
        )
        pattern_spans = [Span("assign", *bounds) for bounds in assignments]
        learned_spans = []
        for token in _TOKEN_PATTERN.finditer(text):
            for kind, pattern in (
                ("access", _AWS_ACCESS_KEY_PATTERN),
                ("hex", _HEX_PATTERN),
            ):
                pattern_spans += [
                    Span(kind, *m.span()) for m in pattern.finditer(text, *token.span())
                ]
            if is_random(token[1]):
                learned_spans.append(Span(LEARNED_KIND, *token.span(), learned=True))
        spans = merge_learned_spans(pattern_spans, learned_spans)
        return sorted(spans, key=lambda span: (span.start, kind_order.index(span.kind)))

    prefilter_pattern = f"{_TOKEN_PATTERN.pattern}|(?i:{_ASSIGNMENT_PATTERN_TEXT})"
    return with_spans(
        docs, text_col, prefilter_pattern, lambda texts: map(find_spans, texts)
    )


def _smooth_trigram_counts(counts: np.ndarray) -> np.ndarray:
    """Estimate P(c | a, b), backing off to a trigram model of character classes."""
    sizes = np.array([len(members) for members in _CHAR_CLASSES])
    class_ids = np.repeat(np.arange(len(sizes)), sizes)
    by_class = counts
    for axis in range(3):
        by_class = np.add.reduceat(by_class, np.cumsum(sizes) - sizes, axis)
    by_class = (
        (by_class + sizes) / (by_class + sizes).sum(axis=2, keepdims=True) / sizes
    )
    backoff_probs = by_class[np.ix_(class_ids, class_ids, class_ids)]
    context_counts = counts.sum(axis=2, keepdims=True)
    trigram_probs = (counts + _PRIOR_COUNT * backoff_probs) / (
        context_counts + _PRIOR_COUNT
    )
    return (1 - _CLASS_SHARE) * trigram_probs + _CLASS_SHARE * backoff_probs


def _generate_identifier_variants(phrase: Column) -> list[Column]:
    def join_words(words: Column, separator: str) -> Column:
        return replace(words, lit(" "), lit(separator))

    pascal_case = join_words(initcap(phrase), "")
    number = left(crc32(phrase).cast("string"), pmod(F.hash(phrase), lit(4)) + 1)
    first = substring_index(phrase, " ", 1)
    rest = substring_index(phrase, " ", -2)
    numbered_phrase = concat_ws(" ", first, number, rest)
    date = date_from_unix_date(pmod(F.hash(phrase), lit(30_000))).cast("string")
    return [
        concat_ws("-", first, date),
        concat(date, lit("T"), right(date, lit(8))),
        *(join_words(phrase, separator) for separator in ("", "_", "-", "/")),
        *(join_words(upper(phrase), separator) for separator in ("", "_")),
        concat(first, join_words(initcap(rest), "")),
        concat(pascal_case, number),
        join_words(initcap(phrase), "-"),
        join_words(initcap(numbered_phrase), ""),
        join_words(concat_ws(" ", numbered_phrase, number), "_"),
    ]


def _generate_synthetic_keys(seed: Column) -> list[Column]:
    hex_digest = sha2(seed, 384)
    base64_digest = base64(unhex(hex_digest))
    return [
        left(hex_digest, lit(24)),
        upper(right(hex_digest, lit(24))),
        left(base64_digest, lit(32)),
        translate(right(base64_digest, lit(32)), "+/", "-_"),
        regexp_replace(base64_digest, "[^A-Z0-9]", ""),
        regexp_replace(base64_digest, "[^a-z0-9]", ""),
    ]
