"""Detect personal data with regex patterns and a semi-Markov conditional random field (CRF).

The patterns match email addresses, IP addresses, card numbers and international phone numbers. The
CRF scores whole candidate spans and predicts boundaries and entity kinds jointly, so it also
detects names, street addresses, national numbers and obfuscated email addresses.
"""

import re
import sys
from bisect import bisect_left
from collections.abc import Callable, Iterator, Sequence
from random import Random

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    arrays_zip,
    col,
    collect_list,
    inline,
    lit,
    pmod,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.llm.columns import readable
from tallyhouse.llm.personal_examples import ENTITY_KINDS, passes_luhn, inject_entities
from tallyhouse.llm.sampling import sample_texts
from tallyhouse.llm.semi_crf import Segment, SemiCrf
from tallyhouse.llm.span_features import MAX_TOKENS, TITLES, TOKEN_PATTERN, TokenBatch
from tallyhouse.llm.spans import SPANS_TYPE, Span, merge_learned_spans, with_spans

PATTERN_KINDS = ("email", "ip", "card", "phone")
LEARNED_KINDS = ENTITY_KINDS

# The lookbehinds only prevent a failed search from restarting within the same run of characters.
_EMAIL_PATTERN = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_EMAIL_AT_BOUNDARY_PATTERN = re.compile(
    r"(?<![A-Za-z0-9._%+-])" + _EMAIL_PATTERN.pattern
)
_IP_PATTERN = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD_PATTERN = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NON_DIGIT_PATTERN = re.compile(r"[^0-9]+")


def _build_char_class(predicate: Callable[[str], bool]) -> str:
    """Return character class ranges matching ``predicate``, equivalent in ``re`` and RE2."""
    mask = bytes(map(predicate, map(chr, range(sys.maxunicode + 1))))
    return "".join(
        f"{run.start():c}-{run.end() - 1:c}" for run in re.finditer(b"\1+", mask)
    )


# Every entity kind contains an anchor: a digit, a literal or obfuscated at sign, or a capitalised
# word following another capitalised word or a title. The CRF runs on the context window around each
# anchor. Digits, letters and whitespace cover all Unicode scripts, as in feature extraction.
_CAPITAL = _build_char_class(str.isupper)
_SMALL = _build_char_class(str.islower)
_DIGIT = _build_char_class(str.isdigit)
_SPACE = _build_char_class(str.isspace)
_ANCHOR_PATTERN = re.compile(
    rf"[{_DIGIT}@]|[\[(][{_SPACE}]*(?i:at)[{_SPACE}]*[\])]|[{_SPACE}](?i:dot)[{_SPACE}]"
    rf"|[{_CAPITAL}](?:[{_SMALL}]*|\.)[{_SPACE}]+[{_CAPITAL}]"
    rf"|(?:{'|'.join(TITLES)})[{_SPACE}]*\.[{_SPACE}]*[{_CAPITAL}]"
)
# Covers the longest entity plus the neighbouring tokens used by its features.
_CONTEXT_TOKENS = MAX_TOKENS + 2
_EXAMPLES_SCHEMA = f"text STRING, spans {SPANS_TYPE}"
_FALLBACK_WORDS = (
    "please send the report to our office before noon and keep a copy".split()
)


def generate_training_examples(
    docs: DataFrame,
    num_examples: int = 6_000,
    sample_documents: int = 1_000,
    text_col: str = "text",
) -> DataFrame:
    """Generate synthetic training examples from a corpus when no labelled data is available.

    Each example takes a few words from one of at most ``sample_documents`` texts and injects
    synthetic entities and hard negatives. Words that may be real personal data are excluded. An
    empty corpus falls back to a fixed sentence.
    """
    schema = to_arrow_schema(StructType.fromDDL(_EXAMPLES_SCHEMA))

    def generate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            examples = []
            for row in batch.to_pylist():
                words = [
                    word
                    for word in (row["text"] or "").split()
                    if not _ANCHOR_PATTERN.search(word)
                ]
                words = [word for word in words if len(word) <= 30] or _FALLBACK_WORDS
                for rng in map(Random, row["seeds"]):
                    start = rng.randrange(len(words))
                    example = inject_entities(
                        words[start : start + rng.randint(2, 10)], rng
                    )
                    examples.append(dict(zip(schema.names, example)))
            yield pa.RecordBatch.from_pylist(examples, schema)

    texts_df = docs.select(lit("").alias("label"), readable(text_col).alias("text"))
    rank = (col("id") % sample_documents + 1).alias("rank")
    seeds_df = (
        docs.sparkSession.range(num_examples)
        .groupBy(rank)
        .agg(collect_list("id").alias("seeds"))
    )
    sources_df = seeds_df.join(sample_texts(texts_df, sample_documents), "rank", "left")
    return sources_df.select("text", "seeds").mapInArrow(
        generate_batches, _EXAMPLES_SCHEMA
    )


def fit_personal_data_model(
    examples: DataFrame, num_shards: int = 3, epochs: int = 3
) -> SemiCrf:
    """Train a CRF on short ``text`` rows annotated with ``spans`` of ``LEARNED_KINDS``.

    Each shard trains a CRF in a separate task, and the weights are averaged (Mann et al., 2009).
    Increase ``num_shards`` for larger training sets. Spans are ignored if they have another kind,
    exceed ``MAX_TOKENS`` tokens or overlap an earlier span. A model trained on no examples detects
    nothing.
    """
    num_labels = len(LEARNED_KINDS) + 1

    def train_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("text")
        tokens = TokenBatch(shard["text"].to_pylist())
        entities = [
            _spans_to_segments(tokens, *item)
            for item in enumerate(shard["spans"].to_pylist())
        ]
        crf = SemiCrf.untrained(num_labels)
        crf.fit(tokens, entities, epochs)
        indices = np.flatnonzero(crf.weights)
        columns = {"places": [indices], "weights": [crf.weights.flat[indices]]}
        return pa.table(columns | {"examples": [len(shard)]})

    sharded_df = examples.select(readable("text").alias("text"), "spans")
    sharded_df = sharded_df.withColumn("shard", pmod(xxhash64("text"), lit(num_shards)))
    by_shard = sharded_df.repartition(4 * num_shards, "shard").groupBy("shard")
    schema = "places ARRAY<BIGINT>, weights ARRAY<FLOAT>, examples BIGINT"
    weights_df = by_shard.applyInArrow(train_shard, schema).select(
        inline(arrays_zip(array_append("places", -1), array_append("weights", 1.0))),
        "examples",
    )
    by_index = weights_df.toDF("place", "weight", "examples").groupBy("place")
    totals = (
        by_index.agg(F.sum(col("weight") * col("examples"))).toArrow().sort_by("place")
    )
    indices, weights = (column.to_numpy() for column in totals.columns)
    model = SemiCrf.untrained(num_labels)
    model.weights.flat[indices[1:]] = weights[1:] / weights[:1]
    return model


def find_personal_data(
    docs: DataFrame, model: SemiCrf, text_col: str = "text"
) -> DataFrame:
    """Add personal data ``spans``, sorted by kind and start offset, and the ``redacted`` text.

    Regex matches are always kept and may overlap. Model predictions are added where they cover
    additional text, and use separate kinds so the two sources can be distinguished.

    Null or empty text has no spans and is left unchanged. Long texts are scanned in full in linear
    time, duplicate rows get identical results, and empty input returns no rows.
    """
    kind_order = (*PATTERN_KINDS, *LEARNED_KINDS)

    def find_spans(texts: list[str]) -> Iterator[list[Span]]:
        for text, learned_spans in zip(texts, predict_spans(texts, model), strict=True):
            spans = merge_learned_spans(list(_find_pattern_spans(text)), learned_spans)
            yield sorted(
                spans, key=lambda span: (kind_order.index(span.kind), span.start)
            )

    return with_spans(docs, text_col, _ANCHOR_PATTERN.pattern, find_spans)


def predict_spans(texts: Sequence[str], model: SemiCrf) -> list[list[Span]]:
    """Predict entity spans for each text using only the model."""
    regions = [
        (text_idx, *bounds)
        for text_idx, text in enumerate(texts)
        for bounds in _find_candidate_regions(text)
    ]
    tokens = TokenBatch(
        [texts[text_idx][start:end] for text_idx, start, end in regions]
    )
    predictions: list[list[Span]] = [[] for _ in texts]
    decoded = zip(regions, tokens.firsts, model.best_segments(tokens), strict=True)
    for (text_idx, char_offset, _), token_offset, segments in decoded:
        for first, length, label in segments:
            start, end = (
                tokens.starts[token_offset + first],
                tokens.ends[token_offset + first + length - 1],
            )
            kind = LEARNED_KINDS[label - 1]
            predictions[text_idx].append(
                Span(
                    kind, char_offset + int(start), char_offset + int(end), learned=True
                )
            )
    return predictions


def _find_pattern_spans(text: str) -> Iterator[Span]:
    pos = 0 if "@" in text else len(text)
    while match := _EMAIL_PATTERN.match(text, pos) or _EMAIL_AT_BOUNDARY_PATTERN.search(
        text, pos
    ):
        pos = match.end()
        yield Span("email", *match.span())
    for match in _IP_PATTERN.finditer(text):
        if all(int(octet.lstrip("0")[:4] or 0) <= 255 for octet in match[0].split(".")):
            yield Span("ip", *match.span())
    for match in _CARD_PATTERN.finditer(text):
        digits = _NON_DIGIT_PATTERN.sub("", match[0])
        if 13 <= len(digits) <= 19 and passes_luhn(digits):
            yield Span("card", *match.span())
    for match in _PHONE_PATTERN.finditer(text):
        if 9 <= len(_NON_DIGIT_PATTERN.sub("", match[0])) <= 15:
            yield Span("phone", *match.span())


def _find_candidate_regions(text: str) -> list[list[int]]:
    """Return token-aligned windows around anchors, merging adjacent or overlapping windows."""
    bounds = [*(token.start() for token in TOKEN_PATTERN.finditer(text)), len(text)]
    regions: list[list[int]] = []
    for anchor in _ANCHOR_PATTERN.finditer(text):
        start = bounds[max(bisect_left(bounds, anchor.start()) - _CONTEXT_TOKENS, 0)]
        end = bounds[
            min(bisect_left(bounds, anchor.end()) + _CONTEXT_TOKENS, len(bounds) - 1)
        ]
        if regions and start <= regions[-1][1]:
            regions[-1][1] = end
        else:
            regions.append([start, end])
    return regions


def _spans_to_segments(
    tokens: TokenBatch, example_idx: int, spans: list[dict] | None
) -> list[Segment]:
    """Convert one example's character spans to token segments."""
    token_slice = slice(
        tokens.firsts[example_idx],
        tokens.firsts[example_idx] + tokens.sizes[example_idx],
    )
    supported_spans = (
        span for span in spans or [] if span and span["kind"] in LEARNED_KINDS
    )
    segments, prev_end = [], 0
    for span in sorted(supported_spans, key=lambda span: span["start"]):
        start = np.searchsorted(tokens.ends[token_slice], span["start"], side="right")
        end = np.searchsorted(tokens.starts[token_slice], span["end"])
        if start >= prev_end and 0 < end - start <= MAX_TOKENS:
            segments.append((start, end - start, LEARNED_KINDS.index(span["kind"]) + 1))
            prev_end = end
    return segments
