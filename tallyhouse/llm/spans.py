"""Detect, redact and serialise spans of sensitive text."""

from collections.abc import Callable, Iterable, Sequence
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, coalesce, concat_ws, lit, transform

from tallyhouse.llm.columns import with_text_columns

SPANS_TYPE = "ARRAY<STRUCT<kind: STRING, start: BIGINT, end: BIGINT, learned: BOOLEAN>>"


class Span(NamedTuple):
    """Code point range ``[start, end)``, detected by a model if ``learned``, else by a pattern."""

    kind: str
    start: int
    end: int
    learned: bool = False


def with_spans(
    docs: DataFrame,
    text_col: str,
    prefilter: str,
    detect: Callable[[list[str]], Iterable[list[Span]]],
) -> DataFrame:
    """Add the ``spans`` that ``detect`` returns for each text, and the ``redacted`` text.

    ``prefilter`` is an RE2 pattern that must match every text that could contain a span. This fast
    scan lets most texts skip the slower detector.
    """

    def redact_batch(batch: pa.Array) -> tuple[list, list]:
        spans = [[]] * len(batch)
        redacted = [None] * len(batch)
        indices = pc.indices_nonzero(pc.match_substring_regex(batch, prefilter))
        texts = batch.take(indices).to_pylist()
        for index, text, text_spans in zip(
            indices.to_pylist(), texts, detect(texts), strict=True
        ):
            if text_spans:
                spans[index], redacted[index] = text_spans, redact(text, text_spans)
        return spans, redacted

    spans_df = with_text_columns(
        docs, text_col, f"spans {SPANS_TYPE}, redacted STRING", lambda: redact_batch
    )
    return spans_df.withColumn("redacted", coalesce("redacted", text_col))


def redact(text: str, spans: Iterable[Span]) -> str:
    """Replace each span with ``[KIND]``. Overlapping spans share the first span's placeholder."""
    parts, cursor = [], 0
    for span in sorted(spans, key=lambda span: (span.start, -span.end)):
        if span.start >= cursor:
            parts += [text[cursor : span.start], f"[{span.kind.upper()}]"]
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]])


def merge_learned_spans(base: Sequence[Span], learned: Sequence[Span]) -> list[Span]:
    """Return the base spans plus any learned spans that they do not fully cover."""
    covered = bytearray(max((span.end for span in (*base, *learned)), default=0))
    for span in base:
        covered[span.start : span.end] = b"\1" * (span.end - span.start)
    return [*base, *(span for span in learned if 0 in covered[span.start : span.end])]


def filter_pattern_spans(spans: Column, kind: str | None = None) -> Column:
    """Keep only pattern-matched spans, optionally filtered by ``kind``."""
    return F.filter(
        spans, lambda span: ~span.learned & (lit(not kind) | (span.kind == kind))
    )


def format_spans(spans: Column) -> Column:
    """Format spans as a comma-separated list of ``kind:start:end``."""
    formatted = transform(
        spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
    )
    return array_join(formatted, ",")
