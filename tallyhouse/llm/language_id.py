"""Language identification by cross-parsing (Ziv and Merhav, 1993).

A text is greedily split into the longest phrases that occur in a language's reference text, using
a suffix automaton with one transition per byte. Encoding a phrase costs log(reference length) bits,
so the total cost estimates the cross-entropy. The language with the lowest cost is predicted.
"""

import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tallyhouse.llm.columns import readable, with_memory_cleanup, with_text_columns
from tallyhouse.llm.sampling import sample_texts
from tallyhouse.llm.words import sizes_to_offsets

UNDETERMINED = "und"

# Parsing is vectorised over fixed-size blocks. Each block starts a new phrase in every language.
BLOCK_BYTES = 512
_PASSAGE_BYTES = 256
# Block size for mixed-language texts, which may switch language after about one sentence.
_SENTENCE_BYTES = 64
_AUTOMATON_SCHEMA = """
    label STRING, population BIGINT, reference_bytes INT, sources BINARY, symbols BINARY,
    targets BINARY"""


@dataclass(frozen=True)
class LanguageModel:
    """Suffix automaton of a language's reference text, as an edge list. State 0 is the root."""

    label: str
    population: int
    reference_bytes: int
    sources: bytes
    symbols: bytes
    targets: bytes

    def phrase_bits(self) -> float:
        """Return the bits needed to encode a position in the reference or an unseen byte."""
        return math.log2(self.reference_bytes + 256)

    def count_phrases(self, blocks: np.ndarray) -> np.ndarray:
        """Return the phrase count for each column of zero-padded bytes in ``blocks``."""
        codes, transitions, width = self._transitions()
        state = np.zeros(blocks.shape[1], np.int32)
        counts = np.zeros(blocks.shape[1], np.int64)
        for symbols in blocks:
            state = transitions.take(state * width + codes.take(symbols))
            counts += state < width
        return counts

    def _transitions(self) -> tuple[np.ndarray, np.ndarray, int]:
        """Build a dense transition table in which a mismatch starts a new phrase.

        The first ``width`` rows are phrase-start states, one per symbol, followed by the
        automaton's states. Symbol 0 represents any byte missing from the reference, and symbol 1
        represents padding.
        """
        symbols = np.frombuffer(self.symbols, np.uint8)
        sources, targets = (
            np.frombuffer(buffer, "<i4") for buffer in (self.sources, self.targets)
        )
        alphabet = symbols[sources == 0]
        width = len(alphabet) + 2
        codes = np.zeros(256, np.int32)
        codes[0], codes[alphabet] = 1, np.arange(2, width)
        transitions = np.tile(
            np.arange(width, dtype=np.int32), (width + targets.max() + 1, 1)
        )
        transitions[:, 1] = width
        transitions[sources + width, codes[symbols]] = targets + width
        transitions[2:width] = transitions[transitions[width, 2:]]
        return codes, transitions.ravel(), width


def fit_language_models(
    docs: DataFrame,
    sample_documents: int = 1_000,
    reference_bytes: int = 1 << 17,
    text: str = "text",
    lang: str = "lang",
) -> list[LanguageModel]:
    """Build one suffix automaton per value of ``lang``, each in a separate task.

    Each language's reference text holds up to ``reference_bytes`` of passages, sampled uniformly
    from up to ``sample_documents`` distinct texts. Rows with no label or no letters are ignored.
    Models are returned in descending order of language frequency.
    """

    def build_automaton(sample: pa.Table) -> pa.Table:
        passages = {
            value[start : start + _PASSAGE_BYTES]
            for value in normalise_texts(sample["text"].combine_chunks())
            for start in range(0, len(value), _PASSAGE_BYTES)
        }
        shuffled = sorted(passages, key=lambda passage: (crc32(passage), passage))
        reference = b"".join(shuffled)[:reference_bytes]
        sources, symbols, targets = np.fromiter(
            _build_automaton_edges(reference), ("<i4", 3)
        ).T
        return pa.table(
            {
                "label": sample["label"][:1],
                "population": sample["population"][:1],
                "reference_bytes": pa.array([len(reference)], pa.int32()),
                "sources": [sources.tobytes()],
                "symbols": [symbols.astype(np.uint8).tobytes()],
                "targets": [targets.tobytes()],
            }
        )

    sample = sample_texts(_select_labelled_texts(docs, text, lang), sample_documents)
    automata = (
        sample.groupBy("label")
        .applyInArrow(with_memory_cleanup(build_automaton), _AUTOMATON_SCHEMA)
        .toArrow()
    )
    models = [LanguageModel(**fields) for fields in automata.to_pylist()]
    return sorted(models, key=lambda model: (-model.population, model.label))


def fit_phrase_limits(
    held_out: DataFrame,
    models: Sequence[LanguageModel],
    sample_documents: int = 200,
    text: str = "text",
    lang: str = "lang",
) -> dict[str, float]:
    """Return the maximum phrases per byte allowed for each language, keyed by label.

    The limit is the midpoint between the median rate of up to ``sample_documents`` labelled texts
    and the median rate of the same texts with their bytes shuffled. These texts must not overlap
    the training data. Languages with no held-out texts are omitted.
    """
    models_by_label = {model.label: model for model in models}

    def estimate_limit(sample: pa.Table) -> pa.Table:
        label_models = [models_by_label[sample["label"][0].as_py()]]
        rng = np.random.default_rng(0)
        normalised = normalise_texts(sample.sort_by("rank")["text"].combine_chunks())
        shuffled = [
            rng.permutation(np.frombuffer(value, np.uint8)).tobytes()
            for value in normalised
        ]
        sizes = list(map(len, normalised))
        rates = [
            np.median(phrase_counts(texts, label_models)[:, 0] / sizes)
            for texts in (normalised, shuffled)
        ]
        return pa.table({"label": sample["label"][:1], "rate": [np.mean(rates)]})

    labelled = _select_labelled_texts(held_out, text, lang).filter(
        col("label").isin(*models_by_label)
    )
    sample = sample_texts(labelled, sample_documents).groupBy("label")
    rates = sample.applyInArrow(
        with_memory_cleanup(estimate_limit), "label STRING, rate DOUBLE"
    )
    return dict(rates.collect())


def identify_language(
    docs: DataFrame,
    models: Sequence[LanguageModel],
    text: str = "text",
    phrase_limits: Mapping[str, float] | None = None,
) -> DataFrame:
    """Add ``lang_pred`` and ``score`` columns, predicted from the full text alone.

    Text is lower-cased and each run of non-letters becomes one space. ``score`` ranges from 0 to 1.
    It is the predicted language's softmax probability over normalised phrase counts, multiplied by
    the fraction of bytes that extend a match, so it is low for both ambiguous and unrecognised
    texts. With ``phrase_limits``, a text that matches no language or mix of languages is labelled
    ``und`` with score 0.

    Null texts and texts without letters are ``und`` with score 0, as are all texts if ``models`` is
    empty. Ties go to the earlier model. Long texts are not truncated, duplicate rows get identical
    results, and empty input returns no rows.
    """

    def predict(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if not models:
            return np.full(len(texts), UNDETERMINED), np.zeros(len(texts))
        normalised = normalise_texts(texts)
        counts = phrase_counts(normalised, models)
        bits = np.array([model.phrase_bits() for model in models])
        costs = counts * (bits / bits.max())
        best_model_idx = costs.argmin(axis=1)
        probability = 1 / np.exp(costs.min(axis=1, keepdims=True) - costs).sum(axis=1)
        match_ratio = 1 - counts[np.arange(len(normalised)), best_model_idx] / list(
            map(len, normalised)
        )
        is_known = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        )
        if phrase_limits:
            limits = np.array(
                [phrase_limits.get(model.label, np.nan) for model in models]
            )
            is_known = is_known & ~_is_unknown_language(
                normalised, counts, best_model_idx, models, limits
            )
        labels = np.array([model.label for model in models], object)
        return (
            np.where(is_known, labels[best_model_idx], UNDETERMINED),
            is_known * probability * match_ratio,
        )

    return with_text_columns(
        docs, text, "lang_pred STRING, score DOUBLE", lambda: predict
    )


def normalise_texts(texts: pa.Array) -> list[bytes]:
    """Return each text as lower-case UTF-8 words, separated and surrounded by single spaces."""
    cleaned = pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\pL\pM]{2,}|[^\pL\pM ]", " "
    )
    return [b" %b " % value.strip() for value in cleaned.cast(pa.binary()).to_pylist()]


def phrase_counts(
    texts: Sequence[bytes], models: Sequence[LanguageModel]
) -> np.ndarray:
    """Return the phrase count of each normalised text (row) under each model (column)."""
    blocks, block_offsets = _split_padded_blocks(texts, BLOCK_BYTES)
    counts_by_block = np.stack(
        [model.count_phrases(blocks) for model in models], axis=1
    )
    return np.add.reduceat(counts_by_block, block_offsets)


def _select_labelled_texts(docs: DataFrame, text: str, lang: str) -> DataFrame:
    return docs.filter(col(lang).isNotNull() & col(text).rlike(r"\p{L}")).select(
        col(lang).cast("string").alias("label"), readable(text).alias("text")
    )


def _split_padded_blocks(
    texts: Sequence[bytes], block_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return zero-padded blocks, one per column, and the index of each text's first block."""
    block_counts = [-(-len(text) // block_size) for text in texts]
    padded = (
        text.ljust(count * block_size, b"\0")
        for text, count in zip(texts, block_counts)
    )
    blocks = np.frombuffer(b"".join(padded), np.uint8).reshape(-1, block_size).T.copy()
    return blocks, sizes_to_offsets(block_counts)[:-1]


def _is_unknown_language(
    texts: Sequence[bytes],
    counts: np.ndarray,
    best_model_idx: np.ndarray,
    models: Sequence[LanguageModel],
    limits: np.ndarray,
) -> np.ndarray:
    """Flag texts that exceed the phrase limits under both whole-text and per-sentence prediction.

    Random variation in the phrase count scales with sqrt(length), so that is used as the tolerance.
    """
    sizes = np.array(list(map(len, texts)))
    is_unknown = counts[np.arange(len(texts)), best_model_idx] - limits[
        best_model_idx
    ] * sizes > np.sqrt(sizes)
    recheck_idx = np.flatnonzero(is_unknown)
    if len(recheck_idx):
        blocks, block_offsets = _split_padded_blocks(
            [texts[i] for i in recheck_idx], _SENTENCE_BYTES
        )
        unpadded_sizes = np.count_nonzero(blocks, axis=0)
        excess = np.inf
        for model, limit in zip(models, limits):
            excess = np.fmin(
                excess, model.count_phrases(blocks) - limit * unpadded_sizes
            )
        is_unknown[recheck_idx] = np.add.reduceat(excess, block_offsets) > np.sqrt(
            sizes[recheck_idx]
        )
    return is_unknown


def _build_automaton_edges(reference: bytes) -> Iterator[tuple[int, int, int]]:
    """Build the suffix automaton (Blumer et al., 1985) and yield (state, byte, next state)."""
    # A dictionary per byte takes far less memory than one per state.
    edges: dict[int, dict[int, int]] = {byte: {} for byte in reference}
    suffix_links, depths, last = [-1], [0], 0

    def add_state(depth: int, suffix_link: int) -> int:
        suffix_links.append(suffix_link)
        depths.append(depth)
        return len(suffix_links) - 1

    for byte in reference:
        state, last, transitions = last, add_state(depths[last] + 1, 0), edges[byte]
        while state >= 0 and state not in transitions:
            transitions[state] = last
            state = suffix_links[state]
        if state < 0:
            continue
        next_state = suffix_links[last] = transitions[state]
        if depths[next_state] > depths[state] + 1:
            clone = add_state(depths[state] + 1, suffix_links[next_state])
            for targets in edges.values():
                if next_state in targets:
                    targets[clone] = targets[next_state]
            while state >= 0 and transitions[state] == next_state:
                transitions[state] = clone
                state = suffix_links[state]
            suffix_links[next_state] = suffix_links[last] = clone
    for byte, targets in edges.items():
        yield from ((state, byte, target) for state, target in targets.items())
