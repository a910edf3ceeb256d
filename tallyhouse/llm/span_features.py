"""Span-level features for candidate spans, each computed in constant time from prefix sums."""

import re
from collections.abc import Sequence

import numpy as np
import xxhash

from tallyhouse.llm.words import GOLDEN_GAMMA, sizes_to_offsets, mix64

MAX_TOKENS = 16
NUM_FEATURES = 1 << 18

TOKEN_PATTERN = re.compile(r"[^\W_]+|\S")
# Luhn checksum contribution of each digit in a doubled (every second) position.
LUHN_DOUBLED = (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)

# Honorifics that precede a name in English, German, French and Spanish.
TITLES = ("Mr", "Mrs", "Ms", "Dr", "Prof", "Herr", "Frau", "Mme", "Sr", "Sra")

_SPELLED_SYMBOL_SHAPES = {"at": "T", "dot": "D"}
_NON_DIGIT_PATTERN = re.compile(r"[^0-9]+")


class TokenBatch:
    """Concatenated tokens of many texts. Text ``i`` has ``sizes[i]`` tokens from ``firsts[i]`` on.

    A token is an alphanumeric sequence or any other single non-whitespace character. Each text is
    padded with an empty token on both sides.
    """

    def __init__(self, texts: Sequence[str]) -> None:
        vocab = {"": 0}
        token_rows = [(0, -1, -1)] * MAX_TOKENS
        sizes = []
        for text in texts:
            tokens = [
                (vocab.setdefault(m[0], len(vocab)), *m.span())
                for m in TOKEN_PATTERN.finditer(text)
            ]
            token_rows += [*tokens, (0, -1, -1)]
            sizes.append(len(tokens))
        self.sizes = np.array(sizes, np.int64)
        self.firsts = MAX_TOKENS + sizes_to_offsets(self.sizes + 1)[:-1]
        ids, self.starts, self.ends = np.array(token_rows).T

        def hash_per_token(values: list[str]) -> np.ndarray:
            return np.fromiter(map(xxhash.xxh3_64_intdigest, values), np.uint64)[ids]

        shapes = [_token_shape(token) for token in vocab]
        has_gap_before = (self.starts != np.roll(self.ends, 1)).astype(np.uint64)
        self._words = hash_per_token([token.lower() for token in vocab])
        self._shapes = hash_per_token(shapes)
        self._rough_shapes = hash_per_token([shape[0] for shape in shapes])
        self._spaced = has_gap_before
        is_title = np.array([token in TITLES for token in vocab])[ids]
        is_period = np.array([token == "." for token in vocab])[ids]
        self._after_title = np.roll(is_title | (is_period & np.roll(is_title, 1)), 1)
        is_alpha = np.array([token.isalpha() for token in vocab])[ids]

        vocab_digits = [_NON_DIGIT_PATTERN.sub("", token) for token in vocab]
        self._totals = {
            "digits": sizes_to_offsets(
                np.array([len(digits) for digits in vocab_digits])[ids]
            ),
            "gaps": sizes_to_offsets(has_gap_before),
            "lower": sizes_to_offsets(
                is_alpha & np.array([token.islower() for token in vocab])[ids]
            ),
            "ats": sizes_to_offsets(np.array([token == "@" for token in vocab])[ids]),
            "large": sizes_to_offsets(
                np.array([int(digits[:4] or 0) > 255 for digits in vocab_digits])[ids]
            ),
            "repeats": sizes_to_offsets(
                is_alpha & (self._words == np.roll(self._words, 1))
            ),
        }
        all_digits = "".join(vocab_digits[token_id] for token_id in ids.tolist())
        digit_values = np.frombuffer(all_digits.encode(), np.uint8) - ord("0")
        parities = np.arange(len(digit_values)) % 2
        doubled = np.take(LUHN_DOUBLED, digit_values)
        self._luhn = np.array(
            [
                sizes_to_offsets(np.where(parities == parity, doubled, digit_values))
                for parity in (0, 1)
            ]
        )

    def positions(self, texts: np.ndarray) -> np.ndarray:
        """Return a row of token indices per text, padding shorter rows with their last index."""
        sizes = self.sizes[texts, None]
        return self.firsts[texts, None] + np.minimum(np.arange(sizes.max()), sizes - 1)

    def features(self, end_indices: np.ndarray) -> np.ndarray:
        """Return hashed feature indices for spans of every length ending at the given tokens."""
        last = end_indices[..., None]
        first = last - np.arange(MAX_TOKENS)
        length = last - first + 1

        def span_sum(name: str, skip: int = 0) -> np.ndarray:
            return self._totals[name][last + 1] - self._totals[name][first + skip]

        def hash_shape_sequence(shapes: np.ndarray) -> np.ndarray:
            """Hash the span's token shapes and the spacing between them."""
            parts = shapes[first] + self._spaced[first + 1] * (length > 1)
            return np.cumsum(
                mix64(parts + GOLDEN_GAMMA * length.astype(np.uint64)), axis=-1
            )

        digit_start = self._totals["digits"][first]
        digit_end = self._totals["digits"][last + 1]
        passes_luhn = (
            self._luhn[digit_end % 2, digit_end]
            - self._luhn[digit_end % 2, digit_start]
        ) % 10 == 0
        num_digits = np.minimum(digit_end - digit_start, 40)
        num_gaps = span_sum("gaps", skip=1)
        coarse_hash = hash_shape_sequence(self._rough_shapes)
        shapes = self._shapes
        words = self._words
        templates = [
            (length > 0,),
            (length,),
            (hash_shape_sequence(shapes),),
            (coarse_hash, self._after_title[first]),
            (coarse_hash, span_sum("large") > 0, span_sum("repeats", skip=1) > 0),
            (num_digits, span_sum("lower") > 0),
            (num_digits, passes_luhn & (num_digits > 12)),
            (span_sum("ats"), np.minimum(num_gaps, 2)),
            (np.minimum(span_sum("lower"), 3), np.minimum(num_gaps, 3)),
            (span_sum("repeats") + (words[last] == words[last + 1]) > 0,),
            (shapes[first], self._rough_shapes[last]),
            (words[first],),
            (words[last],),
            (words[first - 1],),
            (words[first - 2], words[first - 1]),
            (words[last + 1],),
            (shapes[first - 1], self._spaced[first]),
            (
                shapes[last + 1],
                self._spaced[last + 1],
                self._spaced.take(last + 2, mode="clip"),
            ),
        ]
        features = np.empty((len(templates), *first.shape), np.int32)
        for template_id, parts in enumerate(templates):
            combined_hash = np.full(1, template_id + 1, np.uint64)
            for part in parts:
                combined_hash = combined_hash * GOLDEN_GAMMA + part.astype(np.uint64)
            features[template_id] = mix64(combined_hash) % np.uint64(NUM_FEATURES)
        return np.moveaxis(features, 0, -1)


def _token_shape(token: str) -> str:
    """Return a code for the token's character class, plus a length if it contains digits."""
    if token.isdigit():
        return f"9{min(len(token), 20)}"
    if not token.isalnum() or token in _SPELLED_SYMBOL_SHAPES:
        return _SPELLED_SYMBOL_SHAPES.get(token, token or " ")
    if not token.isalpha():
        return f"{'x' if token.islower() else 'X'}{min(len(token), 24) // 5}"
    if token.isupper():
        return "I" if len(token) == 1 else "U"
    return "A" if token[0].isupper() else "a"
