"""A semi-Markov conditional random field (Sarawagi and Cohen, 2004) over batches of sequences.

A labelling splits a token sequence into segments. Label 0 means "outside" and covers one token;
other labels cover up to ``MAX_TOKENS``. The score of a labelling is the sum of its segment feature
weights and label transition weights.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np

from tallyhouse.llm.span_features import NUM_FEATURES, MAX_TOKENS, TokenBatch

# (start token index, length in tokens, label)
Segment = tuple[int, int, int]

_LOG_ZERO = -1e9
# Score segments for this many end positions at a time to bound memory usage.
_TOKENS_PER_BATCH = 2_048


@dataclass(frozen=True)
class SemiCrf:
    """Semi-Markov CRF with one weight column per label.

    Feature rows come first, followed by one transition row per previous label.
    """

    weights: np.ndarray

    @classmethod
    def untrained(cls, num_labels: int) -> "SemiCrf":
        return cls(np.zeros((NUM_FEATURES + num_labels, num_labels), np.float32))

    def best_segments(self, tokens: TokenBatch) -> list[list[Segment]]:
        """Return each sequence's entity segments using Viterbi decoding. Ties favour "outside"."""
        predictions: list[list[Segment]] = [[] for _ in tokens.sizes]
        for batch in _batch_by_length(tokens.sizes):
            ends = tokens.positions(batch)
            start_scores, end_scores = self._tables(ends)
            best_lengths = np.zeros(end_scores.shape, np.int8)
            for offset in range(0, ends.shape[1], _TOKENS_PER_BATCH):
                scores = self._scores(
                    tokens.features(ends[:, offset : offset + _TOKENS_PER_BATCH])
                )
                for end in range(offset, offset + scores.shape[1]):
                    candidates = (
                        start_scores[:, end : end + MAX_TOKENS][:, ::-1]
                        + scores[:, end - offset]
                    )
                    end_scores[:, end] = candidates.max(axis=1)
                    best_lengths[:, end] = candidates.argmax(axis=1) + 1
                    start_scores[:, end + MAX_TOKENS] = self._onward(
                        end_scores[:, end]
                    ).max(axis=1)
            for row, seq_idx in enumerate(batch):
                size = tokens.sizes[seq_idx]
                predictions[seq_idx] = list(
                    self._trace(end_scores[row, :size], best_lengths[row])
                )[::-1]
        return predictions

    def fit(
        self,
        tokens: TokenBatch,
        entities: Sequence[Sequence[Segment]],
        epochs: int,
        learning_rate: float = 0.4,
    ) -> None:
        """Maximise the conditional likelihood of the entities using mini-batch AdaGrad."""
        sum_sq_grads = np.full_like(self.weights, 0.05)
        rng = np.random.default_rng(0)
        nonempty_indices = np.flatnonzero(tokens.sizes)
        for _ in range(epochs):
            order = rng.permutation(nonempty_indices)
            for offset in range(0, len(order), 16):
                rows, grads = self.gradient(
                    tokens, order[offset : offset + 16], entities
                )
                sum_sq_grads[rows] += grads**2
                self.weights[rows] += (
                    learning_rate * grads / np.sqrt(sum_sq_grads[rows])
                )

    def gradient(
        self,
        tokens: TokenBatch,
        batch: np.ndarray,
        entities: Sequence[Sequence[Segment]],
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return weight row indices and their gradients (observed minus expected counts)."""
        features = tokens.features(tokens.positions(batch))
        segment_grads, transition_grads = (
            -p for p in self._marginals(features, tokens.sizes[batch])
        )
        for row, seq_idx in enumerate(batch):
            prev_label = 0
            for start, length, label in _fill_outside_segments(
                entities[seq_idx], tokens.sizes[seq_idx]
            ):
                segment_grads[row, start + length - 1, length - 1, label] += 1
                transition_grads[prev_label, label] += 1
                prev_label = label
        active_mask = np.abs(segment_grads).max(axis=-1) > 1e-5
        rows, inverse = np.unique(features[active_mask].ravel(), return_inverse=True)
        contributions = np.repeat(
            segment_grads[active_mask], features.shape[-1], axis=0
        )
        feature_grads = np.column_stack(
            [np.bincount(inverse, column, len(rows)) for column in contributions.T]
        )
        rows = np.append(rows, NUM_FEATURES + np.arange(len(transition_grads)))
        return rows, np.vstack([feature_grads, transition_grads])

    def _marginals(
        self, features: np.ndarray, sizes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute segment marginals and expected transition counts using forward-backward."""
        scores = self._scores(features)
        start_scores, end_scores = self._tables(features)
        for end in range(scores.shape[1]):
            candidates = (
                start_scores[:, end : end + MAX_TOKENS][:, ::-1] + scores[:, end]
            )
            end_scores[:, end] = _logsumexp(candidates, axis=1)
            start_scores[:, end + MAX_TOKENS] = _logsumexp(
                self._onward(end_scores[:, end]), axis=1
            )

        segment_probs = np.zeros(scores.shape)
        transition_counts = np.zeros(self.weights[NUM_FEATURES:].shape)
        start_probs = np.zeros(start_scores.shape)
        for end in reversed(range(scores.shape[1])):
            prev_label_probs = np.exp(
                self._onward(end_scores[:, end])
                - start_scores[:, None, end + MAX_TOKENS]
            )
            transition_probs = prev_label_probs * start_probs[:, None, end + MAX_TOKENS]
            transition_counts += transition_probs.sum(axis=0)
            final_probs = np.exp(
                end_scores[:, end] - _logsumexp(end_scores[:, end], axis=1)[:, None]
            )
            end_probs = np.where(
                (sizes == end + 1)[:, None], final_probs, transition_probs.sum(axis=2)
            )
            candidates = (
                start_scores[:, end : end + MAX_TOKENS][:, ::-1] + scores[:, end]
            )
            segment_probs[:, end] = (
                np.exp(candidates - end_scores[:, None, end]) * end_probs[:, None]
            )
            start_probs[:, end : end + MAX_TOKENS] += segment_probs[:, end, ::-1]
        transition_counts[0] += start_probs[:, MAX_TOKENS - 1].sum(axis=0)
        return segment_probs, transition_counts

    def _scores(self, features: np.ndarray) -> np.ndarray:
        """Return segment scores indexed by sequence, last token, length - 1 and label."""
        scores = sum(
            self.weights.take(ids, axis=0) for ids in np.moveaxis(features, -1, 0)
        )
        scores[:, :, 1:, 0] = _LOG_ZERO
        return scores

    def _tables(self, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Initialise the dynamic programming tables of segment start and end scores.

        Index i holds the scores for starting a label at token i - MAX_TOKENS + 1 in the first
        table, and for ending it at token i in the second.
        """
        (num_sequences, num_steps), num_labels = ends.shape[:2], self.weights.shape[1]
        start_scores = np.full(
            (num_sequences, num_steps + MAX_TOKENS, num_labels), _LOG_ZERO
        )
        start_scores[:, MAX_TOKENS - 1] = self.weights[NUM_FEATURES]
        return start_scores, np.zeros((num_sequences, num_steps, num_labels))

    def _onward(self, end_scores: np.ndarray) -> np.ndarray:
        return end_scores[:, :, None] + self.weights[NUM_FEATURES:]

    def _trace(
        self, end_scores: np.ndarray, best_lengths: np.ndarray
    ) -> Iterator[Segment]:
        end, transition_scores = len(end_scores), 0.0
        while end:
            label = int((end_scores[end - 1] + transition_scores).argmax())
            length = int(best_lengths[end - 1, label])
            end = end - length
            transition_scores = self.weights[NUM_FEATURES:, label]
            if label:
                yield end, length, label


def _batch_by_length(sizes: np.ndarray) -> Iterator[np.ndarray]:
    order = np.argsort(-sizes, kind="stable")[: np.count_nonzero(sizes)]
    while len(order):
        batch_size = max(_TOKENS_PER_BATCH // sizes[order[0]], 1)
        yield order[:batch_size]
        order = order[batch_size:]


def _fill_outside_segments(
    entities: Sequence[Segment], num_tokens: int
) -> Iterator[Segment]:
    prev_end = 0
    for start, length, label in entities:
        yield from ((token_idx, 1, 0) for token_idx in range(prev_end, start))
        yield start, length, label
        prev_end = start + length
    yield from ((token_idx, 1, 0) for token_idx in range(prev_end, num_tokens))


def _logsumexp(values: np.ndarray, axis: int) -> np.ndarray:
    max_values = values.max(axis=axis, keepdims=True)
    return np.log(np.exp(values - max_values).sum(axis=axis)) + max_values.squeeze(axis)
