"""A quality classifier trained by co-training (Blum and Mitchell, 1998).

One naive Bayes classifier uses only a document's text, and another only its metadata. In every
round, each one's confident predictions on unlabelled documents become pseudo-labels for the other.
A round is one aggregation over the features of all documents. Both classifiers are calibrated on
held-out labels, so an uninformative view produces no pseudo-labels.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    arrow_udf,
    exp,
    explode,
    inline,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from tallyhouse.llm.columns import with_text_columns
from tallyhouse.llm.sampling import hash_to_unit_interval
from tallyhouse.llm.words import WordBatch
from tallyhouse.operators.partitioning import balanced_join
from tallyhouse.scratch import materialize

VIEWS = ("content", "metadata")

_HASH_BUCKETS = 1 << 16
_BINS = 12
_COMMON_WORDS = 3
# Texts are split into five folds: three for training, one for calibration and one for testing.
_FOLDS, _CALIBRATION_FOLD, _TEST_FOLD = 5, 3, 4
# Word types whose proportions are used as features: all caps, containing symbols, without letters,
# containing a digit, sentence-final, and capitalised.
_WORD_TYPE_PATTERNS = (
    r"^\P{Ll}*\p{Lu}{2}\P{Ll}*$",
    r"""[^\pL\pM\pN.,;:!?'"’()-]|[!?]{2}""",
    r"^\PL+$",
    r"\pN",
    r"""[^.!?][.!?]["')]?$""",
    r"^\p{Lu}",
)


@dataclass(frozen=True)
class ViewClassifier:
    """A calibrated classifier: the log-odds of good quality are ``bias`` plus feature weights."""

    weights: np.ndarray
    bias: float

    def log_odds(self, features: pa.ListArray) -> np.ndarray:
        row_indices = np.repeat(np.arange(len(features)), features.value_lengths())
        feature_weights = self.weights[features.flatten().to_numpy()]
        return self.bias + np.bincount(row_indices, feature_weights, len(features))

    def column(self, features_col: str) -> Column:
        @arrow_udf("double")
        def log_odds(batch: pa.Array) -> pa.Array:
            return pa.array(self.log_odds(batch))

        return log_odds(features_col)


def cotrain_quality(
    docs: DataFrame,
    labels: DataFrame,
    metadata: Sequence[Column | str],
    rounds: int = 3,
    confidence: float = 0.98,
    calibration_rows: int = 20_000,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Score every row of ``docs``, training on ``labels`` of ``doc_id`` and ``quality`` (0 or 1).

    ``metadata`` lists categorical features of the page, such as its source. A view pseudo-labels a
    document if it predicts a class with a probability of at least ``confidence``. The features of
    at most ``calibration_rows`` labelled rows are collected to calibrate and combine the views.

    Returns ``doc_id``, the probabilities ``content_score``, ``metadata_score`` and their combined
    ``score``, ``kept`` (a score of at least 0.5), and ``held_out``, which marks the test fold: the
    fifth of the texts whose labels were not used.

    Null text is treated as empty, and null metadata as its own category. Labels that are null, not
    0 or 1, or conflicting are ignored, and a row with a null id is unlabelled. Without labels every
    score is 0.5. Duplicate rows get equal scores, long texts are not truncated, other columns are
    not read, and empty input returns no rows.
    """
    features_df = materialize(
        _extract_features(docs, labels, metadata, doc_id, text), "features"
    )
    sample = _collect_calibration_sample(features_df, calibration_rows)
    train_label = when(F.col("fold") < _CALIBRATION_FOLD, F.col("label"))
    min_log_odds = float(np.log(confidence / (1 - confidence)))

    def build_target(teacher_view: str) -> Column:
        log_odds = F.col(f"{teacher_view}_odds")
        use_pseudo_label = F.col("label").isNull() & (F.abs(log_odds) >= min_log_odds)
        return when(use_pseudo_label, (log_odds > 0).cast("int")).otherwise(train_label)

    def with_log_odds(views: Sequence[ViewClassifier]) -> DataFrame:
        return features_df.withColumns(
            {f"{name}_odds": view.column(name) for name, view in zip(VIEWS, views)}
        )

    views = _fit_views(features_df, [train_label, train_label], sample)
    for _ in range(rounds):
        views = _fit_views(
            with_log_odds(views),
            [build_target(name) for name in reversed(VIEWS)],
            sample,
        )

    log_odds = [
        view.log_odds(sample[name].combine_chunks()) for name, view in zip(VIEWS, views)
    ]
    *slopes, bias = fit_logistic(
        np.column_stack(log_odds), sample["label"].to_numpy()
    ).tolist()
    score = _sigmoid(
        sum(w * F.col(f"{name}_odds") for w, name in zip(slopes, VIEWS)) + bias
    )
    return with_log_odds(views).select(
        "doc_id",
        *(_sigmoid(F.col(f"{name}_odds")).alias(f"{name}_score") for name in VIEWS),
        score.alias("score"),
        (score >= 0.5).alias("kept"),
        (F.col("fold") == _TEST_FOLD).alias("held_out"),
    )


def fit_logistic(log_odds: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit a slope per column and a bias by Platt scaling. For empty input they are 1 and 0."""
    inputs = np.column_stack([log_odds, np.ones(len(labels))])
    prior_weights = np.append(np.ones(log_odds.shape[1]), 0)
    n_positive = labels.sum()
    n_negative = (1 - labels).sum()
    targets = np.where(
        labels == 1, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
    )

    def loss(weights: np.ndarray) -> float:
        scores = inputs @ weights
        penalty = ((weights - prior_weights) ** 2).sum() / 2
        return (np.logaddexp(0, scores) - targets * scores).sum() + penalty

    weights = np.zeros_like(prior_weights)
    for _ in range(30):
        probs = np.exp(-np.logaddexp(0, -inputs @ weights))
        hessian = inputs.T * (probs * (1 - probs)) @ inputs + np.eye(len(weights))
        step = np.linalg.solve(
            hessian, inputs.T @ (probs - targets) + weights - prior_weights
        )
        weights = min((weights - step / 4**exponent for exponent in range(4)), key=loss)
    return weights


def _extract_features(
    docs: DataFrame,
    labels: DataFrame,
    metadata: Sequence[Column | str],
    doc_id: str,
    text: str,
) -> DataFrame:
    """Return both views as arrays of feature indices, with each row's ``fold`` and ``label``."""
    hashed_metadata = (
        pmod(F.hash(lit(i), col), lit(_HASH_BUCKETS)) for i, col in enumerate(metadata)
    )
    df = docs.select(
        F.col(doc_id).alias("doc_id"),
        F.col(text).alias("text"),
        array(*hashed_metadata).cast("array<int>").alias("metadata"),
        pmod(xxhash64(text), lit(_FOLDS)).alias("fold"),
    )
    df = with_text_columns(
        df, "text", "content ARRAY<INT>", lambda: _extract_content_features
    )
    votes = labels.select("doc_id", F.col("quality").try_cast("int").alias("vote"))
    unanimous_label = when(F.min("vote") == F.max("vote"), F.min("vote")).alias("label")
    doc_labels = (
        votes.filter(F.col("vote").isin(0, 1)).groupBy("doc_id").agg(unanimous_label)
    )
    return balanced_join(df.drop("text"), doc_labels, ["doc_id"], "left")


def _collect_calibration_sample(df: DataFrame, max_rows: int) -> pa.Table:
    """Collect up to ``max_rows`` labelled rows of the calibration fold, downsampled in the scan."""
    calibration_df = df.filter(
        (F.col("fold") == _CALIBRATION_FOLD) & F.col("label").isNotNull()
    )
    sampled_df = calibration_df.filter(
        hash_to_unit_interval("doc_id") * calibration_df.count() < 2 * max_rows
    )
    return sampled_df.orderBy(hash_to_unit_interval("doc_id")).limit(max_rows).toArrow()


def _extract_content_features(texts: pa.Array) -> list:
    """Encode each text as binned word statistics and the hashes of its most frequent words."""
    words = WordBatch(texts)
    n_words = words.ids.sizes()
    counts = [
        words.total(pc.match_substring_regex(words.vocabulary, pattern))
        for pattern in _WORD_TYPE_PATTERNS
    ]
    counts += [
        words.repeated(2),
        words.repeated(5),
        words.total(pc.utf8_length(words.vocabulary)) / 12,
    ]

    doc_word_keys, first_indices, term_freqs = np.unique(
        words.ids.owners() << 32 | words.ids.values,
        return_index=True,
        return_counts=True,
    )
    doc_indices = doc_word_keys >> 32
    hashes = words.hashes().values[first_indices]
    repeated = np.flatnonzero(term_freqs > 1)
    order = repeated[
        np.lexsort((hashes[repeated], -term_freqs[repeated], doc_indices[repeated]))
    ]
    ranks = np.arange(len(order)) - np.searchsorted(
        doc_indices[order], doc_indices[order]
    )
    order = order[ranks < _COMMON_WORDS]
    ranks = ranks[ranks < _COMMON_WORDS]
    top_hashes = np.zeros((len(n_words), _COMMON_WORDS), np.uint64)
    top_hashes[doc_indices[order], ranks] = hashes[order]
    counts.append(np.bincount(doc_indices[order], term_freqs[order], len(n_words)))

    ratios = np.column_stack(counts) / np.maximum(n_words, 1)[:, None]
    binned = np.minimum(np.sqrt(ratios) * _BINS, _BINS - 1) + _BINS * np.arange(
        len(counts)
    )
    offset = _BINS * len(counts)
    features = np.column_stack(
        [binned, offset + top_hashes % np.uint64(_HASH_BUCKETS - offset)]
    )
    return [list(features.astype(np.int32))]


def _fit_views(
    df: DataFrame, targets: Sequence[Column], sample: pa.Table
) -> list[ViewClassifier]:
    """Fit each view's classifier to its own target in one pass, and calibrate on ``sample``."""
    examples = [
        struct(
            lit(i).alias("view"), target.alias("target"), F.col(name).alias("features")
        )
        for i, (name, target) in enumerate(zip(VIEWS, targets, strict=True))
    ]
    counts_df = (
        df.select(inline(array(*examples)))
        .filter(F.col("target").isNotNull())
        .select(
            "view",
            "target",
            explode(array_append("features", _HASH_BUCKETS)).alias("feature"),
        )
        .groupBy("view", "target", "feature")
        .count()
    )
    *indices, values = (column.to_numpy() for column in counts_df.toArrow().columns)
    counts = np.zeros((len(VIEWS), 2, _HASH_BUCKETS + 1))
    counts[tuple(indices)] = values
    views = []
    for name, class_counts in zip(VIEWS, counts):
        view = _fit_naive_bayes(class_counts[:, :-1], class_counts[:, -1])
        log_odds = view.log_odds(sample[name].combine_chunks())
        slope, intercept = fit_logistic(log_odds[:, None], sample["label"].to_numpy())
        views.append(
            ViewClassifier(slope * view.weights, slope * view.bias + intercept)
        )
    return views


def _fit_naive_bayes(
    feature_counts: np.ndarray, doc_counts: np.ndarray
) -> ViewClassifier:
    """Fit naive Bayes, smoothing towards the class priors so unseen features get zero weight."""
    priors = (doc_counts + 1) / (doc_counts.sum() + 2)
    log_negative, log_positive = np.log(feature_counts / priors[:, None] + 4)
    return ViewClassifier(
        log_positive - log_negative, float(np.log(priors[1] / priors[0]))
    )


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + exp(-log_odds))
