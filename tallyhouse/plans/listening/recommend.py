"""Artist recommendations based on latent factors learned from all listeners' histories.

Implicit-feedback ALS (Hu, Koren and Volinsky, 2008) trains on every listener-artist interaction.
Its cost is linear rather than quadratic in the number of interactions, so neither listening
histories nor lists of related artists need to be truncated.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    desc,
    inline,
    lit,
    pmod,
    struct,
    xxhash64,
)

from tallyhouse.operators.partitioning import balanced_join
from tallyhouse.operators.ranking import top_n_per_key
from tallyhouse.operators.sequences import with_row_number
from tallyhouse.operators.shaping import union_by_name
from tallyhouse.plans.listening.items import extract_plays
from tallyhouse.scratch import materialize

# Number of artist factor vectors sent to the executors per scoring batch.
ARTISTS_PER_PASS = 250_000

_INTERACTION_KEY = ["listener_id", "artist_id"]
_PAIRS_PER_BLOCK = 2_000_000
_INDEX_BLOCKS = 4_096


def extract_discoveries(pages: DataFrame) -> DataFrame:
    """Return one row per listener and artist, with the time of the first play as ``found_at``."""
    plays = extract_plays(pages, ["artist_id"]).filter(col("artist_id").isNotNull())
    return plays.groupBy(*_INTERACTION_KEY).agg(F.min("played_at").alias("found_at"))


def hold_out_latest(
    discoveries: DataFrame, min_artists: int = 5
) -> tuple[DataFrame, DataFrame]:
    """Split discoveries into training and test sets.

    The latest discovery of each listener with at least ``min_artists`` artists is held out. Ties
    are broken by the largest artist ID.
    """
    discoveries = materialize(discoveries, "discoveries")
    latest_artist = F.max(struct("found_at", "artist_id"))["artist_id"].alias(
        "artist_id"
    )
    listeners = discoveries.groupBy("listener_id").agg(
        latest_artist, F.count("*").alias("artists")
    )
    holdout = materialize(
        listeners.filter(col("artists") >= min_artists).select(*_INTERACTION_KEY),
        "hidden",
    )
    return discoveries.join(holdout, _INTERACTION_KEY, "left_anti"), holdout


@dataclass(frozen=True)
class Recommender:
    """An implicit-feedback ALS recommender with ``factors`` latent factors.

    ``confidence`` is the ALS ``alpha``, which weights played artists relative to unplayed ones.
    """

    factors: int = 16
    confidence: float = 3.0
    regularization: float = 0.1
    iterations: int = 8

    def recommend(
        self,
        discoveries: DataFrame,
        listeners: DataFrame | None = None,
        count: int = 10,
    ) -> DataFrame:
        """Rank up to ``count`` unseen artists for each of ``listeners`` (default: all listeners)."""
        pairs = materialize(discoveries.select(*_INTERACTION_KEY), "pairs")
        users = _index_distinct_values(pairs, "listener_id", "user")
        items = _index_distinct_values(pairs, "artist_id", "item")
        ratings = balanced_join(
            balanced_join(pairs, users, ["listener_id"]), items, ["artist_id"]
        )
        ratings = materialize(
            ratings.select("user", "item", lit(1.0).alias("rating")), "known"
        )
        num_ratings = ratings.count()
        if not num_ratings:
            return pairs.select("listener_id", lit(1).alias("rank"), "artist_id")

        als = ALS(
            rank=self.factors,
            alpha=self.confidence,
            regParam=self.regularization,
            maxIter=self.iterations,
            implicitPrefs=True,
            seed=0,
        )
        model = als.setNumBlocks(num_ratings // _PAIRS_PER_BLOCK + 1).fit(ratings)
        if listeners is not None:
            users = users.join(listeners, "listener_id", "left_semi")
        user_factors = users.join(model.userFactors.toDF("user", "taste"), "user")
        candidates = union_by_name(
            materialize(
                _score_top_unseen_artists(
                    user_factors, ratings, model.itemFactors, start, count
                ),
                "offers",
            )
            for start in range(0, items.count(), ARTISTS_PER_PASS)
        )
        top_items = top_n_per_key(
            candidates, ["listener_id"], [desc("score"), "item"], count
        )
        return balanced_join(top_items, items, ["item"]).select(
            "listener_id", "rank", "artist_id"
        )


def _index_distinct_values(pairs: DataFrame, column: str, name: str) -> DataFrame:
    """Map a column's distinct values to zero-based indices, since ALS requires integer IDs."""
    block = pmod(xxhash64(column), lit(_INDEX_BLOCKS))
    numbered = with_row_number(pairs.select(column).distinct(), [], [column], block)
    return materialize(
        numbered.select(column, (col("position") - 1).cast("int").alias(name)), name
    )


def _score_top_unseen_artists(
    user_factors: DataFrame,
    ratings: DataFrame,
    item_factors: DataFrame,
    start: int,
    count: int,
) -> DataFrame:
    """Score the artist batch at index ``start`` and keep each listener's top unseen artists."""
    end = start + ARTISTS_PER_PASS - 1
    batch = item_factors.filter(col("id").between(start, end)).toArrow().sort_by("id")
    item_matrix = (
        batch["features"].combine_chunks().flatten().to_numpy().reshape(len(batch), -1)
    )

    def get_top_items(
        user_vector: list[float], seen_items: list[int] | None
    ) -> Iterator[tuple[int, float]]:
        scores = item_matrix @ np.array(user_vector, np.float32)
        scores[np.array(seen_items or [], int) - start] = -np.inf
        for index in np.argpartition(-scores, min(count, len(scores)) - 1)[:count]:
            if scores[index] > -np.inf:
                yield start + int(index), float(scores[index])

    @arrow_udf("ARRAY<STRUCT<item: INT, score: DOUBLE>>")
    def score_candidates(user_vectors: pa.Array, seen_items: pa.Array) -> pa.Array:
        top_items = [
            list(get_top_items(*row))
            for row in zip(user_vectors.to_pylist(), seen_items.to_pylist())
        ]
        return pa.array(
            top_items, pa.list_(pa.struct({"item": pa.int32(), "score": pa.float64()}))
        )

    # The batch size bounds the list collected for each listener.
    ratings_by_user = ratings.filter(col("item").between(start, end)).groupBy("user")
    user_profiles = user_factors.join(
        ratings_by_user.agg(collect_list("item").alias("played")), "user", "left"
    )
    return user_profiles.select(
        "listener_id", inline(score_candidates("taste", "played"))
    )
