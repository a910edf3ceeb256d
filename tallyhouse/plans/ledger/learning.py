"""A category classifier trained on owners' reviews, as an alternative to hand-written rules."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    ceil,
    col,
    concat,
    desc,
    explode,
    flatten,
    lit,
    lower,
    min_by,
    regexp_extract_all,
    struct,
    substring,
    transform,
    upper,
)

from tallyhouse.operators.partitioning import balanced_join
from tallyhouse.operators.rules import UNCLASSIFIED
from tallyhouse.operators.shaping import drop_rows_with_nulls

_SCHEMA = "feature STRING, category STRING, weight BIGINT"
# Added to every review. Its top-weighted category is the fallback when no other feature matches.
_ANY_FEATURE = ""
# Weights are scaled to integers so that sums do not depend on the order of addition.
_FULL_VOTE_WEIGHT = 1_000_000
_STEM_LENGTH = 4


def get_valid_reviews(reviews: DataFrame) -> DataFrame:
    """Return the distinct reviews with a non-null description and category."""
    return drop_rows_with_nulls(reviews, ["description", "category"]).distinct()


@dataclass(frozen=True)
class CategoryModel:
    """Weighted-vote classifier over a description's words and, to handle truncation, word prefixes.

    A feature's weight for a category is the square of the smoothed fraction of its occurrences in
    that category. Category-specific words thus outweigh town names, which occur in many categories.
    The model is a table applied with a join, so its vocabulary need not fit on a single machine.
    """

    votes: DataFrame

    @classmethod
    def fit(cls, reviews: DataFrame) -> "CategoryModel":
        """Train on deduplicated reviews, ignoring those with a cleared category."""
        features = array_append(_extract_features(_words("description")), _ANY_FEATURE)
        examples = get_valid_reviews(reviews).select(
            explode(features).alias("feature"), "category"
        )
        smoothed_share = col("count") / (
            F.sum("count").over(Window.partitionBy("feature")) + 1
        )
        weight = ceil(F.pow(smoothed_share, 2) * _FULL_VOTE_WEIGHT).alias("weight")
        counts = examples.groupBy("feature", "category").count()
        return cls(counts.select("feature", "category", weight))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "CategoryModel":
        """Load a saved model."""
        return cls(spark.read.schema(_SCHEMA).parquet(path))

    def save(self, path: str) -> "CategoryModel":
        """Write the model to a new directory and return the reloaded model."""
        self.votes.write.parquet(path)
        return self.load(self.votes.sparkSession, path)

    def predict(self, df: DataFrame) -> DataFrame:
        """Add ``predicted_category`` and a ``confidence`` from 0 to 1, using only the description.

        A description with no known features gets the most frequent category, with confidence 0.
        """
        priors = self.votes.filter(col("feature") == _ANY_FEATURE)
        most_frequent = priors.orderBy(desc("weight"), "category").first()
        tokenized = df.withColumn("_words", _words("description"))
        word_arrays = tokenized.select("_words").distinct()
        features = word_arrays.withColumn(
            "feature", explode(_extract_features(col("_words")))
        )
        sort_key = struct(-col("weight"), "category")
        predictions = (
            balanced_join(features, self.votes, ["feature"])
            .groupBy("_words", "category")
            .agg(F.sum("weight").alias("weight"))
            .groupBy("_words")
            .agg(
                min_by("category", sort_key).alias("predicted_category"),
                (F.max("weight") / (F.sum("weight") + _FULL_VOTE_WEIGHT / 10)).alias(
                    "confidence"
                ),
            )
        )
        fallback = most_frequent.category if most_frequent else UNCLASSIFIED
        scored = balanced_join(tokenized, predictions, ["_words"], "left").drop(
            "_words"
        )
        return scored.fillna({"predicted_category": fallback, "confidence": 0.0})


def _words(column_name: str) -> Column:
    # Uppercase first to case-fold letters such as "ß", whose uppercase form is multiple characters.
    return regexp_extract_all(lower(upper(column_name)), lit(r"\p{L}+"), 0)


def _extract_features(words: Column) -> Column:
    def with_prefix(word: Column) -> Column:
        return array(word, concat(substring(word, 1, _STEM_LENGTH), lit("*")))

    return array_distinct(flatten(transform(words, with_prefix)))
