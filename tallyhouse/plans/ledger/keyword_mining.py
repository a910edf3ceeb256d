"""Suggest keywords for new rules using greedy set cover over unlabelled transactions."""

from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    arrays_overlap,
    count,
    desc,
    explode,
    lit,
    lower,
    regexp_extract_all,
)

from tallyhouse.functions.nested import collection_literal
from tallyhouse.scratch import materialize

# Number of candidate words per pass. A pass over N words collects at most 2 ** N counts.
_WORDS_PER_PASS = 14


def suggest_keywords(
    unlabelled: DataFrame, max_keywords: int = 20, min_letters: int = 4
) -> DataFrame:
    """Greedily select up to ``max_keywords`` words, each covering the most remaining transactions.

    A word is a run of the letters a-z in the lowercased description. Ties are broken
    alphabetically. Each keyword is returned with ``covered`` and ``remaining`` transaction counts.
    """
    words = regexp_extract_all(lower("description"), lit(f"[a-z]{{{min_letters},}}"), 0)
    word_sets = materialize(
        unlabelled.groupBy(array_distinct(words).alias("words")).agg(
            count("*").alias("n")
        ),
        "word-sets",
    )
    remaining = word_sets.agg(F.sum("n")).first()[0]
    suggestions: list[tuple[int, str, int, int]] = []
    while len(suggestions) < max_keywords:
        selected_words = collection_literal(
            [keyword for _, keyword, _, _ in suggestions], "ARRAY<STRING>"
        )
        batch = list(
            _iter_greedy_picks(
                word_sets.filter(~arrays_overlap("words", selected_words))
            )
        )
        if not batch:
            break
        for keyword, covered in batch[: max_keywords - len(suggestions)]:
            remaining -= covered
            suggestions.append((len(suggestions) + 1, keyword, covered, remaining))
    schema = "round_no INT, keyword STRING, covered BIGINT, remaining BIGINT"
    return unlabelled.sparkSession.createDataFrame(suggestions, schema)


def _iter_greedy_picks(word_sets: DataFrame) -> Iterator[tuple[str, int]]:
    """Yield every greedy pick that two scans can determine, at least one if any words remain.

    Counts can only decrease as covered transactions are removed. The best candidate is therefore
    the best word overall as long as it beats the initial count of the top non-candidate word.
    """
    top_words = (
        word_sets.select(explode("words").alias("word"), "n")
        .groupBy("word")
        .agg(F.sum("n").alias("n"))
        .orderBy(desc("n"), "word")
        .take(_WORDS_PER_PASS + 1)
    )
    candidates = [row.word for row in top_words[:_WORDS_PER_PASS]]
    best_excluded = min(
        ((-row.n, row.word) for row in top_words[_WORDS_PER_PASS:]), default=(0, "")
    )
    overlaps = _count_overlaps(word_sets, candidates)
    while overlaps:
        best = min(
            (-sum(row.n for row in overlaps if word in row.words), word)
            for word in candidates
        )
        if best > best_excluded:
            return
        yield best[1], -best[0]
        overlaps = [row for row in overlaps if best[1] not in row.words]


def _count_overlaps(word_sets: DataFrame, candidates: Sequence[str]) -> list[Row]:
    """Count the transactions for each combination of candidate words."""
    matched_words = array_intersect(
        collection_literal(list(candidates), "ARRAY<STRING>"), "words"
    )
    combinations = word_sets.groupBy(matched_words.alias("words")).agg(
        F.sum("n").alias("n")
    )
    return [row for row in combinations.collect() if row.words]
