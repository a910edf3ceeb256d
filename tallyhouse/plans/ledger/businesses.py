"""Entity resolution from bank transaction descriptions to businesses."""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    bool_or,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    explode,
    greatest,
    initcap,
    left,
    length,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    right,
    sequence,
    split,
    struct,
    substring_index,
    transform,
    trim,
)

from tallyhouse.functions.text import digest
from tallyhouse.operators.partitioning import balanced_join
from tallyhouse.operators.shaping import evaluate_once
from tallyhouse.scratch import materialize

# An optional payment processor prefix such as "PX *", then the name up to the first store number.
_NAME_PATTERN = r"\A\s*(?:\p{L}{1,6} ?\*)?\s*([0-9]*[^0-9#]*)"
# Suffixes to strip from a name: web domains, payment type words and punctuation.
_DOMAIN_SUFFIX_PATTERN = r"(?<=.)\.(?:com|net|org|example)\b.*"
PAYMENT_WORDS = (
    "bill",
    "dues",
    "id",
    "invoice",
    "monthly plan",
    "payroll",
    "ref",
    "wages",
)
_TRAILING_PUNCTUATION_PATTERN = r"[\s,&*.-]+\z"
# Letters that are commonly doubled at the end of a word.
_DOUBLED_FINAL_LETTERS = ("e", "f", "l", "n", "o", "s", "t", "z")
# One or two words following the store number at the end of a description.
_TOWN_PATTERN = r"[0-9] (\p{L}+(?: \p{L}+)?)\z"
_MIN_NAMES_PER_TOWN = 3


def resolve_businesses(
    entries: DataFrame,
    min_stem_length: int = 6,
    payment_words: Sequence[str] = PAYMENT_WORDS,
) -> DataFrame:
    """Resolve each distinct description to a business.

    Strips the processor prefix, store number, town and trailing ``payment_words``, and ignores
    case, spacing and punctuation. A name of at least ``min_stem_length`` characters is treated as
    truncated only if it is never followed by a store number and is a prefix of a name that is at
    least as frequent. It then resolves to the longer name, unless it matches multiple businesses.
    There is no fuzzy matching, because similar names, such as the water utilities of two similarly
    named towns, must stay separate. The only typo corrected is a doubled final letter.

    Returns ``description``, its ``entries`` count, ``business_key`` and ``business_name``.
    The last two are null if the description contains no name.
    """
    normalized = trim(regexp_replace(lower("description"), r"\s+", " "))
    descriptions = materialize(
        entries.filter(col("description").isNotNull())
        .groupBy("description")
        .agg(count("*").alias("entries"))
        .withColumn("name", trim(regexp_extract(normalized, _NAME_PATTERN, 1)))
        .withColumn("town", regexp_extract(normalized, _TOWN_PATTERN, 1))
        .withColumn(
            "numbered", regexp_extract(normalized, _NAME_PATTERN, 0) != normalized
        ),
        "descriptions",
    )
    names = _strip_towns(descriptions).withColumn("stem", _stem(col("spelling")))
    names = materialize(names.filter(col("stem") != ""), "names")
    stems = (
        balanced_join(descriptions, names, ["name"])
        .groupBy("stem")
        .agg(
            _strip_suffixes(_longest_spelling(), payment_words).alias("spelling"),
            F.sum("entries").alias("entries"),
            bool_or("numbered").alias("numbered"),
        )
    )
    stem_keys = _resolve_stems(materialize(stems, "stems"), min_stem_length)
    stem_keys = materialize(
        stem_keys.withColumn("business_key", _stem(col("spelling"))), "keys"
    )
    display_names = stem_keys.groupBy("business_key").agg(
        _display_name(_longest_spelling()).alias("business_name")
    )
    businesses = stem_keys.drop("spelling").join(
        display_names.filter("business_key != ''"), "business_key"
    )
    resolved = balanced_join(
        descriptions, names.join(businesses, "stem"), ["name"], "left"
    )
    return resolved.select("description", "entries", "business_key", "business_name")


def _strip_towns(descriptions: DataFrame) -> DataFrame:
    """Map each distinct ``name`` to a ``spelling`` with any trailing town removed.

    This handles descriptions with no store number between the name and the town. Towns are inferred
    from the data: a phrase qualifies if it follows a store number for at least
    ``_MIN_NAMES_PER_TOWN`` names, and for at least as many names as have it as a suffix.
    """
    names = descriptions.select("name").distinct()
    last_words = array(
        *(substring_index("name", " ", -word_count) for word_count in (1, 2))
    )
    suffixes = names.withColumn("town", explode(last_words)).filter(
        col("town") != col("name")
    )
    by_town = descriptions.filter(col("town") != "").groupBy("town")
    towns = (
        by_town.agg(count_distinct("name").alias("names"))
        .join(suffixes.groupBy("town").count(), "town")
        .filter(col("names") >= greatest("count", lit(_MIN_NAMES_PER_TOWN)))
    )
    towns_by_name = balanced_join(suffixes, towns, ["town"], "left_semi").groupBy(
        "name"
    )
    stripped_length = length("name") - F.max(length("town")) - 1
    stripped_names = towns_by_name.agg(left("name", stripped_length).alias("spelling"))
    spelling = coalesce("spelling", "name")
    return names.join(stripped_names, "name", "left").withColumn("spelling", spelling)


def _resolve_stems(stems: DataFrame, min_stem_length: int) -> DataFrame:
    """Map each ``stem`` to its canonical ``spelling``, correcting truncations and typos."""
    hashed_stems = stems.withColumn("id", digest("stem"))
    prefixes = (
        hashed_stems.filter(length("stem") > min_stem_length)
        .withColumn(
            "length", explode(sequence(lit(min_stem_length), length("stem") - 1))
        )
        .select(
            struct("id", "stem", "spelling", "entries").alias("longer"),
            "stem",
            "length",
        )
    )
    prefixes = evaluate_once(prefixes, id=digest(left("stem", "length"))).select(
        "id", "longer"
    )
    prefix_matches = balanced_join(prefixes, hashed_stems, ["id"])

    last_letter = right("stem", lit(1))
    count_diff = col("longer.entries") - col("entries")
    is_typo = (col("longer.stem") == concat("stem", last_letter)) & (
        (count_diff < 0)
        | ((count_diff == 0) & ~last_letter.isin(*_DOUBLED_FINAL_LETTERS))
    )
    prefix_matches = materialize(
        prefix_matches.withColumn("mistyped", is_typo), "continued"
    )
    typos = prefix_matches.filter("mistyped").select("longer.id", "spelling")
    truncated_ids = prefix_matches.filter(
        ~col("numbered") & ~col("mistyped") & (count_diff >= 0)
    ).select("id")
    excluded_ids = truncated_ids.union(typos.select("id")).toDF("other")
    completions = (
        prefix_matches.join(truncated_ids, "id", "left_semi")
        .join(excluded_ids, col("longer.id") == col("other"), "left_anti")
        .select("id", "longer.spelling")
        .groupBy("id")
        .agg(
            _longest_spelling().alias("spelling"),
            count_distinct(_stem(col("spelling"))).alias("choices"),
        )
        .filter(col("choices") == 1)
    )
    corrections = (
        completions.drop("choices")
        .union(typos)
        .groupBy("id")
        .agg(_longest_spelling().alias("better"))
    )
    return hashed_stems.join(corrections, "id", "left").select(
        "stem", coalesce("better", "spelling").alias("spelling")
    )


def _stem(spelling: Column) -> Column:
    return regexp_replace(spelling, r"[^\p{L}\p{N}]", "")


def _longest_spelling() -> Column:
    """Aggregate a stem's spellings to the longest, which preserves spacing and punctuation."""
    return F.max(struct(length("spelling"), "spelling"))["spelling"]


def _strip_suffixes(spelling: Column, payment_words: Sequence[str]) -> Column:
    words_pattern = "|".join(re.escape(word.lower()) for word in payment_words)
    for pattern in (
        _DOMAIN_SUFFIX_PATTERN,
        rf"(?: (?:{words_pattern}))+\z",
        _TRAILING_PUNCTUATION_PATTERN,
    ):
        spelling = regexp_replace(spelling, pattern, "")
    return spelling


def _display_name(spelling: Column) -> Column:
    # ``initcap`` only breaks words at spaces, so split after quotes, "(" and hyphens first.
    parts = split(spelling, r'(?<=["(-])')
    return array_join(transform(parts, lambda part: initcap(part)), "")
