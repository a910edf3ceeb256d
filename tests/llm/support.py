"""Helpers for building small test corpora. All text, names, numbers and credentials are fake."""

from collections.abc import Iterable
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
SYLLABLES = {
    "en": "th er on an re he in ed nd ha at en es ing ly wh".split(),
    "de": "en er ch ung ein ge sch ie keit ä ü ber lich zu".split(),
    "es": "ción os as ñ que ado ll rr ez mente ci ue ra í".split(),
}
FUNCTION_WORDS = {
    "en": "the of and to in",
    "de": "der die und den zu",
    "es": "de la que el y",
}
# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "row",
    "key",
    "part",
    "digest",
    "hashes",
    "label",
    "rank",
    "node",
    "id",
    "a.b",
)


def generate_text(seed: int, num_words: int, lang: str = "en") -> str:
    """Generate deterministic sentences from synthetic words and real function words."""
    rng = Random(f"{lang}{seed}")

    def generate_word(position: int) -> str:
        if rng.random() < 0.3:
            word = rng.choice(FUNCTION_WORDS[lang].split())
        else:
            word = "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        return (
            word.capitalize()
            if position % 12 == 0
            else word + "." * (position % 12 == 11)
        )

    return " ".join(map(generate_word, range(num_words)))


def replace_words(text: str, positions: Iterable[int], prefix: str = "edit") -> str:
    """Replace the words at the given positions with numbered placeholders."""
    words = text.split()
    for position in positions:
        words[position] = f"{prefix}{position}"
    return " ".join(words)


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a documents DataFrame from (doc_id, text[, lang[, source]]) tuples."""
    padded = [(*row, None, None)[:4] for row in rows]
    records = [
        dict(zip(DOCUMENT_SCHEMA.names, (*row, len(row[1] or "") or None)))
        for row in padded
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, DOCUMENT_SCHEMA)
    ).coalesce(3)


def make_documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential IDs starting at 0."""
    return documents(spark, enumerate(texts))


def with_conflicting_columns(df: DataFrame, *extra_columns: str) -> DataFrame:
    """Add sentinel columns to detect name collisions with an operator's internal columns."""
    return df.select(
        "*",
        *(lit("mine").alias(name) for name in (*CONFLICTING_COLUMNS, *extra_columns)),
    )


def collect_sorted_rows(df: DataFrame, sort_key: str = "doc_id") -> list[dict]:
    """Collect all rows as dicts, ordered by ``sort_key`` with nulls last."""
    return df.toArrow().sort_by(sort_key).to_pylist()


def assert_clashing_columns_preserved(rows: list[dict]) -> None:
    assert rows and all(
        row[name] == "mine" for row in rows for name in CONFLICTING_COLUMNS
    )
