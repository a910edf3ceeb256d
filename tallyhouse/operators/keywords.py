"""Finding which of many keywords a text contains."""

from collections.abc import Mapping, Sequence

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, lit

from tallyhouse.functions.nested import collection_literal

# From about this many keywords on, one pass of an automaton beats one search per keyword by more
# than it costs to hand the text to Python.
AUTOMATON_MIN_KEYWORDS = 24


def match_keywords(text: Column, tags: Mapping[str, Sequence[int]]) -> Column:
    """Return the tags of all keywords that occur in the text, each once and in no fixed order.

    ``tags`` maps non-empty keywords to the numbers that stand for them. Null text has no hits.
    Long lists use an Aho-Corasick automaton.
    """
    if len(tags) >= AUTOMATON_MIN_KEYWORDS:
        return hits_by_automaton(text, tags)
    return hits_by_search(text, tags)


def hits_by_search(text: Column, tags: Mapping[str, Sequence[int]]) -> Column:
    """Search for each keyword in turn, with built-in functions only."""
    entries = [
        {"keyword": keyword, "tag": tag} for keyword in tags for tag in tags[keyword]
    ]
    table = collection_literal(entries, "ARRAY<STRUCT<keyword: STRING, tag: INT>>")
    return F.filter(table, lambda entry: text.contains(entry["keyword"]))["tag"]


def hits_by_automaton(text: Column, tags: Mapping[str, Sequence[int]]) -> Column:
    """Scan each distinct text of an Arrow batch once, however many keywords there are."""
    automaton = ahocorasick.Automaton()
    for keyword, its_tags in tags.items():
        automaton.add_word(keyword, its_tags)
    automaton.make_automaton()

    @arrow_udf("array<int>")
    def find_keywords(batch: pa.Array) -> pa.Array:
        encoded = batch.dictionary_encode()
        hits = [
            list({tag for _, found in automaton.iter(value) for tag in found})
            for value in encoded.dictionary.to_numpy(zero_copy_only=False)
        ]
        return pa.array(hits, pa.list_(pa.int32())).take(encoded.indices)

    return find_keywords(coalesce(text, lit("")))
