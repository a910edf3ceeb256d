"""Benchmark contamination detection using an exact prefix filter. No Python runs on executors.

A document window that is similar to a benchmark item contains a known fraction of the item's
weight. It must therefore contain one of the item's rarer shingles, so only those are indexed
(Chaudhuri et al., 2006). Every window around a hit is then verified by its exact weighted-shingle
similarity. The index is probed during the document scan, so only passages with enough overlap
with an item are shuffled.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_except,
    array_intersect,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    desc,
    explode,
    flatten,
    floor,
    greatest,
    least,
    lit,
    log,
    lower,
    map_filter,
    map_from_entries,
    map_keys,
    md5,
    pmod,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    transform_values,
    unhex,
    xxhash64,
)

from tallyhouse.llm.columns import nest_row, readable, unnest_row
from tallyhouse.operators.partitioning import balanced_join, broadcast_if_small
from tallyhouse.operators.shaping import evaluate_once
from tallyhouse.scratch import materialize, materialized

# A run of letters and digits, or one character of a script that is written without spaces.
_WORD_PATTERN = r"[\p{L}\p{M}\p{N}&&[^\x{3040}-\x{9FFF}]]+|[\x{3040}-\x{9FFF}]"
# Relative tolerance for the filters, so rounding cannot drop a window exactly at the threshold.
_EPSILON = 1e-9


def flag_contamination(
    docs: DataFrame,
    items: DataFrame,
    min_similarity: float = 0.5,
    *,
    shingle_words: int = 2,
    index_rows: int = 1_000_000,
    text: str = "text",
) -> DataFrame:
    """Add ``contaminated``, the sorted matching ``item_ids``, and the highest ``similarity``.

    ``items`` has ``item_id`` and ``text``. Case, punctuation and spacing are ignored. An item
    matches, whether verbatim, edited or partial, if and only if a window of the document reaches
    ``min_similarity``, which must be positive. A window starts at any word and is as long as the
    item, unless the document ends first. The similarity is the weighted Jaccard similarity of their
    shingles. A shingle has weight 1, or less if it occurs in several items, so that a shared
    template alone does not count as contamination.

    The items are broadcast in batches of about ``index_rows`` shingles, with two scans of the
    documents per batch: one counts the shingles and one searches. This does not change the result.

    Texts and items that are null or shorter than a shingle match nothing; such a document is clean,
    with no items and similarity 0. Items with identical texts are all listed, each id once, and an
    item with a null id can match but is not listed. Long texts are not truncated, and duplicate
    rows get equal results. Without items all documents are clean. Empty input returns no rows.
    """
    if min_similarity <= 0:
        raise ValueError(
            "min_similarity must be positive, or every text would hold every item."
        )
    with materialized(
        _compute_item_weights(items, shingle_words), "items"
    ) as weighted_items:
        weighted_items = weighted_items.withColumn(
            "needed", col("total") * min_similarity * (1 - _EPSILON)
        )
        passages = _find_candidate_passages(
            docs, weighted_items, shingle_words, index_rows, text
        )
        windows = _explode_windows(
            balanced_join(passages, weighted_items.drop("weights"), ["item"])
        )
        scored_windows = evaluate_once(windows, similarity=_weighted_similarity())
        matches = scored_windows.filter(col("similarity") >= min_similarity).groupBy(
            "digest"
        )
        item_ids = sort_array(array_distinct(flatten(collect_set("item_ids"))))
        matches = matches.agg(
            item_ids.alias("item_ids"), F.max("similarity").alias("similarity")
        )
        matches = materialize(matches, "contaminated")

    n_entries = matches.agg(F.sum(size("item_ids") + 1)).first()[0] or 0
    flagged_df = nest_row(docs, digest=_content_hash(text)).join(
        broadcast_if_small(matches, n_entries), "digest", "left"
    )
    flagged_df = flagged_df.withColumns(
        {
            "contaminated": col("similarity").isNotNull(),
            "item_ids": coalesce("item_ids", array()),
            "similarity": coalesce("similarity", lit(0.0)),
        }
    )
    return unnest_row(flagged_df, "contaminated", "item_ids", "similarity")


def _content_hash(text: str) -> Column:
    """Hash the text for use as a join key, since document ids may be missing or duplicated."""
    return unhex(md5(readable(text)))


def _shingle_texts(
    df: DataFrame, text: str, shingle_words: int, key: Column
) -> DataFrame:
    """Return ``key`` and each text's ordered shingle ``hashes``, dropping texts that have none."""
    words = regexp_extract_all(lower(readable(text)), lit(_WORD_PATTERN), 0)
    words_df = df.select(key, explode(array(words)).alias("words"))
    hashes = transform(
        sequence(lit(0), size("words") - shingle_words),
        lambda pos: xxhash64(
            *(col("words")[pos + offset] for offset in range(shingle_words))
        ),
    )
    return (
        words_df.filter(size("words") >= shingle_words)
        .withColumn("hashes", hashes)
        .drop("words")
    )


def _compute_item_weights(items: DataFrame, shingle_words: int) -> DataFrame:
    """Return one row per distinct ``item``, with its ``shingles``, their ``weights`` and ``total``.

    ``discounts`` maps the few shingles with a weight below 1 to ``1 - weight``.
    """
    distinct_items = (
        _shingle_texts(items, "text", shingle_words, col("item_id"))
        .groupBy("hashes")
        .agg(collect_set("item_id").alias("item_ids"))
        .withColumn("item", xxhash64("hashes"))
    )
    item_shingles = distinct_items.select(
        "item", explode(array_distinct("hashes")).alias("shingle")
    )
    weights = item_shingles.groupBy("shingle").agg(
        (1 / (1 + log(count("*")))).alias("weight")
    )
    by_item = balanced_join(item_shingles, weights, ["shingle"]).groupBy("item")
    entries = sort_array(collect_list(struct("shingle", "weight")))
    weighted_items = distinct_items.join(
        by_item.agg(map_from_entries(entries).alias("weights")), "item"
    )
    downweighted = map_filter("weights", lambda _, weight: weight < 1)
    return weighted_items.select(
        "item",
        "item_ids",
        "weights",
        size("hashes").alias("length"),
        map_keys("weights").alias("shingles"),
        transform_values(downweighted, lambda _, weight: 1 - weight).alias("discounts"),
    ).withColumn("total", _shared_weight(col("shingles")))


def _find_candidate_passages(
    docs: DataFrame, items: DataFrame, shingle_words: int, index_rows: int, text: str
) -> DataFrame:
    """Return ``digest``, ``item`` and each ``passage`` in which a matching window may start."""
    shingled_docs = _shingle_texts(
        docs, text, shingle_words, _content_hash(text).alias("digest")
    )
    doc_shingles = (
        evaluate_once(shingled_docs, hashes=col("hashes"))
        .withColumn("at", explode(sequence(lit(0), size("hashes") - 1)))
        .withColumn("shingle", col("hashes")[col("at")])
    )

    def search_batch(item_batch: DataFrame) -> DataFrame:
        with materialized(_index(doc_shingles, item_batch), "index") as index:
            return materialize(
                _probe_shingle_index(doc_shingles, index, item_batch), "hits"
            )

    n_batches = (items.agg(F.sum(size("shingles"))).first()[0] or 0) // index_rows + 1
    batch_id = pmod("item", lit(n_batches))
    return reduce(
        DataFrame.union,
        (search_batch(items.filter(batch_id == i)) for i in range(n_batches)),
    )


def _index(doc_shingles: DataFrame, items: DataFrame) -> DataFrame:
    """Build a ``shingle`` to ``item`` prefix index in which every matching window has a hit.

    Omits shingles that occur in no document, and each item's most frequent shingles while their
    cumulative weight stays below ``needed``.
    """
    item_shingles = items.select(
        "item", "needed", explode("weights").alias("shingle", "weight")
    )
    distinct_shingles = broadcast(item_shingles.select("shingle").distinct())
    counts = doc_shingles.join(distinct_shingles, "shingle").groupBy("shingle").count()
    cumulative_weight = F.sum("weight").over(
        Window.partitionBy("item").orderBy(desc("count"), "shingle")
    )
    cumulative_df = balanced_join(item_shingles, counts, ["shingle"]).withColumn(
        "so_far", cumulative_weight
    )
    return cumulative_df.filter(col("so_far") >= col("needed")).select(
        "shingle", "item"
    )


def _probe_shingle_index(
    doc_shingles: DataFrame, index: DataFrame, items: DataFrame
) -> DataFrame:
    """Look up document shingles in the index and extract the passages around each hit.

    Passages begin one item length apart and cover all windows that start before the next one, so
    the many hits from one quotation deduplicate to a few passages.
    """
    pos, length = col("at"), col("length")
    min_start = greatest(pos - length + 1, lit(0))
    hits = doc_shingles.join(broadcast(index), "shingle").join(
        broadcast(items.select("item", "length", "shingles", "needed")), "item"
    )
    hits = hits.filter(
        _has_min_overlap(F.slice("hashes", min_start + 1, pos + length - min_start))
    )
    passage_ids = sequence(
        floor(min_start / length).cast("int"), floor(pos / length).cast("int")
    )
    passage = F.slice("hashes", col("part") * length + 1, 2 * length - 1).alias(
        "passage"
    )
    return (
        hits.withColumn("part", explode(passage_ids))
        .select("digest", "item", passage)
        .distinct()
    )


def _explode_windows(passages: DataFrame) -> DataFrame:
    """Explode each passage into the sliding windows (``stretch``) that can reach the threshold."""
    starts = explode(sequence(lit(1), least("length", size("passage"))))
    window_hashes = F.slice("passage", col("start"), col("length"))
    windows = passages.withColumn("start", starts).withColumn("stretch", window_hashes)
    return windows.filter(_has_min_overlap(col("stretch")))


def _has_min_overlap(hashes: Column) -> Column:
    """Check the shared shingle count against ``needed``. It bounds the weight, as weights are <= 1."""
    return size(array_intersect(hashes, "shingles")) >= col("needed")


def _shared_weight(hashes: Column) -> Column:
    downweighted = array_intersect(map_keys("discounts"), hashes)
    discount = aggregate(
        downweighted, lit(0.0), lambda acc, key: acc + col("discounts")[key]
    )
    return size(array_intersect("shingles", hashes)) - discount


def _weighted_similarity() -> Column:
    n_unmatched = size(array_except("stretch", "shingles"))
    return _shared_weight(col("stretch")) / (col("total") + n_unmatched)
