"""Set similarity operators: top-N overlaps and near-duplicate detection.

Both operators take *memberships*: distinct, non-null rows of ``set_id`` and ``member``.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_xor,
    broadcast,
    ceil,
    col,
    collect_list,
    desc,
    explode,
    expr,
    greatest,
    inline,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    xxhash64,
)

from tallyhouse.operators.partitioning import balanced_join, repartition_small_scan
from tallyhouse.operators.ranking import top_n_per_key
from tallyhouse.scratch import materialize

TILE_SIZE = 256
# Members of more than WIDE_FROM sets are frequent. The top WIDE_MEMBERS are counted by bitmask.
WIDE_FROM = 500
WIDE_MEMBERS = 1_024
# Bitmasks are compared in blocks of about this size, one small batch of rows at a time.
MASK_BLOCK = 2_048
_BATCH_ROWS = 128


def find_top_overlaps(
    memberships_df: DataFrame, count: int, min_shared: int
) -> DataFrame:
    """Return the exact top ``count`` partners of each set, ranked by number of shared members.

    The output columns are ``set_id``, ``rank``, ``partner``, ``shared`` and ``jaccard``. Partners
    must share at least ``min_shared`` members, and ties are broken by the lowest partner ID.

    Pair generation is quadratic in the number of sets containing a member. The most frequent
    members therefore skip it: each is one bit in a per-set mask, and their overlap is computed
    from the masks.
    """
    memberships_df = materialize(memberships_df, "memberships")
    frequencies_df = (
        memberships_df.groupBy("member").count().filter(col("count") > WIDE_FROM)
    )
    frequent_members = (
        frequencies_df.orderBy(desc("count"), "member")
        .limit(WIDE_MEMBERS)
        .select("member")
        .toArrow()
    )
    mask_cols = [f"mask_{index}" for index in range(len(frequent_members) // 64 + 1)]
    sets_df = _with_bitmasks(memberships_df, frequent_members, mask_cols).filter(
        col("size") >= min_shared
    )
    sets_df = sets_df.select(
        "set_id", struct("set_id", "size", *mask_cols).alias("item")
    )
    is_frequent = col("member").isin(frequent_members["member"].to_pylist())
    infrequent_df = balanced_join(
        memberships_df.filter(~is_frequent), sets_df, ["set_id"]
    )
    cooccurrences_df = _generate_tiled_pairs(
        infrequent_df.select(col("member").alias("group"), "item")
    )
    pair_cols = "set_id", "partner", "sizes", "wide"
    pair_counts_df = (
        _flatten_pairs(cooccurrences_df, mask_cols)
        .groupBy(*pair_cols)
        .agg(F.count("*").alias("narrow"))
    )
    reversed_pair = struct(
        col("partner").alias("set_id"), col("set_id").alias("partner")
    )
    symmetric_pairs = inline(array(struct("set_id", "partner"), reversed_pair))
    pairs_df = pair_counts_df.select(symmetric_pairs, "sizes", "wide", "narrow")
    if len(frequent_members) >= min_shared:
        mask_pairs_df = _flatten_pairs(
            _find_candidates_by_mask(sets_df, mask_cols, count, min_shared), mask_cols
        )
        mask_pairs_df = mask_pairs_df.withColumn("narrow", lit(0))
        pairs_df = (
            pairs_df.unionByName(mask_pairs_df)
            .groupBy(*pair_cols)
            .agg(F.max("narrow").alias("narrow"))
        )

    shared_count = col("narrow") + col("wide")
    metrics = {
        "shared": shared_count,
        "jaccard": shared_count / (col("sizes") - shared_count),
    }
    scored_df = pairs_df.filter(shared_count >= min_shared).withColumns(metrics)
    top_df = top_n_per_key(scored_df, ["set_id"], [desc("shared"), "partner"], count)
    return top_df.select("set_id", "rank", "partner", "shared", "jaccard")


def _with_bitmasks(
    memberships_df: DataFrame, frequent_members: pa.Table, mask_cols: list[str]
) -> DataFrame:
    """Compute each set's ``size`` and a bitmask of its frequent members, 64 per mask column."""
    bit_positions = frequent_members.append_column(
        "bit", pa.array(range(len(frequent_members)), pa.int32())
    )
    bit_positions_df = broadcast(
        memberships_df.sparkSession.createDataFrame(bit_positions)
    )
    mask_exprs = (
        expr(f"bit_or(if(bit DIV 64 = {index}, shiftleft(1L, bit), 0L))").alias(
            mask_col
        )
        for index, mask_col in enumerate(mask_cols)
    )
    grouped = memberships_df.join(bit_positions_df, "member", "left").groupBy("set_id")
    return grouped.agg(F.count("*").alias("size"), *mask_exprs)


def _flatten_pairs(pairs_df: DataFrame, mask_cols: list[str]) -> DataFrame:
    """Project item pairs to their IDs, combined size and mask overlap to reduce shuffle size."""
    return pairs_df.select(
        "a.set_id",
        col("b.set_id").alias("partner"),
        (col("a.size") + col("b.size")).alias("sizes"),
        sum(
            expr(f"bit_count(a.{mask_col} & b.{mask_col})") for mask_col in mask_cols
        ).alias("wide"),
    )


def _find_candidates_by_mask(
    sets_df: DataFrame, mask_cols: list[str], count: int, min_shared: int
) -> DataFrame:
    """Find the pairs ``a``, ``b`` that could rank in the top ``count`` on frequent members alone.

    Sets with the same mask tie on those members, so only the lowest few set IDs per mask are needed
    as representatives. Blocks of distinct masks are compared with blocks of representatives, and
    only each mask's top matches are emitted. Each comparison is a bit count, which is hundreds of
    times cheaper than generating and aggregating a pair.
    """
    # Keep one extra candidate, since a set may match itself.
    max_candidates = count + 1

    def select_top_candidates(masks: pa.Table, representatives: pa.Table) -> pa.Table:
        representatives = representatives.sort_by("set_id")
        query_words, candidate_words = (
            [table[mask_col].to_numpy().view(np.uint64) for mask_col in mask_cols]
            for table in (masks, representatives)
        )
        top_n = min(max_candidates, len(representatives))
        top_indices = [np.zeros(0, int)]
        for start in range(0, len(masks) if top_n else 0, _BATCH_ROWS):
            batch_slice = slice(start, start + _BATCH_ROWS)
            shared_counts = sum(
                np.bitwise_count(a[batch_slice, None] & b).astype(int)
                for a, b in zip(query_words, candidate_words)
            )
            sort_keys = np.arange(len(representatives)) - shared_counts * len(
                representatives
            )
            top_indices.append(np.argpartition(sort_keys, top_n - 1)[:, :top_n].ravel())
        repeated_masks = masks.select(mask_cols).take(
            np.repeat(np.arange(len(masks)), top_n)
        )
        return repeated_masks.append_column(
            "b", representatives["item"].take(np.concatenate(top_indices))
        )

    eligible_df = sets_df.select("item.*", "item").filter(
        sum(map(bit_count, mask_cols)) >= min_shared
    )
    representatives_df = materialize(
        top_n_per_key(eligible_df, mask_cols, ["set_id"], max_candidates), "leaders"
    )
    num_blocks = representatives_df.count() // MASK_BLOCK + 1
    blocked_df = representatives_df.withColumn(
        "own", pmod(F.hash("set_id"), lit(num_blocks))
    )
    blocked_df = blocked_df.withColumn(
        "other", explode(sequence(lit(0), lit(num_blocks - 1)))
    )
    query_masks_df = (
        blocked_df.filter("rank = 1")
        .select("own", "other", *mask_cols)
        .toDF("row", "column", *mask_cols)
    )
    cogrouped = query_masks_df.groupBy("row", "column").cogroup(
        blocked_df.groupBy("other", "own")
    )
    candidates_df = cogrouped.applyInArrow(
        select_top_candidates,
        representatives_df.select(*mask_cols, col("item").alias("b")).schema,
    )
    shared_count = sum(
        expr(f"bit_count({mask_col} & b.{mask_col})") for mask_col in mask_cols
    )
    top_df = top_n_per_key(
        candidates_df, mask_cols, [shared_count.desc(), "b.set_id"], max_candidates
    )
    pairs_df = balanced_join(eligible_df, top_df, mask_cols).select(
        col("item").alias("a"), "b"
    )
    return pairs_df.filter(col("a") != col("b"))


def find_similar_sets(
    memberships_df: DataFrame,
    threshold: float,
    num_bands: int = 128,
    band_size: int = 5,
) -> DataFrame:
    """Return pairs ``a`` < ``b`` whose Jaccard similarity is at least ``threshold``.

    MinHash LSH generates candidate pairs, then ``shared`` and ``jaccard`` are computed exactly. A
    pair with similarity s is found with probability 1 - (1 - s ** band_size) ** num_bands: by
    default 98% at 0.5 and over 99.99% at 0.6. Identical sets are hashed and compared only once.
    """
    memberships_df = materialize(
        memberships_df.hint("rebalance", "set_id"), "memberships"
    )
    canonical_map_df = materialize(_group_identical_sets(memberships_df), "twins")
    canonical_sets_df = canonical_map_df.filter(
        col("set_id") == col("original")
    ).select("set_id", "size")
    repartitioned_df = repartition_small_scan(memberships_df, run_length=1_024)
    band_keys_df = _band_keys(repartitioned_df, num_bands, band_size).join(
        canonical_sets_df, "set_id"
    )
    lsh_pairs_df = _generate_tiled_pairs(
        band_keys_df.select("group", struct("size", "set_id").alias("item"))
    )
    # Items sort by size, so prune pairs where ``a`` is too small to reach the threshold.
    candidates_df = lsh_pairs_df.filter(
        col("a.size") >= threshold * col("b.size")
    ).distinct()

    probes_df = balanced_join(
        candidates_df.select("a", "b", "a.set_id"), memberships_df, ["set_id"]
    )
    jaccard = col("shared") / (col("a.size") + col("b.size") - col("shared"))
    verified_df = (
        probes_df.withColumn("set_id", col("b.set_id"))
        .join(memberships_df, ["set_id", "member"], "left_semi")
        .groupBy("a", "b")
        .agg(F.count("*").alias("shared"))
        .filter(jaccard >= threshold)
        .select("a.set_id", "b.set_id", "shared", jaccard)
        .toDF("first", "second", "shared", "jaccard")
    )
    return _expand_duplicate_sets(verified_df, canonical_map_df)


def _group_identical_sets(memberships_df: DataFrame) -> DataFrame:
    """Return each set's ``size`` and canonical ID ``original``, the lowest among identical sets."""
    fingerprint_parts = (bit_xor(xxhash64(lit(seed), "member")) for seed in (-1, -2))
    sets_df = memberships_df.groupBy("set_id").agg(
        F.count("*").alias("size"), struct(*fingerprint_parts).alias("fingerprint")
    )
    canonical_sets_df = sets_df.groupBy("size", "fingerprint").agg(
        F.min("set_id").alias("original")
    )
    return balanced_join(sets_df, canonical_sets_df, ["size", "fingerprint"]).drop(
        "fingerprint"
    )


def _band_keys(memberships_df: DataFrame, num_bands: int, band_size: int) -> DataFrame:
    """Return one row per set and band; sets with the same band signature share a ``group``."""
    hashed_df = memberships_df.select("set_id", xxhash64("member").alias("member"))
    banded_df = hashed_df.withColumn("band", explode(sequence(lit(1), lit(num_bands))))
    min_hashes = (
        F.min(xxhash64("member", "band", lit(seed))) for seed in range(band_size)
    )
    keys_df = banded_df.groupBy("set_id", "band").agg(
        xxhash64(*min_hashes).alias("group")
    )
    return keys_df.drop("band")


def _expand_duplicate_sets(
    pairs_df: DataFrame, canonical_map_df: DataFrame
) -> DataFrame:
    """Expand pairs of canonical sets to all their duplicates, and add pairs of identical sets."""
    duplicates_df = canonical_map_df.filter(col("set_id") != col("original"))
    pairs_df = pairs_df.union(
        duplicates_df.select("original", "original", "size", lit(1.0)).distinct()
    )
    for canonical_col, set_id_col in (("first", "x"), ("second", "y")):
        mapping_df = canonical_map_df.select("original", "set_id").toDF(
            canonical_col, set_id_col
        )
        pairs_df = balanced_join(mapping_df, pairs_df, [canonical_col])
    is_unique_pair = (col("first") != col("second")) | (col("x") < col("y"))
    ordered_ids = least("x", "y").alias("a"), greatest("x", "y").alias("b")
    return pairs_df.filter(is_unique_pair).select(*ordered_ids, "shared", "jaccard")


def _generate_tiled_pairs(df: DataFrame) -> DataFrame:
    """Generate all pairs ``a`` < ``b`` of ``item`` values within each ``group``.

    Groups are split into tiles of about ``TILE_SIZE`` items, and each pair of tiles gets its own
    join key, so no task holds a large group. Aggregate the result directly, so that pairs are
    combined map-side instead of being shuffled individually.
    """
    sizes_df = df.groupBy("group").count().filter(col("count") > 1)
    sizes_df = sizes_df.select("group", ceil(col("count") / TILE_SIZE).alias("tiles"))
    tiles_df = (
        balanced_join(df, sizes_df, ["group"])
        .groupBy("group", "tiles", pmod(xxhash64("item"), "tiles").alias("tile"))
        .agg(sort_array(collect_list("item")).alias("items"))
        .withColumn("other", explode(sequence(lit(0), col("tiles") - 1)))
        .select("group", "tile", "other", "items")
    )
    other_tiles_df = tiles_df.toDF("group", "other", "tile", "others")
    tile_pairs_df = tiles_df.filter("tile <= other").join(
        other_tiles_df, ["group", "tile", "other"]
    )
    left_items_df = tile_pairs_df.select(
        "tile", "other", "others", posexplode("items").alias("place", "x")
    )
    right_items = expr(
        "if(tile = other, slice(others, place + 2, size(others)), others)"
    )
    pairs_df = left_items_df.select("x", explode(right_items).alias("y"))
    return pairs_df.select(least("x", "y").alias("a"), greatest("x", "y").alias("b"))
