"""Near-duplicate document clustering using MinHash LSH with tensored banding.

Documents with identical shingle sets are deduplicated into one *node*. Two nodes are candidates if
they share an LSH bucket, and get an edge if their full sets meet the similarity threshold. Clusters
are the exact connected components of this graph, computed without enumerating each bucket's pairs:

1. Each node is verified against a few pivots from its buckets. This has a fixed cost per node and
   merges almost all of even a very large near-duplicate group into one component (``part``).
2. Buckets that still span several components are resolved exactly. Nodes that share too few
   shingles with all other components combined are pruned, which clears buckets caused by
   boilerplate. The remaining nodes are compared across components in tiles of bounded size.
"""

from contextlib import ExitStack
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    bool_or,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    first,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from tallyhouse.llm.columns import nest_row, with_memory_cleanup, unnest_row
from tallyhouse.llm.minhash import (
    TensoredBanding,
    build_lsh_buckets,
    with_shingles,
    with_minhash_sketch,
)
from tallyhouse.operators.graph import with_connected_component
from tallyhouse.operators.partitioning import balanced_join, broadcast_if_small
from tallyhouse.scratch import materialize, materialized

# More pivots reduce the work left for the tiled comparison. This never affects the result.
_PIVOTS_PER_NODE = 3
# Target shingles per block (one side of a tile), counting a fixed overhead for each node.
_BLOCK_SHINGLES = 200_000
_NODE_OVERHEAD = 200


def cluster_near_duplicates(
    docs: DataFrame,
    similarity: float = 0.75,
    shingle_words: int = 5,
    banding: TensoredBanding = TensoredBanding(),
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every row.

    Documents match if the Jaccard similarity of their shingle sets is at least ``similarity``.
    ``component_id`` is the smallest id in the connected component, and that document is marked
    ``kept``. There are no false positives. With the defaults, a pair exactly at the threshold is
    missed with probability 0.000002.

    A text with fewer than ``shingle_words`` words has one shingle. A null or wordless text has none
    and never matches. A row with a null id never matches and is kept with a null component.
    Duplicate rows get identical results. Other columns are not read, long texts are not truncated,
    and empty input returns no rows.
    """
    if not 0 < similarity <= 1:
        raise ValueError("The similarity must be above 0 and at most 1.")
    threshold = Fraction(similarity).limit_denominator(10_000)
    texts = docs.select(col(doc_id).alias("doc_id"), col(text).alias("text"))
    with ExitStack() as stack:

        def materialize_temp(df: DataFrame, label: str) -> DataFrame:
            return stack.enter_context(materialized(df, label))

        is_eligible = (col("n_shingles") > 0) & col("doc_id").isNotNull()
        sketches = with_minhash_sketch(texts, shingle_words, banding).drop("text")
        digest = when(is_eligible, col("digest"))
        sketches = materialize_temp(sketches.withColumn("digest", digest), "sketches")
        nodes = materialize_temp(_deduplicate_shingle_sets(sketches), "nodes")
        bucket_members = materialize_temp(
            _find_shared_buckets(build_lsh_buckets(nodes)), "buckets"
        )
        candidates = materialize_temp(
            nodes.join(bucket_members.select("node").distinct(), "node"), "candidates"
        )
        node_shingles = materialize_temp(
            _shingle_candidates(texts, candidates, shingle_words), "sets"
        )

        edges = _verify_pivot_edges(bucket_members, node_shingles, threshold)
        components = with_connected_component(candidates, "node", edges, "part")
        unresolved = _filter_multi_component_buckets(
            bucket_members.join(components.select("node", "part"), "node")
        )
        unresolved = materialize_temp(unresolved, "unsettled")
        if not unresolved.isEmpty():
            viable_nodes = _filter_by_shingle_overlap(
                unresolved.select("node", "part").distinct(), node_shingles, threshold
            )
            unresolved = materialize_temp(
                _filter_multi_component_buckets(unresolved.join(viable_nodes, "node")),
                "unsettled",
            )
        if not unresolved.isEmpty():
            node_features = node_shingles.join(
                candidates.select("node", "halves"), "node"
            )
            tiles = _assign_tiles(
                materialize_temp(
                    _group_candidate_components(unresolved, candidates), "families"
                )
            )
            edges = _find_cross_component_edges(tiles, node_features, threshold)
            components = with_connected_component(
                components, "part", edges, "whole"
            ).withColumn("part", col("whole"))
        return materialize(_label_documents(sketches, nodes, components), "classes")


def drop_near_duplicates(
    docs: DataFrame, clusters: DataFrame, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Return the documents that ``cluster_near_duplicates`` marked ``kept``, with all columns.

    Rows with the same id and text are deduplicated. All rows with a null id are retained.
    """
    doc_status = clusters.groupBy(col("doc_id").alias("id")).agg(
        bool_or("kept").alias("kept"), count("*").alias("rows")
    )
    duplicate_ids = materialize(
        doc_status.filter("NOT kept OR rows > 1").drop("rows"), "verdicts"
    )
    n_duplicate_ids = duplicate_ids.count()
    nested = nest_row(docs, id=col(doc_id))
    unique_rows = nested.join(
        broadcast_if_small(duplicate_ids, n_duplicate_ids), "id", "left_anti"
    )
    duplicate_rows = nested.join(
        broadcast_if_small(duplicate_ids.filter("kept"), n_duplicate_ids),
        "id",
        "left_semi",
    )
    deduplicated = duplicate_rows.groupBy("id", col("row").getField(text)).agg(
        first("row").alias("row")
    )
    return unnest_row(unique_rows.select("row").union(deduplicated.select("row")))


def _deduplicate_shingle_sets(sketches: DataFrame) -> DataFrame:
    """Assign a node id to each distinct shingle set, keeping its smallest ``doc_id``."""
    grouped = sketches.filter(col("digest").isNotNull()).groupBy(
        "digest", "n_shingles", "halves"
    )
    return grouped.agg(F.min("doc_id").alias("doc_id")).withColumn(
        "node", monotonically_increasing_id()
    )


def _find_shared_buckets(bucket_members: DataFrame) -> DataFrame:
    """Keep buckets with multiple nodes and add each bucket's smallest node id as its ``pivot``."""
    buckets = bucket_members.groupBy("bucket").agg(
        F.min("node").alias("pivot"), count("*").alias("size")
    )
    return balanced_join(
        bucket_members, buckets.filter("size > 1").drop("size"), ["bucket"]
    )


def _shingle_candidates(
    texts: DataFrame, candidates: DataFrame, shingle_words: int
) -> DataFrame:
    """Recompute shingles for one document per candidate, to avoid storing every document's set."""
    lookup = candidates.select("doc_id", "node", col("digest").alias("expected"))
    candidate_texts = texts.join(
        broadcast_if_small(lookup, candidates.count()), "doc_id"
    ).distinct()
    node_shingles = with_shingles(candidate_texts, shingle_words).filter(
        "digest = expected"
    )
    return node_shingles.select("node", "shingles")


def _verify_pivot_edges(
    bucket_members: DataFrame, node_shingles: DataFrame, threshold: Fraction
) -> DataFrame:
    """Compare each node with its most frequent pivots and return pairs that meet the threshold."""
    collision_counts = (
        bucket_members.filter("node != pivot").groupBy("node", "pivot").count()
    )
    rank = row_number().over(Window.partitionBy("node").orderBy(desc("count"), "pivot"))
    pairs = collision_counts.withColumn("place", rank).filter(
        col("place") <= _PIVOTS_PER_NODE
    )
    pair_shingles = balanced_join(
        pairs.join(node_shingles, "node"),
        node_shingles.toDF("pivot", "others"),
        ["pivot"],
    )
    overlap = size(array_intersect("shingles", "others")).cast("long")
    total_size = size("shingles").cast("long") + size("others")
    return pair_shingles.filter(
        _meets_jaccard_threshold(overlap, total_size, threshold)
    ).select("node", "pivot")


def _meets_jaccard_threshold(
    overlap: Column | np.ndarray, total_size: Column | np.ndarray, threshold: Fraction
) -> Column | np.ndarray:
    """Check ``overlap / (total_size - overlap) >= threshold`` using integer arithmetic."""
    return (
        overlap * (threshold.denominator + threshold.numerator)
        >= total_size * threshold.numerator
    )


def _filter_multi_component_buckets(bucket_members: DataFrame) -> DataFrame:
    """Keep members of multi-component buckets and add each bucket's ``lowest`` component id."""
    bucket_members = bucket_members.select("bucket", "node", "part")
    component_ranges = bucket_members.groupBy("bucket").agg(
        F.min("part").alias("lowest"), F.max("part").alias("top")
    )
    return balanced_join(
        bucket_members, component_ranges.filter("lowest < top").drop("top"), ["bucket"]
    )


def _filter_by_shingle_overlap(
    nodes: DataFrame, node_shingles: DataFrame, threshold: Fraction
) -> DataFrame:
    """Keep nodes whose component shares enough shingles with other components to allow a match.

    The shared count is an upper bound on a node's overlap with any node in another component.
    """
    shingled_nodes = nodes.join(node_shingles, "node")
    component_shingles = shingled_nodes.select(
        "part", explode("shingles").alias("shingle")
    ).distinct()
    shingle_stats = component_shingles.groupBy("shingle").agg(
        F.min("part").alias("part"), count("*").alias("parts")
    )
    unshared = shingle_stats.filter("parts = 1").select("part", lit(-1))
    signed_counts = component_shingles.select("part", lit(1).alias("sign")).union(
        unshared
    )
    shared_counts = signed_counts.groupBy("part").agg(F.sum("sign").alias("shared"))
    node_sizes = shingled_nodes.select(
        "node", "part", size("shingles").cast("long").alias("size")
    )
    has_min_overlap = (
        col("shared") * threshold.denominator >= col("size") * threshold.numerator
    )
    return (
        balanced_join(node_sizes, shared_counts, ["part"])
        .filter(has_min_overlap)
        .select("node")
    )


def _group_candidate_components(
    unresolved: DataFrame, candidates: DataFrame
) -> DataFrame:
    """Group components that share buckets into a ``family`` to shuffle sets once, not per table."""
    nodes = unresolved.select("node", "part").distinct()
    weights = candidates.select(
        "node", (col("n_shingles") + _NODE_OVERHEAD).alias("weight")
    )
    return with_connected_component(
        nodes.join(weights, "node"),
        "part",
        unresolved.select("part", "lowest"),
        "family",
    )


def _assign_tiles(nodes: DataFrame) -> DataFrame:
    """Hash each node to a ``block`` in its ``family`` and list the ``partners`` to compare it with.

    The largest component by weight gets dedicated blocks with negative ids, which do not need to be
    compared with each other.
    """
    component_weights = nodes.groupBy("family", "part").agg(
        F.sum("weight").alias("weight")
    )
    layout = component_weights.groupBy("family").agg(
        F.max(struct("weight", "part"))["part"].alias("core"),
        ceil(F.max("weight") / _BLOCK_SHINGLES).alias("inner"),
        ceil((F.sum("weight") - F.max("weight")) / _BLOCK_SHINGLES).alias("outer"),
    )
    in_largest_component = col("part") == col("core")
    node_hash = xxhash64("node")
    block = when(in_largest_component, -1 - pmod(node_hash, "inner")).otherwise(
        pmod(node_hash, "outer")
    )
    partner_blocks = sequence(
        when(in_largest_component, 0).otherwise(-col("inner")), col("outer") - 1
    )
    return balanced_join(nodes, layout, ["family"]).select(
        "node", "part", "family", block.alias("block"), partner_blocks.alias("partners")
    )


def _find_cross_component_edges(
    tiles: DataFrame, node_features: DataFrame, threshold: Fraction
) -> DataFrame:
    """Verify cross-component candidate pairs in each tile and return edges between components."""

    def find_tile_edges(tile: pa.Table) -> pa.Table:
        sets = tile["shingles"].combine_chunks()
        encoded = sets.flatten().dictionary_encode()
        sizes = sets.value_lengths().to_numpy().astype(np.int64)
        shingle_ids = encoded.indices.to_numpy()
        offsets = np.cumsum(sizes) - sizes
        half_keys = (
            tile["halves"].combine_chunks().flatten().to_numpy().reshape(len(tile), -1)
        )
        components = tile["part"].to_numpy().copy()
        blocks = tile["block"].to_numpy()
        partner_mask, edges = blocks == blocks.min(), []
        for node in np.flatnonzero(blocks == blocks.max()):
            partner_mask[node] = False
            candidate_mask = (
                partner_mask
                & (components != components[node])
                & ((half_keys == half_keys[node]).sum(axis=1) > 1)
            )
            if not candidate_mask.any():
                continue
            shingle_mask = np.zeros(len(encoded.dictionary), bool)
            shingle_mask[shingle_ids[offsets[node] : offsets[node] + sizes[node]]] = (
                True
            )
            overlap = np.add.reduceat(
                shingle_mask[shingle_ids], offsets, dtype=np.int64
            )
            matched = np.unique(
                components[
                    candidate_mask
                    & _meets_jaccard_threshold(overlap, sizes + sizes[node], threshold)
                ]
            )
            edges += [(components[node], other) for other in matched]
            components[np.isin(components, matched)] = components[node]
        return pa.table(
            list(np.array(edges, np.int64).reshape(-1, 2).T), ["part", "other"]
        )

    tile_rows = tiles.join(node_features, "node").withColumn(
        "partner", explode("partners")
    )
    tile_rows = tile_rows.withColumns(
        {"low": least("block", "partner"), "high": greatest("block", "partner")}
    )
    by_tile = tile_rows.drop("partners").groupBy("family", "low", "high")
    return by_tile.applyInArrow(
        with_memory_cleanup(find_tile_edges), "part BIGINT, other BIGINT"
    )


def _label_documents(
    sketches: DataFrame, nodes: DataFrame, components: DataFrame
) -> DataFrame:
    min_doc_ids = components.groupBy("part").agg(F.min("doc_id").alias("smallest"))
    clustered_nodes = balanced_join(
        components.select("node", "part"), min_doc_ids, ["part"]
    )
    labels = nodes.join(clustered_nodes, "node", "left").select(
        "digest", coalesce("smallest", "doc_id").alias("label")
    )
    labelled = balanced_join(sketches.drop("halves"), labels, ["digest"], "left")
    component_id = coalesce("label", "doc_id")
    return labelled.select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("doc_id")).alias("kept"),
    )
