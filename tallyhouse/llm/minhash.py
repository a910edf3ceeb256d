"""Shingling and MinHash sketches for locality-sensitive hashing (LSH) with tensored banding."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    collect_list,
    explode,
    posexplode,
    sort_array,
    xxhash64,
)

from tallyhouse.llm.columns import with_text_columns
from tallyhouse.llm.words import (
    GOLDEN_GAMMA,
    RaggedArray,
    WordBatch,
    sizes_to_offsets,
    mix64,
    shingle_hashes,
)
from tallyhouse.operators.partitioning import balanced_join


@dataclass(frozen=True)
class TensoredBanding:
    """LSH scheme with one hash table per pair of half keys (Andoni and Indyk, 2006).

    Each of the ``halves`` is a hash of ``minhashes_per_half`` minhashes. The defaults give 435
    tables with six minhashes per key from only 90 minhashes; standard banding would need 2,610.
    """

    halves: int = 30
    minhashes_per_half: int = 3

    def miss_probability(self, similarity: float) -> float:
        """Return the probability that two sets share no bucket (fewer than two half keys match)."""
        match_prob = similarity**self.minhashes_per_half
        return (1 - match_prob) ** (self.halves - 1) * (
            1 + (self.halves - 1) * match_prob
        )

    def half_keys(self, sets: RaggedArray) -> np.ndarray:
        """Return one row of half keys per set. Keys at different positions never collide."""
        non_empty = sets.sizes() > 0
        keys = np.tile(np.arange(self.halves, dtype=np.uint64), (len(non_empty), 1))
        seeds = np.arange(1, self.halves * self.minhashes_per_half + 1, dtype=np.uint64)
        offsets = sets.bounds[:-1][non_empty]
        permuted = np.empty_like(sets.values)
        for i, multiplier in enumerate(mix64(seeds * GOLDEN_GAMMA) | np.uint64(1)):
            minhashes = np.minimum.reduceat(
                np.multiply(sets.values, multiplier, out=permuted), offsets
            )
            half_idx = i % self.halves
            keys[non_empty, half_idx] = mix64(
                keys[non_empty, half_idx] * GOLDEN_GAMMA + minhashes
            )
        return keys.view(np.int64)


def with_minhash_sketch(
    texts: DataFrame, shingle_words: int, banding: TensoredBanding
) -> DataFrame:
    """Add ``n_shingles``, a 128-bit ``digest`` of the shingle set, and half keys (``halves``)."""

    def compute_sketches(batch: pa.Array) -> tuple:
        sets = shingle_sets(batch, shingle_words)
        return sets.sizes(), _hash_shingle_sets(sets), list(banding.half_keys(sets))

    schema = "n_shingles BIGINT, digest BINARY, halves ARRAY<BIGINT>"
    return with_text_columns(texts, "text", schema, lambda: compute_sketches)


def with_shingles(texts: DataFrame, shingle_words: int) -> DataFrame:
    """Add the full set of ``shingles`` and its ``digest``."""

    def compute_shingles(batch: pa.Array) -> tuple:
        sets = shingle_sets(batch, shingle_words)
        return [hashes.view(np.int64) for hashes in sets.split()], _hash_shingle_sets(
            sets
        )

    schema = "shingles ARRAY<BIGINT>, digest BINARY"
    return with_text_columns(texts, "text", schema, lambda: compute_shingles)


def build_lsh_buckets(sketches: DataFrame) -> DataFrame:
    """Return each ``node`` and its ``bucket`` in every table where it may collide with another.

    A half key unique to one node cannot produce a shared bucket. These keys are filtered out before
    pairing, so a text that shares none only shuffles its half keys.
    """
    half_keys = sketches.select("node", explode("halves").alias("half"))
    shared_keys = half_keys.groupBy("half").count().filter("count > 1").select("half")
    return (
        balanced_join(half_keys, shared_keys, ["half"], "left_semi")
        .groupBy("node")
        .agg(sort_array(collect_list("half")).alias("halves"))
        .select("node", "halves", posexplode("halves").alias("place", "first"))
        .selectExpr(
            "node", "first", "explode(slice(halves, place + 2, size(halves))) AS second"
        )
        .select("node", xxhash64("first", "second").alias("bucket"))
    )


def shingle_sets(texts: pa.Array, shingle_words: int) -> RaggedArray:
    """Return the sorted, distinct 64-bit shingle hashes of each text after ASCII lower-casing."""
    shingles = shingle_hashes(WordBatch(pc.ascii_lower(texts)).hashes(), shingle_words)
    for hashes in shingles.split():
        hashes.sort()
    unique_mask = np.ones(len(shingles.values) + 1, bool)
    unique_mask[1:-1] = shingles.values[1:] != shingles.values[:-1]
    unique_mask[shingles.bounds] = True
    return RaggedArray(
        shingles.values[unique_mask[:-1]],
        sizes_to_offsets(unique_mask)[shingles.bounds],
    )


def _hash_shingle_sets(sets: RaggedArray) -> list[bytes]:
    return [xxhash.xxh3_128_digest(hashes) for hashes in sets.split()]
