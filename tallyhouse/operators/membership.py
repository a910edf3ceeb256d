"""Bloom filtering to identify rows with no matching join key before the shuffle."""

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    coalesce,
    col,
    expr,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

# This load factor gives a false positive rate of about 3%.
_KEYS_PER_BLOCK = 32
_WORDS_PER_BLOCK = 4
# Caps the broadcast size. Excess keys add false positives, but never cause false negatives.
MAX_BLOCKS = 500_000


def with_bloom_filter_match(df: DataFrame, keys_df: DataFrame, name: str) -> DataFrame:
    """Add a boolean column ``name`` that is false only if the row has no match in ``keys_df``.

    Rows are matched on all columns of ``keys_df`` using a split block Bloom filter: each key sets
    one bit in every word of one block. The blocks are aggregated into a small table and broadcast,
    so ``df`` is not shuffled.
    """
    num_blocks = min(MAX_BLOCKS, 1 + keys_df.count() // _KEYS_PER_BLOCK)
    bitmasks = {
        f"_word{n}": expr(f"shiftleft(1L, int(shiftright(_hash, {6 * n}) & 63))")
        for n in range(_WORDS_PER_BLOCK)
    }

    def with_hash_and_block(input_df: DataFrame) -> DataFrame:
        block = pmod(shiftright("_hash", 6 * _WORDS_PER_BLOCK), lit(num_blocks))
        return input_df.withColumn("_hash", xxhash64(*keys_df.columns)).withColumn(
            "_block", block
        )

    bloom_df = (
        with_hash_and_block(keys_df)
        .groupBy("_block")
        .agg(*(bit_or(bitmasks[word]).alias(word) for word in bitmasks))
    )
    all_bits_set = reduce(
        and_, (col(word).bitwiseAND(mask) != 0 for word, mask in bitmasks.items())
    )
    joined_df = with_hash_and_block(df).join(broadcast(bloom_df), "_block", "left")
    return joined_df.select(*df.columns, coalesce(all_bits_set, lit(False)).alias(name))
