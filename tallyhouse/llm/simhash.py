"""Spark expressions for sliding-window SimHash fingerprints and multi-index Hamming search.

A fingerprint bit is set if it is set in most of the window's feature hashes (Charikar, 2002). The
64 bit counts are *bit-sliced*: column ``count_k`` holds bit k of all 64 counters. Adding features
then takes only a few bitwise operations in generated code, which are shared by windows of different
sizes that start at the same position.
"""

from collections.abc import Sequence
from itertools import combinations
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    shiftleft,
    shiftrightunsigned,
    when,
)

NUM_BLOCKS = 4
_BLOCK_BITS = 64 // NUM_BLOCKS
# The JVM does not JIT-compile methods over 8 KB. A generator forces Spark to start a new method.
_FEATURES_PER_METHOD = 16
# Approximate cost of reading and fingerprinting a text, in lookups per key.
_LOOKUPS_PER_SCAN = 10


class SearchPlan(NamedTuple):
    """Bit-flip masks for indexing and lookup, and the number of index chunks (``portions``)."""

    index_flips: list[int]
    lookup_flips: list[int]
    portions: int

    def cost(self) -> int:
        """Estimate the cost per key, in lookups. Each index chunk needs one scan of the texts."""
        return self.portions * (_LOOKUPS_PER_SCAN + len(self.lookup_flips))


def with_window_fingerprints(df: DataFrame, window_sizes: Sequence[int]) -> DataFrame:
    """Add ``fingerprint_<size>`` for each odd-sized window of ``hashes`` beginning at ``start``.

    ``start`` is zero-based, and the array must extend to the end of the largest window.
    """
    if any(size % 2 == 0 for size in window_sizes):
        raise ValueError("Windows must have odd sizes, so that no bit is tied.")
    output_cols = list(df.columns)
    counter_cols = ["count_0"]
    df = df.selectExpr(*output_cols, f"{_feature_expr(0)} AS count_0")
    for size in range(1, max(window_sizes) + 1, 2):
        if size > 1:
            df = _accumulate_feature_pair(df, output_cols, counter_cols, size)
            counter_cols = [f"count_{bit}" for bit in range(size.bit_length())]
        if size % _FEATURES_PER_METHOD == 1:
            df = df.withColumn("count_0", explode(array("count_0")))
        if size in window_sizes:
            majority = _threshold_mask_expr(counter_cols, size // 2 + 1)
            df = df.selectExpr(
                *output_cols, *counter_cols, f"{majority} AS fingerprint_{size}"
            )
            output_cols.append(f"fingerprint_{size}")
    return df.select(*output_cols)


def select_fingerprint(size_col: Column, sizes: Sequence[int]) -> Column:
    """Select the fingerprint column matching each row's window size."""
    return coalesce(
        *(when(size_col == size, col(f"fingerprint_{size}")) for size in sizes)
    )


def block_keys(fingerprint: Column, size_col: Column) -> list[Column]:
    """Return one lookup key per fingerprint block. Keys never collide across blocks or sizes."""
    return [
        shiftleft(size_col.cast("long") * NUM_BLOCKS + block, _BLOCK_BITS).bitwiseOR(
            shiftrightunsigned(fingerprint, block * _BLOCK_BITS).bitwiseAND(
                2**_BLOCK_BITS - 1
            )
        )
        for block in range(NUM_BLOCKS)
    ]


def block_flip_masks(radius: int) -> list[int]:
    """Return the bit-flip masks for the variants of a block key to index (Norouzi et al., 2012).

    Fingerprints within Hamming distance ``radius`` differ in at most ``radius // NUM_BLOCKS`` bits
    in at least one block, so exact lookups in an index of these variants find every match.
    """
    return [
        sum(1 << bit for bit in bits)
        for num_flips in range(radius // NUM_BLOCKS + 1)
        for bits in combinations(range(_BLOCK_BITS), num_flips)
    ]


def plan_search(radius: int, num_fingerprints: int, max_index_rows: int) -> SearchPlan:
    """Choose the cheapest split of bit flips between the index and lookup sides.

    Together, the two sides' masks always cover ``block_flip_masks(radius)``. Index-side flips
    multiply the index rows, which are processed in chunks of ``max_index_rows``. Lookup-side flips
    multiply the number of lookups.
    """

    def build_plan(index_radius: int) -> SearchPlan:
        index_masks = block_flip_masks(index_radius)
        num_chunks = (
            num_fingerprints * NUM_BLOCKS * len(index_masks) // max_index_rows + 1
        )
        return SearchPlan(
            index_masks, block_flip_masks(radius - index_radius), num_chunks
        )

    return min(map(build_plan, range(0, radius + 1, NUM_BLOCKS)), key=SearchPlan.cost)


def _feature_expr(offset: int) -> str:
    return f"coalesce(hashes[start + {offset}], 0L)"


def _accumulate_feature_pair(
    df: DataFrame, output_cols: list[str], counter_cols: list[str], size: int
) -> DataFrame:
    """Add a window's last two features to the counters with a full adder and carry propagation."""
    df = df.selectExpr(
        "*", f"{_feature_expr(size - 2)} AS a", f"{_feature_expr(size - 1)} AS b"
    )
    adder_exprs = [
        "count_0 ^ a ^ b AS count_0",
        "(a & b) | (count_0 & (a | b)) AS carry",
    ]
    df = df.selectExpr(*output_cols, *counter_cols[1:], *adder_exprs)
    high_bit_exprs, carry = [], "carry"
    for bit in range(1, size.bit_length()):
        sum_expr = f"count_{bit} ^ ({carry})" if bit < len(counter_cols) else carry
        high_bit_exprs.append(f"{sum_expr} AS count_{bit}")
        carry += f" & count_{bit}"
    return df.selectExpr(*output_cols, "count_0", *high_bit_exprs)


def _threshold_mask_expr(counter_cols: list[str], threshold: int) -> str:
    """Build a SQL bitmask of the counters at or above a positive threshold, lowest bit first."""
    lowest_set_bit = (threshold & -threshold).bit_length() - 1
    mask_expr = counter_cols[lowest_set_bit]
    for bit in range(lowest_set_bit + 1, len(counter_cols)):
        mask_expr = (
            f"({counter_cols[bit]} {'&' if threshold >> bit & 1 else '|'} {mask_expr})"
        )
    return mask_expr
