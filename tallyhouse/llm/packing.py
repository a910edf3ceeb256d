"""Pack tokenised documents into training sequences using the minimum bin slack heuristic.

This follows Gupta and Ho (1999), seeding each bin with the longest remaining item as in Fleszar and
Hindi (2002). Pieces of equal length are interchangeable, so planning runs on a length histogram,
whose size depends on the sequence capacity rather than the corpus size. Spark then assigns the
pieces to their planned positions.
"""

from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    lit,
    pmod,
    posexplode,
    row_number,
    struct,
    when,
    xxhash64,
)

from tallyhouse.llm.columns import Kernel, nest_row, unnest_row, with_text_columns
from tallyhouse.llm.tokenizing import (
    encode_text,
    load_tokenizer,
    pack_token_ids,
    build_word_token_cache,
)
from tallyhouse.llm.words import WordBatch
from tallyhouse.operators.partitioning import broadcast_if_small
from tallyhouse.scratch import materialize

# Pieces of equal length are ranked in salted groups. This caps the number of additional groups.
_MAX_GROUPS = 100_000
_MIN_GROUP_SIZE = 200
# A group is skewed above this multiple of its target size, which only happens with duplicate keys.
_SKEW_FACTOR = 4
_PLACEMENT_COLUMNS = (
    "length",
    "first_rank",
    "end_rank",
    "first_sequence",
    "copies",
    "first_offset",
)


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_file: str,
    capacity: int,
    eos_token_id: int,
    by_word: bool = False,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``piece``, ``start``, ``length`` and ``ids`` for every piece of a text.

    Each document is tokenised and ``eos_token_id`` is appended. Only documents longer than
    ``capacity`` are split, into full-length pieces and a remainder. ``ids`` holds little-endian
    uint32 token ids. Set ``by_word`` for a tokenizer that discards whitespace: each distinct word
    is then tokenised once, which gives the same ids several times faster.

    A null or empty text produces only ``eos_token_id``. Every row produces its own pieces, even if
    its id is null or duplicated. Other columns are not read.
    """
    tokenizer_config = Path(tokenizer_file).read_text(encoding="utf-8")

    def build_kernel() -> Kernel:
        tokenizer = load_tokenizer(tokenizer_config)
        token_cache = build_word_token_cache(tokenizer)

        def tokenize_and_split(texts: pa.Array) -> list:
            if by_word:
                encoded_texts = (
                    ids.tobytes()
                    for ids in token_cache.of_texts(WordBatch(texts)).split()
                )
            else:
                encoded_texts = (
                    encode_text(tokenizer, value) for value in texts.to_pylist()
                )
            piece_bytes = 4 * capacity
            encoded_with_eos = (
                ids + pack_token_ids([eos_token_id]) for ids in encoded_texts
            )
            return [
                [
                    [ids[i : i + piece_bytes] for i in range(0, len(ids), piece_bytes)]
                    for ids in encoded_with_eos
                ]
            ]

        return tokenize_and_split

    texts = docs.select(col(doc_id).alias("doc_id"), col(text).alias("text"))
    tokenized = with_text_columns(texts, "text", "pieces ARRAY<BINARY>", build_kernel)
    return tokenized.select(
        "doc_id", posexplode("pieces").alias("piece", "ids")
    ).select(
        "doc_id",
        "piece",
        (col("piece").cast("long") * capacity).alias("start"),
        (F.length("ids") / 4).cast("long").alias("length"),
        "ids",
    )


def pack_pieces(
    pieces: DataFrame, capacity: int, key_cols: Sequence[str] = ("doc_id", "piece")
) -> DataFrame:
    """Bin-pack rows into sequences by ``length``, adding ``sequence_id`` and ``offset``.

    Packing uses one global plan, so the result does not depend on partitioning. Sequences are
    numbered from 0 and have no internal gaps. Pieces of equal length are assigned in an order
    determined by ``key_cols``; duplicate rows each get their own position. Empty input returns no
    rows. Raises ``ValueError`` if a length is null or not between 1 and ``capacity``.
    """
    materialized_pieces = materialize(pieces, "pieces")
    length = when(col("length").between(1, capacity), col("length").cast("long"))
    length_counts = dict(materialized_pieces.groupBy(length).count().collect())
    if None in length_counts:
        raise ValueError(
            f"{length_counts[None]} pieces have no length between 1 and {capacity}."
        )
    placements = _plan_placements(length_counts, capacity)
    plan = broadcast_if_small(
        pieces.sparkSession.createDataFrame(placements), placements.num_rows
    )
    row_index = materialized_pieces.metadataColumn("_metadata")["row_index"]
    nested = nest_row(
        materialized_pieces, length=length, key=struct(*key_cols), position=row_index
    )
    ranked = _rank_within_length(nested, length_counts)
    joined = ranked.join(plan, "length").filter(
        "first_rank <= rank AND rank < end_rank"
    )
    assigned = joined.selectExpr(
        "row",
        "first_sequence + (rank - first_rank) DIV copies AS sequence_id",
        "first_offset + (rank - first_rank) % copies * length AS offset",
    )
    return unnest_row(assigned, "sequence_id", "offset")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``ids`` and its pieces' ``doc_ids`` and ``offsets``."""
    sorted_pieces = array_sort(collect_list(struct("offset", "doc_id", "ids")))
    concatenated_ids = aggregate(
        "parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces.alias("parts"))
        .select(
            "sequence_id",
            concatenated_ids.alias("ids"),
            col("parts.doc_id").alias("doc_ids"),
            col("parts.offset").alias("offsets"),
        )
    )


def minimum_slack_bins(
    length_counts: Mapping[int, int], capacity: int
) -> Iterator[tuple[Counter, int]]:
    """Yield each packing pattern (counts by length) and the number of consecutive bins using it.

    A minimum-slack pattern stays optimal as items are removed, so it is reused until too few items
    remain.
    """
    remaining = dict(length_counts)
    lengths = sorted(length_counts)
    while lengths:
        longest = lengths[-1]
        remaining[longest] -= 1
        pattern = Counter(
            [longest, *_solve_subset_sum(remaining, lengths, capacity - longest)]
        )
        remaining[longest] += 1
        n_bins = min(remaining[length] // copies for length, copies in pattern.items())
        for length, copies in pattern.items():
            remaining[length] -= copies * n_bins
            if not remaining[length]:
                lengths.remove(length)
        yield pattern, n_bins


def _solve_subset_sum(
    length_counts: Mapping[int, int], lengths: list[int], capacity: int
) -> Iterator[int]:
    """Solve subset sum with a bitset of reachable sums, saving short items for later bins."""
    reachable = 1
    capacity_mask = (2 << capacity) - 1
    steps = []
    for length in reversed(lengths[: bisect_right(lengths, capacity)]):
        for _ in range(min(length_counts[length], capacity // length)):
            next_reachable = (reachable | reachable << length) & capacity_mask
            if next_reachable == reachable:
                break
            steps.append((length, reachable))
            reachable = next_reachable
        if reachable >> capacity:
            break
    target_sum = reachable.bit_length() - 1
    for length, prev_reachable in reversed(steps):
        if not prev_reachable >> target_sum & 1:
            target_sum -= length
            yield length


def _plan_placements(length_counts: Mapping[int, int], capacity: int) -> pa.Table:
    """Map each length's rank ranges to sequences and offsets, ``copies`` pieces per sequence."""
    placements = []
    next_rank = Counter()
    sequence_id = 0
    for pattern, n_bins in minimum_slack_bins(length_counts, capacity):
        offset = 0
        for length, copies in sorted(pattern.items(), reverse=True):
            first_rank, next_rank[length] = (
                next_rank[length],
                next_rank[length] + copies * n_bins,
            )
            placements.append(
                (length, first_rank, next_rank[length], sequence_id, copies, offset)
            )
            offset += copies * length
        sequence_id += n_bins
    schema = pa.schema([(name, pa.int64()) for name in _PLACEMENT_COLUMNS])
    return pa.Table.from_pylist(
        [dict(zip(_PLACEMENT_COLUMNS, placement)) for placement in placements], schema
    )


def _rank_within_length(df: DataFrame, length_counts: Mapping[int, int]) -> DataFrame:
    """Assign a zero-based ``rank`` to the rows of each length.

    Frequent lengths are salted into multiple groups by ``key``. Groups skewed by a hot key are
    split further by each row's ``position`` in its materialized file.
    """
    group_size = max(_MIN_GROUP_SIZE, sum(length_counts.values()) // _MAX_GROUPS + 1)
    salt_counts = [count // group_size + 1 for count in length_counts.values()]
    schema = pa.schema({"length": pa.int64(), "groups": pa.int64()})
    salt_lookup = df.sparkSession.createDataFrame(
        pa.table([list(length_counts), salt_counts], schema=schema)
    )
    salted = df.join(broadcast_if_small(salt_lookup, len(salt_counts)), "length")
    salted = salted.withColumn("salt", pmod(xxhash64("key"), "groups"))
    n_splits = ceil(F.count("*") / (_SKEW_FACTOR * group_size)).alias("shares")
    skewed_groups = salted.groupBy("length", "salt").agg(n_splits).filter("shares > 1")
    salted = salted.join(
        broadcast_if_small(skewed_groups, sum(salt_counts)), ["length", "salt"], "left"
    )
    split_id = coalesce(pmod(xxhash64("position"), "shares"), lit(0))
    salted = salted.withColumn("share", split_id)
    group_cols = ["length", "salt", "share"]

    running_count = F.sum("count").over(
        Window.partitionBy("length").orderBy("salt", "share")
    )
    group_offsets = (
        salted.groupBy(*group_cols)
        .count()
        .withColumn("base", running_count - col("count"))
    )
    rank_in_group = row_number().over(Window.partitionBy(*group_cols).orderBy("key"))
    with_offsets = salted.join(
        broadcast_if_small(group_offsets, 2 * sum(salt_counts)), group_cols
    )
    return with_offsets.select(
        "row", "length", (col("base") + rank_in_group - 1).alias("rank")
    )
