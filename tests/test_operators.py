"""Compare the skew-safe operators with brute-force results on random rows with one hot key."""

from collections import Counter, defaultdict
from decimal import Decimal
from itertools import combinations, groupby, pairwise
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, least, lit, signum

from tallyhouse.operators import graph, overlap, sequences
from tallyhouse.operators.adhoc import run_sql
from tallyhouse.operators.dedup import keep_first, keep_last
from tallyhouse.operators.partitioning import balanced_join
from tallyhouse.operators.quantiles import approx_amount_quantiles, lower_median
from tallyhouse.operators.ranking import top_n_per_key
from tallyhouse.session import session_settings
from tests.support import assert_rows_equal, get_query_plan, rows


@pytest.fixture(scope="module")
def series() -> dict[int, list[tuple[int, int | None]]]:
    """Return (step, value) pairs per key, sorted by step. Key 0 is the hot key."""
    rng = Random(7)
    return {
        key: [(step, rng.choice([None, -3, 5, 5, 5, step])) for step in sorted(steps)]
        for key, size in enumerate([300, 40, 2, 1])
        for steps in [rng.sample(range(-200, 400), size)]
    }


@pytest.fixture(scope="module")
def frame(spark, series):
    records = [(key, *point) for key, points in series.items() for point in points]
    Random(1).shuffle(records)
    return spark.createDataFrame(records, "key INT, step INT, value INT")


def block():
    return floor(col("step") / 7)


def test_keep_first_and_keep_last_return_complete_rows(frame, series):
    for dedup_fn, index in ((keep_first, 0), (keep_last, -1)):
        assert_rows_equal(
            dedup_fn(frame, ["key"], ["step"]),
            [(k, *p[index]) for k, p in series.items()],
        )


@pytest.mark.parametrize("threshold", ["1000", "2"])
def test_top_n_per_key_below_and_above_window_group_limit_threshold(
    frame, series, threshold
):
    conf = {"spark.sql.optimizer.windowGroupLimitThreshold": threshold}
    expected = [
        (k, *point, n) for k, p in series.items() for n, point in enumerate(p[:5], 1)
    ]
    with session_settings(frame.sparkSession, conf):
        assert_rows_equal(top_n_per_key(frame, ["key"], ["step"], 5), expected)


def test_balanced_blocks_preserve_order_and_split_tied_timestamps(spark):
    skewed_df = spark.range(3_000).withColumn("time", least("id", lit(100)))
    block_expr = sequences.build_balanced_block_expr(
        skewed_df, [col("time"), col("id")]
    )
    block_ids = [block_id for (block_id,) in rows(skewed_df.select(block_expr))]
    assert block_ids == sorted(block_ids)
    assert max(Counter(block_ids).values()) < 600


def test_lag_across_blocks(frame, series):
    result_df = sequences.with_lag(frame, ["key"], ["step"], block(), ["step"])
    expected = [
        (k, curr[0], prev[0])
        for k, p in series.items()
        for prev, curr in pairwise([(None,), *p])
    ]
    assert_rows_equal(
        result_df.select("key", "step", col("previous.step").alias("before")), expected
    )


def test_bounded_lag_returns_previous_row_only_within_range(frame, series):
    result_df = sequences.with_bounded_lag(
        frame, ["key"], ["step"], col("step"), 2, ["step"]
    )
    expected = [
        (key, curr[0], prev[0] if curr[0] - prev[0] <= 2 else None)
        for key, points in series.items()
        for prev, curr in pairwise([(-999,), *points])
    ]
    assert_rows_equal(
        result_df.select("key", "step", col("previous.step").alias("before")), expected
    )


def test_preceding_max_and_row_number_across_blocks(frame, series):
    preceding_max_df = sequences.with_preceding_max(
        frame, ["key"], ["step"], block(), "value", "peak"
    )
    expected = [
        (
            key,
            *point,
            max((v for _, v in points[:index] if v is not None), default=None),
            index + 1,
        )
        for key, points in series.items()
        for index, point in enumerate(points)
    ]
    assert_rows_equal(
        sequences.with_row_number(preceding_max_df, ["key"], ["step"], block()),
        expected,
    )


def test_scd2_history_across_blocks(frame, series):
    expected = []
    for key, points in series.items():
        starts = [next(run) for _, run in groupby(points, key=lambda point: point[1])]
        for version, (start, next_start) in enumerate(pairwise([*starts, (None,)]), 1):
            expected.append((key, version, start[1], start[0], next_start[0]))
    assert_rows_equal(
        sequences.build_scd2_history(frame, ["key"], ["step"], block(), ["value"]),
        expected,
    )


def test_lower_median_is_exact(frame, series):
    values = {
        key: sorted(v for _, v in points if v is not None)
        for key, points in series.items()
    }
    expected = [(key, len(v), v[(len(v) - 1) // 2]) for key, v in values.items() if v]
    assert_rows_equal(lower_median(frame, ["key"], "value"), expected)


def test_approximate_quantiles_preserve_decimal_precision(spark):
    amounts = [
        Decimal(cents) / 100 for cents in (1, 2**51 - 1, 2**51, 10**17 - 3, 10**17 - 1)
    ]
    df = spark.createDataFrame(
        [(amount,) for amount in amounts], "amount DECIMAL(18, 2)"
    )
    quantiles_expr = approx_amount_quantiles(
        "amount", [0.1, 0.3, 0.5, 0.7, 0.9], 10_000
    )
    assert rows(df.agg(quantiles_expr)) == [(amounts,)]


def test_balanced_join_allows_aqe_skew_join_optimization(spark):
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10KB",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10KB",
    }
    facts_df = spark.range(0, 100_000, 1, 8).selectExpr(
        "id", "if(id % 10 > 0, -1, id % 500) AS key"
    )
    with session_settings(spark, skew_join_conf):
        joined_df = balanced_join(facts_df, facts_df.groupBy("key").count(), ["key"])
        totals_df = joined_df.groupBy("key").agg(
            F.max("count"), F.sum(signum(col("id") + 1))
        )
        assert all(
            input_count == joined_count
            for _, input_count, joined_count in totals_df.collect()
        )
        assert "skew=true" in get_query_plan(totals_df)


@pytest.mark.parametrize("batch_rows", ["2", "10000"])
def test_connected_components_handle_long_chains(spark, monkeypatch, batch_rows):
    monkeypatch.setattr(graph, "EDGES_PER_TASK", int(batch_rows))
    chain = Random(3).sample(range(10, 74), 64)
    edges = [
        *pairwise(chain),
        *((200, leaf) for leaf in range(100, 130)),
        (5, 5),
        (6, None),
    ]
    expected = (
        {5: 5, 6: 6}
        | dict.fromkeys(chain, 10)
        | dict.fromkeys([200, *range(100, 130)], 100)
    )
    nodes_df = spark.createDataFrame([(node,) for node in expected], "id INT")
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": batch_rows}
    ):
        edges_df = spark.createDataFrame(edges, "a INT, b INT")
        assert_rows_equal(
            graph.with_connected_component(nodes_df, "id", edges_df, "component"),
            expected.items(),
        )


def test_page_rank_matches_reference_power_iteration(spark):
    edges = [(0, 1, 3), (0, 2, 1), (1, 0, 1), (1, 3, 2), (4, 3, 1)]
    scores = [1 / 6] * 6
    for _ in range(7):
        contributions = [sum(scores[node] for node in (2, 3, 5)) / 6] * 6
        for source, target, weight in edges:
            contributions[target] += (
                scores[source] * weight / sum(w for s, _, w in edges if s == source)
            )
        scores = [0.15 / 6 + 0.85 * contribution for contribution in contributions]
    edges_df = spark.createDataFrame(edges, "source BIGINT, target BIGINT, weight INT")
    scores_df = graph.page_rank(spark.range(6).toDF("node"), edges_df, steps=7)
    assert dict(rows(scores_df)) == pytest.approx(dict(enumerate(scores)), rel=1e-12)


def create_memberships_df(spark, sets: dict[int, set[int]]):
    records = [
        (set_id, member) for set_id, members in sets.items() for member in members
    ]
    return spark.createDataFrame(records, "set_id INT, member INT")


@pytest.mark.parametrize(
    "wide, wide_members", [(6, 1), (6, 5), (6, 12), (13, 1024), (70, 1024)]
)
def test_top_overlaps_are_exact_with_high_frequency_members(
    spark, monkeypatch, wide, wide_members
):
    monkeypatch.setattr(overlap, "WIDE_FROM", 20)
    monkeypatch.setattr(overlap, "WIDE_MEMBERS", wide_members)
    monkeypatch.setattr(overlap, "TILE_SIZE", 8)
    monkeypatch.setattr(overlap, "MASK_BLOCK", 16)
    rng, sets = Random(5), defaultdict(set)
    for member in range(wide + 44):
        for set_id in rng.sample(range(80), 65 if member < wide else 6):
            sets[set_id].add(member)
    expected = []
    for set_id, members in sets.items():
        ranked = sorted(
            (-len(members & sets[other_id]), other_id)
            for other_id in sets
            if other_id != set_id
        )
        for rank, (neg_overlap, other_id) in enumerate(ranked[:4], 1):
            if -neg_overlap >= 3:
                expected.append(
                    (
                        set_id,
                        rank,
                        other_id,
                        -neg_overlap,
                        -neg_overlap / len(members | sets[other_id]),
                    )
                )
    assert_rows_equal(
        overlap.find_top_overlaps(create_memberships_df(spark, sets), 4, 3), expected
    )


def test_find_similar_sets_returns_exact_and_near_duplicates(spark):
    rng = Random(9)
    sets = {
        n: {0, *rng.sample(range(n // 5 * 30, n // 5 * 30 + 30), 26)} for n in range(40)
    }
    sets |= {50: sets[3], 51: sets[3], 52: {0}, 53: {0}, 54: set(range(300))}
    all_pairs = [
        (a, b, len(sets[a] & sets[b]), len(sets[a] & sets[b]) / len(sets[a] | sets[b]))
        for a, b in combinations(sets, 2)
    ]
    result_df = overlap.find_similar_sets(create_memberships_df(spark, sets), 0.5)
    assert_rows_equal(result_df, [pair for pair in all_pairs if pair[3] >= 0.5])


def test_run_sql_preserves_non_placeholder_braces_and_leaks_no_temp_views(spark):
    tables_before = spark.catalog.listTables()
    query = "WITH t AS (SELECT string(id) AS s FROM {ids}) SELECT s FROM t WHERE s RLIKE '^1{2}$'"
    assert rows(run_sql(query, ids=spark.range(200))) == [("11",)]
    assert spark.catalog.listTables() == tables_before
