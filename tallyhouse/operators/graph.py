"""Connected components and PageRank, implemented as joins over edge tables."""

from collections.abc import Iterator
from contextlib import ExitStack

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    count,
    count_if,
    greatest,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    posexplode,
    when,
)

from tallyhouse.operators.partitioning import balanced_join
from tallyhouse.scratch import materialize, materialized

# Approximate maximum number of edges that a task contracts at a time.
EDGES_PER_TASK = 500_000

_STEPS_PER_CHECKPOINT = 5
_TELEPORT_NODE = -1


def with_connected_component(
    nodes: DataFrame, node_col: str, links: DataFrame, name: str
) -> DataFrame:
    """Add column ``name`` with the smallest node in each node's component (itself, if isolated).

    ``links`` is a two-column undirected edge list. This is the alternating star algorithm of
    Kiveris et al., "Connected Components in MapReduce and Beyond" (2014), which needs about
    log n iterations even for a long path. Each iteration is materialized, and tasks also contract
    their edges locally. Iteration stops early once the remaining edges fit in a single task.
    """
    edges = links.select(greatest(*links.columns), least(*links.columns)).toDF(
        "node", "to"
    )
    edges = edges.filter(F.col("node") != F.col("to")).distinct()
    with ExitStack() as checkpoint_stack:
        while True:
            with checkpoint_stack.pop_all():
                edges = checkpoint_stack.enter_context(materialized(edges, "edges"))
            if edges.count() <= EDGES_PER_TASK:
                edges = _contract_local_components(edges.coalesce(1))
                break
            if _is_star_forest(edges):
                break
            edges = _contract_local_components(
                _small_star(_large_star(edges)).distinct()
            )
        edges = materialize(edges, "components")
    labelled_df = balanced_join(nodes, edges.toDF(node_col, name), [node_col], "left")
    return labelled_df.withColumn(name, coalesce(name, node_col))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's lower endpoint with that node's smallest neighbour, if smaller."""
    min_neighbours = edges.groupBy(F.col("node").alias("to")).agg(
        F.min("to").alias("lowest")
    )
    joined_df = balanced_join(edges, min_neighbours, ["to"], "left")
    return joined_df.select("node", coalesce("lowest", "to").alias("to"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to the smallest of them."""
    min_neighbours = edges.groupBy("node").agg(F.min("to").alias("lowest"))
    source = when(F.col("to") == F.col("lowest"), F.col("node")).otherwise(F.col("to"))
    return (
        balanced_join(edges, min_neighbours, ["node"])
        .select(source, "lowest")
        .toDF("node", "to")
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an outgoing edge has a total degree of one."""
    endpoints = edges.select(posexplode(array("node", "to")).alias("side", "end"))
    degrees = endpoints.groupBy("end").agg(
        count("*").alias("edges"), F.min("side").alias("side")
    )
    return degrees.filter((F.col("edges") > 1) & (F.col("side") == 0)).isEmpty()


def _contract_local_components(edges: DataFrame) -> DataFrame:
    """Contract each partition's edges into stars over the same nodes, in bounded chunks."""
    max_edges = EDGES_PER_TASK

    def to_stars(buffer: list[pa.RecordBatch]) -> pa.RecordBatch:
        endpoints = pa.concat_arrays(
            [batch[col] for col in ("node", "to") for batch in buffer]
        )
        nodes = pc.unique(endpoints).sort()
        pairs = pc.index_in(endpoints, nodes).to_numpy().reshape(2, -1)
        roots = np.arange(len(nodes))
        while (pairs := pairs[:, pairs[0] != pairs[1]]).size:
            np.minimum.at(roots, pairs.max(axis=0), pairs.min(axis=0))
            while (roots != roots[roots]).any():
                roots = roots[roots]
            pairs = roots[pairs]
        leaves = np.flatnonzero(roots != np.arange(len(nodes)))
        return pa.record_batch(
            [nodes.take(leaves), nodes.take(roots[leaves])], buffer[0].schema
        )

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) > max_edges:
                yield to_stars(buffer)
                buffer = []
        if buffer:
            yield to_stars(buffer)

    return edges.mapInArrow(contract_partition, edges.schema)


def page_rank(
    nodes: DataFrame, edges: DataFrame, steps: int, damping: float = 0.85
) -> DataFrame:
    """Return each ``node`` and its ``score`` after exactly ``steps`` PageRank iterations.

    Initial scores are uniform. ``edges`` has ``source``, ``target`` and ``weight`` columns. A
    dangling node (one without outgoing edges) distributes its score evenly across all nodes.

    One virtual *teleport* node carries the score that all nodes receive equally. Each iteration is
    therefore a single join and sum, with no total to collect to the driver in between.
    """
    size = nodes.count()
    if size == 0:
        return nodes.withColumn("score", lit(0.0))
    out_weights = edges.groupBy(F.col("source").alias("node")).agg(
        F.sum("weight").alias("outflow")
    )
    indexed_nodes = nodes.join(out_weights, "node", "left").withColumn(
        "id", monotonically_increasing_id()
    )
    nodes = materialize(indexed_nodes, "nodes")
    transitions = materialize(_build_transitions(nodes, edges, size, damping), "flows")

    dangling_mass = count_if(F.col("outflow").isNull()) / size
    teleport_score = nodes.agg(
        lit(_TELEPORT_NODE), (1 - damping + damping * dangling_mass) / size
    )
    scores = nodes.select("id", lit(1 / size).alias("score")).union(teleport_score)
    for step in range(1, steps + 1):
        contributions = balanced_join(transitions, scores, ["id"]).groupBy(
            F.col("to").alias("id")
        )
        scores = contributions.agg(
            F.sum(F.col("score") * F.col("share")).alias("score")
        )
        if step % _STEPS_PER_CHECKPOINT == 0 and step < steps:
            scores = materialize(scores, "scores")
    return nodes.join(scores, "id").select("node", "score")


def _build_transitions(
    nodes: DataFrame, edges: DataFrame, size: int, damping: float
) -> DataFrame:
    """Build the transition table: the ``share`` of node ``id``'s score sent to node ``to``.

    The teleport node sends its full score to every node. For the next iteration it receives the
    undamped fraction of all scores, plus the damped fraction of the score entering dangling nodes.
    """
    sources = nodes.withColumnRenamed("node", "source")
    targets = nodes.select("node", "id", isnull("outflow")).toDF(
        "target", "to", "dead_end"
    )
    links = balanced_join(
        balanced_join(edges, sources, ["source"]), targets, ["target"]
    )
    share = damping * F.col("weight") / F.col("outflow")
    from_teleport = targets.select(lit(_TELEPORT_NODE), "to", lit(1.0), "dead_end")
    transitions = links.select("id", "to", share.alias("share"), "dead_end").union(
        from_teleport
    )
    to_teleport = (
        transitions.filter("dead_end")
        .select("id", (damping * F.col("share")).alias("share"))
        .union(nodes.select("id", lit(1 - damping)))
        .groupBy("id")
        .agg(lit(_TELEPORT_NODE), F.sum("share") / size)
    )
    return transitions.drop("dead_end").union(to_teleport)
