"""Connected components by randomized contraction (Bögeholz, Brand and Todor, ICDE 2020).

In each iteration, every task finds the components of its local edges, and every node is relabeled with the
lowest-hash node that any task connects it to. Edges whose endpoints still have different labels go into the
next iteration. This removes a constant fraction of the nodes regardless of graph shape, so even a long chain
fits in a single task after O(log n) iterations. Each iteration ends with a reliable checkpoint.

The algorithm operates on integer IDs. Other node types are mapped to integers first, so that long identifiers
do not increase Python worker memory or per-iteration shuffle size.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from rosterforge.scale.checkpoints import materialize
from rosterforge.scale.joins import skewed_join

EDGES_PER_TASK = 250_000


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return each `node` in the edges `(a, b)` with its component's minimum (`root`) and size (`nodes`)."""
    has_integer_ids = isinstance(edges.schema["a"].dataType, IntegralType)
    labels = (_label_integer_nodes if has_integer_ids else _label_nodes)(
        edges, edges_per_task
    )
    components = labels.groupBy("leader").agg(
        F.min("node").alias("root"), F.count("*").alias("nodes")
    )
    return skewed_join(labels, components, ["leader"], "inner").drop("leader")


def _label_nodes(edges: DataFrame, edges_per_task: int) -> DataFrame:
    """Label nodes of any type by mapping them to integer IDs for `_label_integer_nodes`."""
    nodes = edges.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    # The generated IDs depend on row order, so checkpoint them before use to keep them stable.
    node_ids = materialize(nodes.withColumn("number", F.monotonically_increasing_id()))
    labels = _label_integer_nodes(
        materialize(_contract_edges(edges, node_ids)), edges_per_task
    )
    labeled_nodes = node_ids.join(labels.toDF("number", "leader"), "number", "left")
    return materialize(
        labeled_nodes.select("node", F.coalesce("leader", "number").alias("leader"))
    )


def _label_integer_nodes(edges: DataFrame, edges_per_task: int) -> DataFrame:
    """Label each integer `node` with a `leader` ID that uniquely identifies its component."""
    leader_maps = []
    while edges.count() > edges_per_task:
        # Co-locate edges by endpoint `a`, while letting Spark split high-degree nodes across tasks.
        candidates = _propose_leaders(
            edges.hint("rebalance", "a"), len(leader_maps), edges_per_task
        )
        min_rank_leader = F.min(F.struct("rank", "leader"))["leader"].alias("leader")
        leader_maps.append(materialize(candidates.groupBy("node").agg(min_rank_leader)))
        edges = materialize(_contract_edges(edges, leader_maps[-1]))

    final_candidates = _propose_leaders(
        edges.coalesce(1), len(leader_maps), edges_per_task
    )
    labels = materialize(final_candidates.select("node", "leader"))
    for leaders in reversed(leader_maps):
        joined = skewed_join(leaders, labels.toDF("leader", "last_leader"), ["leader"])
        labels = materialize(
            joined.select("node", F.coalesce("last_leader", "leader").alias("leader"))
        )
    return labels


def _propose_leaders(edges: DataFrame, seed: int, edges_per_task: int) -> DataFrame:
    """For each node in each task, find the lowest-`rank` `leader` reachable through that task's edges."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        """Process the partition in independent chunks to bound memory usage regardless of its size."""
        buffer = []
        for batch in batches:
            if sum(map(len, buffer)) >= edges_per_task:
                yield from _find_local_leaders(
                    pa.Table.from_batches(buffer)
                ).to_batches()
                buffer = []
            buffer.append(batch)
        if buffer:
            yield from _find_local_leaders(pa.Table.from_batches(buffer)).to_batches()

    ranked = edges.select(
        F.xxhash64("a", F.lit(seed)), "a", F.xxhash64("b", F.lit(seed)), "b"
    )
    node_type = edges.schema["a"].dataType.simpleString()
    return ranked.mapInArrow(
        process_partition, f"rank long, leader {node_type}, node {node_type}"
    )


def _find_local_leaders(edges: pa.Table) -> pa.Table:
    endpoints = pa.concat_tables(
        pa.table(edges.columns[i : i + 2], ["rank", "leader"]) for i in (0, 2)
    )
    # Index the nodes in hash order so that each component's smallest index is its leader.
    order = pc.sort_indices(
        endpoints, [("rank", "ascending"), ("leader", "ascending")]
    ).to_numpy()
    node_indices = np.empty(len(endpoints), np.int64)
    node_indices[order] = (
        endpoints["leader"].take(order).combine_chunks().dictionary_encode().indices
    )
    nodes = endpoints.take(np.unique(node_indices, return_index=True)[1])
    leaders = nodes.take(_min_connected_nodes(len(nodes), *node_indices.reshape(2, -1)))
    return leaders.append_column("node", nodes["leader"])


def _min_connected_nodes(num_nodes: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return the smallest index in each node's component, using hooking and pointer jumping."""
    roots = np.arange(num_nodes)
    while len(a):
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        is_unmerged = roots[a] != roots[b]
        a = roots[a[is_unmerged]]
        b = roots[b[is_unmerged]]
    return roots


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    for endpoint in ("a", "b"):
        edges = skewed_join(
            edges, leaders.toDF(endpoint, f"new_{endpoint}"), [endpoint], "inner"
        )
    relabeled = edges.select(
        F.least("new_a", "new_b").alias("a"), F.greatest("new_a", "new_b").alias("b")
    )
    return relabeled.filter(F.col("a") != F.col("b")).distinct()
