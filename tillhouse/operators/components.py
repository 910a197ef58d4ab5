"""Connected components by iterative graph contraction."""

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, xxhash64

from tillhouse.operators.skew import skew_join
from tillhouse.scratch import materialize

# A task contracts its buffered edges once it has this many, which bounds its memory use.
_EDGES_PER_TASK = 1_000_000


def connected_components(edges: DataFrame, edges_per_task: int = 250_000) -> DataFrame:
    """Return ``node, component`` for edges ``a, b``. A component's id is an arbitrary member node.

    Each iteration contracts the local components of every partition into randomly chosen roots.
    Only roots that share a node stay in the graph, so it shrinks by a constant factor per iteration,
    regardless of path length or node degree. Partitions hold about ``edges_per_task`` edges each, so
    that in the last iterations they aren't too sparse to contain connected edges.
    """
    levels, edges = [], materialize(edges)
    for seed in count():
        num_partitions = edges.count() // edges_per_task + 1
        local_components = materialize(
            _find_local_components(edges.repartition(num_partitions), seed)
        )
        labels = materialize(
            local_components.groupBy("node").agg(F.min("root").alias("component"))
        )
        levels.append(labels)
        edges = materialize(
            skew_join(local_components, labels, "node")
            .filter(col("root") != col("component"))
            .select(col("root").alias("a"), col("component").alias("b"))
            .distinct()
        )
        if edges.isEmpty():
            break

    labels = levels.pop()
    for finer_labels in reversed(levels):
        merged = skew_join(
            finer_labels, labels.toDF("component", "larger"), "component", "left"
        )
        labels = materialize(
            merged.select("node", coalesce("larger", "component").alias("component"))
        )
    return labels


def _find_local_components(edges: DataFrame, seed: int) -> DataFrame:
    """Return ``node, root`` for the connected components within each partition."""

    # Nested so that they are pickled by value and executors don't need this package installed.
    def contract_batches(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        def concat_columns(*columns: str) -> pa.Array:
            return pa.concat_arrays(
                [batch[column] for column in columns for batch in batches]
            )

        endpoints = concat_columns("a", "b").dictionary_encode()
        ranks = np.empty(len(endpoints.dictionary), np.int64)
        ranks[endpoints.indices.to_numpy()] = concat_columns(
            "rank_a", "rank_b"
        ).to_numpy()
        rank_order = np.argsort(ranks)
        a, b = np.split(np.argsort(rank_order)[endpoints.indices.to_numpy()], 2)
        root = np.arange(len(ranks))
        while (root[a] != root[b]).any():
            np.minimum.at(
                root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b])
            )
            while (root != root[root]).any():
                root = root[root]
        nodes = endpoints.dictionary.take(rank_order)
        return pa.record_batch({"node": nodes, "root": nodes.take(root)})

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) >= _EDGES_PER_TASK:
                yield contract_batches(buffer)
                buffer = []
        if buffer:
            yield contract_batches(buffer)

    # Node ranks are the same in every partition, so those sharing nodes tend to pick the same root.
    ranked = edges.withColumns(
        {f"rank_{endpoint}": xxhash64(lit(seed), endpoint) for endpoint in "ab"}
    )
    node_type = edges.schema["a"].dataType.simpleString()
    return ranked.mapInArrow(contract_partition, f"node {node_type}, root {node_type}")
