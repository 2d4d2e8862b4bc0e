"""Build connected components from verified edges without shuffling all edges of dense ones."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, isnotnull, least

from termatlas.operators.graphs import MAX_ITERATIONS, connected_components
from termatlas.operators.joins import join_on

EDGE_SCHEMA = "node bigint, other bigint"
EDGES_PER_TASK = 500_000


def build_star_edges(src: np.ndarray, dst: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return an edge from each non-root node to the smallest node in its connected component."""
    nodes, indices = np.unique(np.concatenate([src, dst]), return_inverse=True)
    left, right = indices.reshape(2, -1)
    root = np.arange(len(nodes))
    while (roots_differ := root[left] != root[right]).any():
        left = root[left[roots_differ]]
        right = root[right[roots_differ]]
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while (root != root[root]).any():
            root = root[root]
    is_non_root = root != np.arange(len(nodes))
    return nodes[is_non_root], nodes[root[is_non_root]]


def find_component_roots(
    edges: DataFrame, max_passes: int = MAX_ITERATIONS
) -> DataFrame:
    """Run `connected_components` on a materialized (`node`, `other`) edge list.

    Edges that share an endpoint are first contracted within each partition, which leaves little
    work for the distributed iterations.
    """
    num_partitions = edges.count() // EDGES_PER_TASK + 1
    cols = "node", "other"
    partitioned = edges.select(*cols).repartitionByRange(
        num_partitions, least(*cols), greatest(*cols)
    )
    return connected_components(
        partitioned.mapInArrow(_contract_edges, EDGE_SCHEMA), max_passes
    )


def label_components(
    members: DataFrame,
    edges: DataFrame,
    label_col: str,
    max_passes: int = MAX_ITERATIONS,
) -> DataFrame:
    """Add `leader` to `members`: the minimum `label_col` in each `node`'s connected component.

    Both inputs are read more than once, so they should be materialized.
    """
    with_roots = join_on(
        members, find_component_roots(edges, max_passes), ["node"], "left"
    )
    child_labels = with_roots.filter(isnotnull("root")).select("root", label_col)
    self_labels = members.select(col("node").alias("root"), label_col)
    leaders = (
        child_labels.union(self_labels)
        .groupBy("root")
        .agg(F.min(label_col).alias("leader"))
    )
    with_roots = with_roots.withColumn("root", coalesce("root", "node"))
    return join_on(with_roots, leaders, ["root"]).drop("root")


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def contract_buffer(buffer: list[pa.RecordBatch]) -> pa.RecordBatch:
        endpoints = (
            column.to_numpy() for column in pa.Table.from_batches(buffer).columns
        )
        return pa.record_batch(list(build_star_edges(*endpoints)), ["node", "other"])

    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= 2 * EDGES_PER_TASK:
            yield contract_buffer(buffer)
            buffer = []
    if buffer:
        yield contract_buffer(buffer)
