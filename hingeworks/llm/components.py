"""Distributed connected components using iterative minimum-neighbour hooking."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, isnotnull, when

from hingeworks.operators.joins import BYTES_PER_CELL, lookup_join
from hingeworks.storage.scratch import stage

_MAX_LOCAL_EDGES = 2**20


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Return each non-root node's ``id`` and ``component``, the smallest id reachable from it.

    ``edges_df`` has two integer columns. In each iteration, tasks first compute components within
    their partitions. Every node then takes its smallest neighbour as parent, and edges are rewired
    from nodes to their parents, which halves all path lengths. Parents are computed by aggregation,
    so a high-degree node's edges are never collected in a single task.
    """
    edges_df = edges_df.toDF("id", "neighbour")
    while True:
        edges_df = stage(
            edges_df.mapInArrow(_compute_local_components, "id long, neighbour long"),
            "edges",
        )
        metrics = Observation()
        conflict_count = expr("count_if(other > component) AS torn")
        parents_df = stage(
            edges_df.groupBy("id")
            .agg(
                F.min("neighbour").alias("component"), F.max("neighbour").alias("other")
            )
            .observe(metrics, count("*").alias("nodes"), conflict_count)
            .drop("other"),
            "parents",
        )
        size_bytes = 2 * BYTES_PER_CELL * metrics.get["nodes"]
        lookup_df = parents_df.toDF("neighbour", "above")
        joined_df = lookup_join(
            edges_df, lookup_df, ["neighbour"], ["id"], "left", size_bytes
        )
        if not metrics.get["torn"] and joined_df.filter(isnotnull("above")).isEmpty():
            return parents_df
        resolved_df = lookup_join(
            joined_df, parents_df, ["id"], ["neighbour"], "inner", size_bytes
        )
        # Keep the node's id on the edge to its own parent, so it is relinked to its grandparent.
        child_id = when(col("neighbour") == col("component"), col("id"))
        edges_df = resolved_df.select(
            coalesce(child_id, "component").alias("id"),
            coalesce("above", "neighbour").alias("neighbour"),
        )


def _compute_local_components(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    edge_buffer, edge_count = [], 0
    for batch in batches:
        edge_buffer.append(
            np.column_stack([column.to_numpy() for column in batch.columns])
        )
        edge_count += batch.num_rows
        if edge_count >= _MAX_LOCAL_EDGES:
            yield _to_star_edges(np.vstack(edge_buffer))
            edge_buffer, edge_count = [], 0
    if edge_count:
        yield _to_star_edges(np.vstack(edge_buffer))


def _to_star_edges(edges: np.ndarray) -> pa.RecordBatch:
    """Link each non-root node to the smallest node in its component, preserving connectivity."""
    nodes, endpoints = np.unique(edges.astype(np.int64), return_inverse=True)
    roots = np.arange(len(nodes))
    endpoints = endpoints.reshape(-1, 2)
    while len(endpoints := endpoints[endpoints[:, 0] != endpoints[:, 1]]):
        np.minimum.at(roots, endpoints.max(axis=1), endpoints.min(axis=1))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
        endpoints = roots[endpoints]
    is_non_root = nodes != nodes[roots]
    return pa.record_batch(
        {"id": nodes[is_non_root], "neighbour": nodes[roots][is_non_root]}
    )
