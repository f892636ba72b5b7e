"""Connected components, used to cluster transitively linked grid cells and spelling variants."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from tiffinlake.operators.joins import join_lookup
from tiffinlake.session import checkpoint


def with_connected_components(
    nodes: DataFrame, key: str, edge_list: DataFrame
) -> DataFrame:
    """Add `component`, the minimum `key` in each node's connected component. `edge_list` has two key columns.

    Implements the alternating star algorithm of Kiveris et al., "Connected Components in MapReduce and Beyond"
    (2014). The iteration count is logarithmic in path length, and no iteration collects a component in one task.
    """
    edges = edge_list.select(
        greatest(*edge_list.columns).alias("high"),
        least(*edge_list.columns).alias("low"),
    )
    edges = checkpoint(_contract_local_edges(edges.distinct()))
    while not _has_converged(edges):
        edges = checkpoint(
            _contract_local_edges(_small_star(checkpoint(_large_star(edges))))
        )
    component_labels = edges.select(col("high").alias(key), "low")
    return nodes.join(component_labels, key, "left").select(
        *nodes.columns, coalesce("low", key).alias("component")
    )


def _find_min_neighbors(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbors to the minimum of the node and its neighbors."""
    edges_with_min = join_lookup(
        edges, _find_min_neighbors(edges).withColumnRenamed("high", "low"), ["low"]
    )
    return edges_with_min.select(
        "high", coalesce("lowest", "low").alias("low")
    ).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbors to its minimum neighbor."""
    source_node = when(col("low") == col("lowest"), col("high")).otherwise(col("low"))
    edges_with_min = join_lookup(edges, _find_min_neighbors(edges), ["high"])
    return edges_with_min.select(
        source_node.alias("high"), col("lowest").alias("low")
    ).distinct()


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every node that has a smaller neighbor has exactly one edge."""
    endpoints = edges.select(posexplode(array("high", "low")).alias("end", "node"))
    is_unconverged = (F.min("end") == 0) & (count("*") > 1)
    return (
        endpoints.groupBy("node")
        .agg(is_unconverged.alias("unsettled"))
        .filter("unsettled")
        .isEmpty()
    )


def _contract_local_edges(edges: DataFrame) -> DataFrame:
    """Replace each Arrow batch's edges with star graphs of the same connectivity, to reduce the iteration count."""

    def contract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            endpoints = np.concatenate(
                [column.to_numpy(zero_copy_only=False) for column in batch.columns]
            )
            nodes, inverse_indices = np.unique(endpoints, return_inverse=True)
            pairs = inverse_indices.reshape(2, -1)
            node_indices = np.arange(len(nodes))
            roots = node_indices.copy()
            while (roots[pairs[0]] != roots[pairs[1]]).any():
                np.minimum.at(roots, roots[pairs].max(axis=0), roots[pairs].min(axis=0))
                while (roots != roots[roots]).any():
                    roots = roots[roots]
            yield pa.record_batch(
                [nodes[roots != node_indices], nodes[roots[roots != node_indices]]],
                schema=batch.schema,
            )

    return edges.mapInArrow(contract_batches, edges.schema)
