"""Distributed connected components for graphs that need not fit on one machine."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, posexplode, when

from studymart.llm.packets import rebatch_arrays
from studymart.llm.tables import Workspace
from studymart.llm.workers import prepare_workers
from studymart.operators.skew import lookup_join


def _build_spanning_stars(edges: np.ndarray) -> pa.RecordBatch:
    """Return edges linking each non-root node to the smallest node in its component."""
    nodes, endpoints = np.unique(edges.T, return_inverse=True)
    parent = np.arange(len(nodes))
    while np.ptp(roots := parent[endpoints], axis=0).any():
        np.minimum.at(parent, roots.max(axis=0), roots.min(axis=0))
        while (parent[parent] != parent).any():
            parent = parent[parent]
    is_leaf = nodes != nodes[parent]
    return pa.record_batch({"high": nodes[is_leaf], "low": nodes[parent][is_leaf]})


def _contract_edges(edges: DataFrame, n_edges: int, task_edges: int) -> DataFrame:
    """Contract each partition's edges into stars, removing local cycles and long paths."""

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pairs = (
            np.column_stack([column.to_numpy() for column in b.columns])
            for b in batches
        )
        return map(_build_spanning_stars, rebatch_arrays(pairs, task_edges))

    return edges.repartition(n_edges // task_edges + 1).mapInArrow(
        contract_partition, "high long, low long"
    )


def _run_star_steps(edges: DataFrame) -> DataFrame:
    """Run one large-star step and one small-star step (Kiveris et al., 2014)."""

    def with_min_neighbour(df: DataFrame, join_key: str) -> DataFrame:
        min_neighbours = df.groupBy(col("high").alias(join_key)).agg(
            F.min("low").alias("lowest")
        )
        return lookup_join(df, min_neighbours, [join_key])

    large_star = with_min_neighbour(edges, "low").select(
        "high", coalesce("lowest", "low").alias("low")
    )
    leaf = when(col("low") == col("lowest"), col("high")).otherwise(col("low"))
    return (
        with_min_neighbour(large_star, "high")
        .select(leaf, "lowest")
        .toDF("high", "low")
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    endpoints = edges.select(posexplode(array("low", "high")).alias("is_high", "node"))
    nodes = endpoints.groupBy("node").agg(
        ((F.max("is_high") > 0) & (count("*") > 1)).alias("inner")
    )
    return nodes.filter("inner").count() == 0


def connected_components(
    workspace: Workspace, edges: DataFrame, task_edges: int = 1 << 20
) -> DataFrame:
    """Map each non-root ``node`` to its ``component``, identified by the smallest node in it.

    ``edges`` must have two non-null long columns. The number of iterations is polylogarithmic in
    the size of the largest component, and adjacency lists are never collected.
    """
    prepare_workers(edges.sparkSession)
    forest = workspace.store(_contract_edges(edges, edges.count(), task_edges))
    while not _is_star_forest(forest):
        contracted = _contract_edges(
            _run_star_steps(forest), forest.count(), task_edges
        )
        forest = workspace.store(contracted, replacing=forest)
    return forest.toDF("node", "component")
