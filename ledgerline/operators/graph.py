"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from ledgerline import runtime
from ledgerline.operators.skew import join_salted

runtime.ship_module_to_executors(__name__)


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for each node in a two-column edge list.

    Each component is labelled with one of its nodes. Nodes that only have self-loops are omitted.

    Each iteration merges every node into the neighbour with the smallest hash, which shrinks the
    graph by a constant factor regardless of its diameter. Neighbours are only accessed through
    aggregations and salted joins, so high-degree nodes do not cause skew. Once the edge count fits
    in one slice, the remaining graph is labelled in memory and the labels are propagated back to
    the original nodes.
    """
    edges = _deduplicate_edges(edges)
    parent_mappings = []
    while edges.count() > runtime.slice_rows(edges.sparkSession):
        parents = _choose_parents(edges, seed=len(parent_mappings))
        edges = _contract_edges(edges, parents)
        parent_mappings.append(parents)

    labels = (
        edges.coalesce(1)
        .mapInArrow(_label_components_locally, edges.schema)
        .toDF("node", "component")
    )
    labels = _checkpoint_iteration(labels)
    for parents in reversed(parent_mappings):
        parent_labels = join_salted(
            parents, labels.withColumnRenamed("node", "parent"), ["parent"]
        )
        component = coalesce("component", "parent").alias("component")
        labels = _checkpoint_iteration(parent_labels.select("node", component))
    return labels


def _checkpoint_iteration(df: DataFrame) -> DataFrame:
    """Materialize an iteration's result so that planning cost does not grow across iterations."""
    return runtime.drop_size_estimate(runtime.materialize(df))


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    """Return the distinct undirected edges as ``(low, high)``, excluding self-loops."""
    endpoints = edges.toDF("a", "b").filter(col("a") != col("b"))
    ordered = endpoints.select(
        least("a", "b").alias("low"), greatest("a", "b").alias("high")
    )
    return _checkpoint_iteration(ordered.distinct())


def _choose_parents(edges: DataFrame, seed: int) -> DataFrame:
    low, high = (
        struct(xxhash64(lit(seed), endpoint).alias("rank"), col(endpoint).alias("node"))
        for endpoint in ("low", "high")
    )
    candidates = edges.select(
        explode(array("low", "high")).alias("node"), least(low, high).alias("offer")
    )
    return runtime.materialize(
        candidates.groupBy("node").agg(F.min("offer")["node"].alias("parent"))
    )


def _contract_edges(edges: DataFrame, parents: DataFrame) -> DataFrame:
    relabelled = edges
    for endpoint in ("low", "high"):
        relabelled = join_salted(
            relabelled,
            parents.toDF(endpoint, f"{endpoint}_parent"),
            [endpoint],
            like=edges,
        )
    return _deduplicate_edges(relabelled.select("low_parent", "high_parent"))


def _label_components_locally(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Label components in memory using vectorised union-find with pointer jumping."""
    batches = list(batches)
    if not batches:
        return
    endpoints = pa.concat_arrays(
        [batch.column(index) for index in (0, 1) for batch in batches]
    )
    encoded = endpoints.dictionary_encode()
    nodes, (low, high) = encoded.dictionary, encoded.indices.to_numpy().reshape(2, -1)
    root = np.arange(len(nodes))
    while (root[low] != root[high]).any():
        np.minimum.at(
            root, np.maximum(root[low], root[high]), np.minimum(root[low], root[high])
        )
        while (root != root[root]).any():
            root = root[root]
    yield pa.record_batch([nodes, nodes.take(root)], schema=batches[0].schema)
