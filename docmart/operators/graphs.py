"""Graph algorithms that converge in a logarithmic number of iterations, even on long chains."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docmart.operators.lookups import join_lookup, shuffled
from docmart.scratch import Scratch

_MAX_EDGES_IN_MEMORY = 1_000_000


def connected_components(input_edges_df: DataFrame) -> DataFrame:
    """Label each ``node`` of a two-column edge list with the smallest node in its ``component``.

    Self-loops and edges with a null endpoint are ignored. The large-star and small-star steps of
    Kiveris et al., "Connected Components in MapReduce and Beyond" (2014), are repeated until each
    component is a star. They use only min aggregations and lookup joins, so high-degree nodes need
    no special handling. Between iterations, each task contracts the edges in its own partition.
    """
    scratch = Scratch(input_edges_df.sparkSession)
    edges_df = (
        input_edges_df.toDF("one", "other")
        .filter("one <> other")
        .selectExpr("greatest(one, other) AS high", "least(one, other) AS low")
    )
    while True:
        edges_df = scratch.save(
            edges_df.distinct().mapInArrow(_contract_partition, edges_df.schema)
        )
        if _is_star_forest(edges_df):
            break
        edges_df = _small_star(_large_star(edges_df))
    centres_df = edges_df.select("low").distinct().selectExpr("low AS high", "low")
    return edges_df.union(centres_df).toDF("node", "component")


def find_roots(nodes_df: DataFrame) -> DataFrame:
    """Return the ``root`` and ``depth`` of each ``node``, using pointer jumping.

    The input has one row per node, with a ``parent`` that is null for roots. Root and depth are
    null if an ancestor is missing or the parent chain contains a cycle. Each iteration points every
    unresolved node at its ancestor's ancestor, doubling the distance covered. If an iteration
    resolves no nodes, all remaining nodes lead into cycles.
    """
    scratch = Scratch(nodes_df.sparkSession)
    state_df = scratch.save(
        nodes_df.selectExpr(
            "node",
            "coalesce(parent, node) AS ancestor",
            "bigint(parent IS NOT NULL) AS depth",
            "parent IS NULL AS settled",
        )
    )
    resolved_df = state_df.filter("settled")
    pending_df = state_df.filter("NOT settled")
    prev_pending_count = None
    pending_count = pending_df.count()
    while pending_count not in (0, prev_pending_count):
        ancestors_df = resolved_df.union(pending_df).selectExpr(
            "node AS ancestor", "struct(ancestor, depth, settled) AS above"
        )
        state_df = scratch.save(
            pending_df.join(ancestors_df, "ancestor", "left").selectExpr(
                "node",
                "above.ancestor",
                "depth + above.depth AS depth",
                "coalesce(above.settled, true) AS settled",
            )
        )
        resolved_df = resolved_df.union(state_df.filter("settled"))
        pending_df = state_df.filter("NOT settled")
        prev_pending_count = pending_count
        pending_count = pending_df.count()
    return resolved_df.union(pending_df).selectExpr(
        "node",
        "if(settled, ancestor, NULL) AS root",
        "if(settled, depth, NULL) AS depth",
    )


def _find_min_neighbours(edges_df: DataFrame) -> DataFrame:
    return shuffled(edges_df.groupBy("high").agg(F.min("low").alias("lowest")))


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect the larger neighbours of each node to its smallest neighbour."""
    min_neighbours_df = _find_min_neighbours(edges_df).withColumnRenamed("high", "low")
    return join_lookup(edges_df, min_neighbours_df, ["low"]).selectExpr(
        "high", "coalesce(lowest, low) AS low"
    )


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    return join_lookup(edges_df, _find_min_neighbours(edges_df), ["high"]).selectExpr(
        "if(low = lowest, high, low) AS high", "lowest AS low"
    )


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    endpoints_df = edges_df.selectExpr(
        "stack(2, high, true, low, false) AS (node, is_high)"
    )
    has_extra_edges = F.expr("bool_or(is_high) AND count(*) > 1 AS unfinished")
    return (
        endpoints_df.groupBy("node").agg(has_extra_edges).filter("unfinished").isEmpty()
    )


def _contract_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer, edge_count = [], 0
    for batch in batches:
        buffer.append(batch)
        edge_count += batch.num_rows
        if edge_count >= _MAX_EDGES_IN_MEMORY:
            yield _contract_edges(pa.concat_batches(buffer))
            buffer, edge_count = [], 0
    if buffer:
        yield _contract_edges(pa.concat_batches(buffer))


def _contract_edges(edges: pa.RecordBatch) -> pa.RecordBatch:
    """Connect each node directly to its smallest reachable node, preserving connectivity."""
    nodes = pc.unique(pa.chunked_array(edges.columns)).sort()
    high, low = (
        pc.index_in(endpoints, nodes).to_numpy() for endpoints in edges.columns
    )
    labels = np.arange(len(nodes))
    while (labels[high] != labels[low]).any():
        endpoints = labels[high], labels[low]
        np.minimum.at(labels, np.maximum(*endpoints), np.minimum(*endpoints))
        while (labels[labels] != labels).any():
            labels = labels[labels]
    non_roots = np.flatnonzero(labels != np.arange(len(nodes)))
    return pa.record_batch(
        [nodes.take(non_roots), nodes.take(labels[non_roots])], schema=edges.schema
    )
