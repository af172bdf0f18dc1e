"""Connected components using the alternating large-star/small-star algorithm of Kiveris et al. (2014)."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridloom.functions.columns import named
from gridloom.llm.texts import Pieces
from gridloom.operators.skew import salted_join
from gridloom.tasks import register_pickle_by_value
from gridloom.workspace import materialize

register_pickle_by_value(__name__)

_MAX_BUFFERED_EDGES = 1 << 20


def connected_components(adjacency: DataFrame) -> DataFrame:
    """Label each `node` with its `component`, the smallest reachable node, given (`node`, `partners`) adjacency lists.

    The smallest node of each component is omitted from the output. Each task first reduces its edges to a spanning
    forest, so a dense cluster costs about one edge per node. Components never need to be collected in one place.
    """
    edges = materialize(_build_spanning_forest(adjacency))
    while True:
        symmetric_edges = edges.selectExpr(
            "inline(array(struct(high AS node, low AS other), struct(low AS node, high AS other)))"
        )
        nodes = materialize(
            symmetric_edges.groupBy("node").agg(
                *named(
                    least="least(node, min(other))",
                    settled="min(other) > node OR min(other) = max(other)",
                )
            )
        )
        if nodes.where("NOT settled").isEmpty():
            return nodes.where("least < node").selectExpr("node", "least AS component")
        # Large-star step: connect each node's larger neighbours to the smallest node in its neighbourhood.
        relinked = salted_join(
            edges, nodes.selectExpr("node AS low", "least"), ["low"], spread_by=["high"]
        )
        relinked = materialize(
            _build_spanning_forest(
                relinked.selectExpr("high AS node", "array(least) AS partners")
            )
        )
        # Small-star step: connect each node and its smaller neighbours to the smallest of them.
        relinked = salted_join(
            relinked,
            relinked.groupBy("high").agg(F.min("low").alias("least")),
            ["high"],
            spread_by=["low"],
        )
        edges = materialize(
            _build_spanning_forest(
                relinked.selectExpr("least AS node", "array(high, low) AS partners")
            )
        )


def _build_spanning_forest(adjacency: DataFrame) -> DataFrame:
    return adjacency.select("node", "partners").mapInArrow(
        _reduce_partition, "high long, low long"
    )


def _reduce_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    edges = np.empty((2, 0), np.int64)
    for batch in batches:
        neighbours = Pieces.of(batch["partners"])
        batch_edges = np.stack(
            [batch["node"].to_numpy()[neighbours.owner], neighbours.values.to_numpy()]
        )
        for start in range(0, batch_edges.shape[1], _MAX_BUFFERED_EDGES):
            edges = _to_star_edges(
                np.hstack([edges, batch_edges[:, start : start + _MAX_BUFFERED_EDGES]])
            )
            if edges.shape[1] > _MAX_BUFFERED_EDGES // 8:
                yield pa.record_batch(list(edges), ["high", "low"])
                edges = edges[:, :0]
    yield pa.record_batch(list(edges), ["high", "low"])


def _to_star_edges(edges: np.ndarray) -> np.ndarray:
    """Reduce `edges` to one edge from each non-root node to its root, the smallest node in its local component."""
    nodes, endpoints = np.unique(edges, return_inverse=True)
    parent = np.arange(len(nodes))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while (parent != (grandparent := parent[parent])).any():
            parent = grandparent
        endpoints = parent[endpoints]
    star_edges = np.stack([nodes, nodes[parent]])
    return star_edges[:, star_edges[0] != star_edges[1]]
