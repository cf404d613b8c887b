"""Connected components of a graph whose edges can be partitioned into bounded-size blocks, such as map tiles.

Local components are computed in one task per block. Those that share nodes are then merged with the alternating
large-star/small-star algorithm of Kiveris et al. (SoCC 2014). Its iteration count grows with the logarithm of a
component's size rather than with its diameter, so chains of any length are fully resolved.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from voltrail.functions.numbers import total
from voltrail.functions.rows import to_aliased_columns
from voltrail.scaling.joins import Lookup
from voltrail.sources.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Given edges `(a, b, block)`, return each `node` with its `component`, the minimum node id connected to it."""
    return merge_local_components(materialize(_compute_block_components(edges)))


def merge_local_components(local_components: DataFrame) -> DataFrame:
    """Merge per-block components into global ones. `piece` is the minimum id that a `node` reaches in its block."""
    # A node belongs to one local component for each block in which it has edges.
    nodes = local_components.groupBy("node").agg(
        *to_aliased_columns({"piece": "min(piece)", "pieces": "collect_set(piece)"})
    )
    component_lookup = _run_star_contraction(
        nodes.selectExpr("explode(pieces) AS node", "piece AS lower").filter(
            "node != lower"
        )
    )
    return component_lookup.join(nodes.drop("pieces"), "left").selectExpr(
        "node", "coalesce(component, piece) AS component"
    )


def label_local_components(
    src: np.ndarray, dst: np.ndarray, n_nodes: int
) -> np.ndarray:
    """Label each zero-indexed node of a block with the minimum node connected to it by the `src`-`dst` edges."""
    labels = np.arange(n_nodes)
    while (labels[src] != labels[dst]).any():
        np.minimum.at(
            labels,
            np.maximum(labels[src], labels[dst]),
            np.minimum(labels[src], labels[dst]),
        )
        while (labels[labels] != labels).any():
            labels = labels[labels]
    return labels


def _compute_block_components(edges: DataFrame) -> DataFrame:
    def label_block(block: pa.Table) -> pa.Table:
        nodes, endpoints = np.unique(
            np.concatenate([block["a"].to_numpy(), block["b"].to_numpy()]),
            return_inverse=True,
        )
        return pa.table(
            {
                "node": nodes,
                "piece": nodes[
                    label_local_components(*endpoints.reshape(2, -1), len(nodes))
                ],
            }
        )

    return edges.groupBy("block").applyInArrow(label_block, "node bigint, piece bigint")


def _run_star_contraction(edges: DataFrame) -> Lookup:
    """Contract `(node, lower)` edges into stars and return a lookup from each non-root `piece` to its `component`."""
    edges = edges.distinct()
    while True:
        edges = materialize(edges)
        n_edges, has_converged = _check_convergence(edges)
        if has_converged:
            return Lookup(edges.toDF("piece", "component"), ["piece"], n_edges)
        edges = _small_star(materialize(_large_star(edges, n_edges)), n_edges)


def _check_convergence(edges: DataFrame) -> tuple[int, bool]:
    """Return the edge count and whether every component is a star rooted at its minimum node."""
    endpoints = edges.selectExpr("stack(2, node, 1, lower, 0) AS (node, down)")
    degrees = endpoints.groupBy("node").agg(
        *to_aliased_columns({"down": "sum(down)", "degree": "count(*)"})
    )
    n_edges, n_unconverged = degrees.selectExpr(
        total("down"), "count_if(down > 0 AND degree > 1)"
    ).first()
    return n_edges, n_unconverged == 0


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(*to_aliased_columns({"lowest": "min(lower)"}))


def _large_star(edges: DataFrame, n_edges: int) -> DataFrame:
    """Replace the lower endpoint of each edge with the minimum node in that endpoint's neighbourhood."""
    min_neighbours = Lookup(
        _find_min_neighbours(edges).withColumnRenamed("node", "lower"),
        ["lower"],
        n_edges,
    )
    return (
        min_neighbours.join(edges, "left", is_stored=True)
        .selectExpr("node", "coalesce(lowest, lower) AS lower")
        .distinct()
    )


def _small_star(edges: DataFrame, n_edges: int) -> DataFrame:
    """Connect each node and all its lower neighbours to the minimum node among them."""
    joined = Lookup(_find_min_neighbours(edges), ["node"], n_edges).join(
        edges, is_stored=True
    )
    return joined.selectExpr(
        "IF(lower = lowest, node, lower) AS node", "lowest AS lower"
    ).distinct()
