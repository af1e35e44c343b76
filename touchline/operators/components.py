"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.operators.joins import lookup
from touchline.runtime import materialize

_PASSES_IN_NATURAL_ORDER = 3


def connected_components(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Return each ``node`` in ``edges`` with its ``component``, identified by one of its member nodes.

    Each iteration merges every node into the minimum of itself and its neighbours under a new
    pseudo-random ordering. The graph shrinks by a constant factor, so a path of n nodes takes about
    log n iterations, and the total cost is little more than that of the first.

    The first few iterations order by node id instead. This immediately resolves the common case where
    every node is adjacent to its component's smallest node, which a random ordering would only halve each time.
    """
    active_edges = materialize(_to_undirected_edges(edges, src_col, dst_col), "links")
    merges = []
    while True:
        adjacency = active_edges.selectExpr(
            "stack(2, low, high, high, low) AS (node, neighbour)"
        )
        sort_key_template = (
            "{}"
            if len(merges) < _PASSES_IN_NATURAL_ORDER
            else f"xxhash64({len(merges)}, {{}})"
        )
        node_key, neighbour_key = map(sort_key_template.format, ("node", "neighbour"))
        representative = F.expr(
            f"IF(min({neighbour_key}) < {node_key}, min_by(neighbour, {neighbour_key}), node)"
        )
        merges.append(
            materialize(
                adjacency.groupBy("node").agg(representative.alias("component")),
                "merges",
            )
        )

        contracted = lookup(
            active_edges,
            merges[-1],
            "node",
            "component",
            "inner",
            new_low="low",
            new_high="high",
        )
        active_edges = materialize(
            _to_undirected_edges(
                contracted.filter("new_low <> new_high"), "new_low", "new_high"
            ),
            "links",
        )
        if active_edges.isEmpty():
            break

    # Compose the merges in reverse, smallest first. A node absent from a later iteration already has its final label.
    labels = merges.pop()
    for previous_merge in reversed(merges):
        joined = lookup(
            previous_merge, labels, "node", "component", merged_into="component"
        )
        labels = joined.selectExpr(
            "node", "coalesce(merged_into, component) AS component"
        )
    return materialize(labels, "components")


def _to_undirected_edges(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    low = F.least(src_col, dst_col)
    high = F.greatest(src_col, dst_col)
    return edges.select(low.alias("low"), high.alias("high")).distinct()
