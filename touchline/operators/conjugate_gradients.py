"""Distributed conjugate gradient solver for linear systems on graphs, with a Jacobi (diagonal) preconditioner.

Each iteration is one Spark job that sends node values along the edges and aggregates map-side, so
high-degree nodes do not cause task skew. The Chronopoulos and Gear (1989) variant needs only two inner
products per iteration. They are collected as observed metrics during the write and applied in the next iteration.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from touchline.operators.links import resident_links
from touchline.runtime import ScratchScope, materialize

_STATE_COLUMNS = ("own", "diagonal", "solution", "residual", "direction", "response")


def solve_laplacian_system(
    edges: DataFrame, nodes: DataFrame, tolerance: float
) -> DataFrame:
    """Solve ``own * x + sum(weight * (x - neighbour's x)) = target``, returning x as ``solution`` per ``node``.

    ``edges`` has ``one``, ``other`` and ``weight``. ``nodes`` has ``node``, ``own`` (positive), ``target``
    and ``diagonal``, which is ``own`` plus the node's weighted degree. Iteration stops when the
    relative residual is at most ``tolerance``. Convergence is guaranteed for such a system.
    """
    symmetric_edges = edges.selectExpr(
        "stack(2, one, other, other, one) AS (source, node)", "-weight AS weight"
    )
    with resident_links(symmetric_edges) as send_messages:
        return _run_conjugate_gradient(send_messages, nodes, tolerance)


def _run_conjugate_gradient(
    send_messages: Callable[[DataFrame], DataFrame], nodes: DataFrame, tolerance: float
) -> DataFrame:
    state = nodes.selectExpr(
        "*", "target AS residual", "0D AS solution", "0D AS direction", "0D AS response"
    )
    # Build these expressions once: on a small graph, building the plan costs as much as executing it.
    agg_exprs = [
        F.expr("sum(flow) AS flow"),
        *(F.expr(f"max({column}) AS {column}") for column in _STATE_COLUMNS),
    ]
    inner_products = [
        F.expr(f"coalesce(sum({name} * residual / diagonal), 0) AS {name}")
        for name in ("residual", "flow")
    ]

    squared_norms = []
    alpha = 1.0
    previous_scratch = ScratchScope()
    while not squared_norms or squared_norms[-1] > tolerance**2 * squared_norms[0]:
        node_state = state.selectExpr("node", *_STATE_COLUMNS, "residual AS flow")
        messages = send_messages(
            state.selectExpr("node", "residual / diagonal AS value")
        )
        grouped = node_state.unionByName(messages, allowMissingColumns=True).groupBy(
            "node"
        )
        metrics = Observation()
        with ScratchScope() as current_scratch:
            state = materialize(
                grouped.agg(*agg_exprs).observe(metrics, *inner_products), "iterate"
            )
        previous_scratch.clear()
        previous_scratch = current_scratch

        squared_norm = metrics.get["residual"]
        energy = metrics.get["flow"]
        if squared_norm == 0:
            break
        beta = squared_norm / squared_norms[-1] if squared_norms else 0.0
        alpha = squared_norm / (energy - beta * squared_norm / alpha)
        squared_norms.append(squared_norm)
        direction_expr = f"(residual / diagonal + {beta!r}D * direction)"
        matvec_expr = f"(flow + {beta!r}D * response)"
        state = state.selectExpr(
            *(
                "node",
                "own",
                "diagonal",
                f"{direction_expr} AS direction",
                f"{matvec_expr} AS response",
            ),
            f"solution + {alpha!r}D * {direction_expr} AS solution",
            f"residual - {alpha!r}D * {matvec_expr} AS residual",
        )
    return state.select("node", "solution")
