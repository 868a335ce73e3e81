"""Solver for large sparse linear systems with one unknown per graph node."""

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import expr

from starledger.operators.joins import balanced_join
from starledger.session import get_shuffle_partitions
from starledger.workspace import cached, materialize_with_metrics

LINKS_PER_SHARD = 20_000
MAX_ITERATIONS = 500
# Absolute tolerance, which allows convergence even when an unknown is zero.
NEGLIGIBLE_ERROR = 1e-12

_MEASURES = {
    "error": "coalesce(max(abs(residual) / margin), 0)",
    "energy": "sum(residual * residual / diagonal)",
    "curvature": "sum(direction * product)",
    "cross_energy": "sum(residual * product / diagonal)",
    "product_energy": "sum(product * product / diagonal)",
}


def _shard_edges(links: DataFrame, state: DataFrame) -> DataFrame:
    """Pre-partition the edges to avoid shuffling them on each iteration, sharding those of high-degree nodes."""
    high_degree_nodes = state.filter("shards > 1").selectExpr(
        "node AS source", "shards"
    )
    return (
        balanced_join(links, high_degree_nodes, ["source"], "left")
        .selectExpr(
            "source",
            "pmod(xxhash64(target), coalesce(shards, 1)) AS shard",
            "target",
            "weight",
        )
        .repartition(get_shuffle_partitions(links.sparkSession), "source", "shard")
        .sortWithinPartitions("source", "shard")
    )


def _with_matrix_vector_product(
    state: DataFrame, sharded_edges: DataFrame
) -> DataFrame:
    """Add a `product` column: the system matrix multiplied by the search `direction`."""
    source_directions = state.selectExpr(
        "node AS source", "explode(sequence(0, shards - 1)) AS shard", "direction"
    )
    neighbour_sums = (
        sharded_edges.join(source_directions, ["source", "shard"])
        .groupBy(expr("target AS node"))
        .agg(expr("sum(weight * direction) AS product"))
    )
    return state.join(neighbour_sums, "node").withColumn(
        "product", expr("product + diagonal * direction")
    )


def _conjugate_gradient_step(state: DataFrame, metrics: Row) -> DataFrame:
    """Take the optimal step along the search direction, then compute the next conjugate direction."""
    alpha = metrics.energy / metrics.curvature
    beta = (
        1
        + alpha
        * (alpha * metrics.product_energy - 2 * metrics.cross_energy)
        / metrics.energy
    )
    residual = f"(residual - {alpha}D * product)"
    updates = {
        "value": f"value + {alpha}D * direction",
        "residual": residual,
        "direction": f"{residual} / diagonal + {beta}D * direction",
    }
    return state.withColumns(
        {name: expr(update) for name, update in updates.items()}
    ).drop("product")


def solve_linear_system(
    nodes: DataFrame, links: DataFrame, tolerance: float, level: float = 0.0
) -> DataFrame:
    """Solve diagonal * value + sum(weight * neighbour's value) = rhs for the `value` of each `node`.

    `links` is an edge list in the format used by `graphs`. `nodes` holds each linked node's `diagonal`,
    `rhs`, `degree` and `margin`: the diagonal minus the sum of its absolute weights, which must be positive.

    Uses the conjugate gradient method with a Jacobi (diagonal) preconditioner and one pass over the
    edges per iteration. The system is strictly diagonally dominant, so max(|residual| / margin) bounds
    the error of every value. Instead of running a fixed number of iterations, the solver stops once
    that bound guarantees that every `level` + value is within the relative `tolerance`.
    """
    state = nodes.selectExpr(
        "node",
        "diagonal",
        "margin",
        f"ceil(degree / {LINKS_PER_SHARD}) AS shards",
        "0D AS value",
        "rhs AS residual",
        "rhs / diagonal AS direction",
    )
    with cached(_shard_edges(links, state)) as sharded_edges:
        for _ in range(MAX_ITERATIONS):
            state, metrics = materialize_with_metrics(
                _with_matrix_vector_product(state, sharded_edges),
                **_MEASURES,
                smallest=f"min(abs(value + {level}D))",
            )
            if metrics.error <= NEGLIGIBLE_ERROR or metrics.error <= tolerance * (
                metrics.smallest - metrics.error
            ):
                return state.select("node", "value")
            state = _conjugate_gradient_step(state, metrics)
    raise ArithmeticError(
        f"No convergence in {MAX_ITERATIONS} iterations; the error bound is still {metrics.error}"
    )
