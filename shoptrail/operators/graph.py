"""Iterative graph algorithms on materialized ``src`` to ``dst`` edges, for graphs of any size.

Each iteration joins the node values with the edges and aggregates once. Iterations are checkpointed
to the shared scratch directory, and loops run until convergence with no iteration limit.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from itertools import count

import numpy as np
from pyspark.sql import DataFrame

from shoptrail.functions.sql import columns, format_per_column, aliased_columns
from shoptrail.operators.joins import Salting
from shoptrail.sources.scratch import LoopCheckpointer

log = logging.getLogger(__name__)

# Initial GMRES restart length (basis vectors per cycle). It doubles when convergence stalls.
FIRST_CYCLE = 24
# Floating-point error limits how far one cycle can reduce the residual.
_MIN_SHRINK_FACTOR = 1e-6


def breadth_first_search(edges: DataFrame, starts: DataFrame) -> DataFrame:
    """Return each ``node`` reachable from ``starts`` with its ``depth`` and smallest BFS ``parent``."""
    checkpointer = LoopCheckpointer(edges.sparkSession)
    visited = starts.selectExpr("node", "0 AS depth", "IF(false, node, NULL) AS parent")
    with _prepare_edge_join(edges) as join_edges:
        for depth in count():
            frontier = visited.filter(f"depth = {depth}").select("node")
            if frontier.isEmpty():
                return visited
            visited = checkpointer.advance(
                visited.union(
                    join_edges(frontier).selectExpr("dst", str(depth + 1), "src")
                )
                .groupBy("node")
                .agg(*aliased_columns(first="min(struct(depth, parent))"))
                .select("node", "first.*")
            )


def solve_linear(
    edges: DataFrame, seeds: DataFrame, error_expr: str, tolerance: float
) -> DataFrame:
    """Solve ``x[dst] = seed[dst] + sum(weight * x[src])`` for each seed column.

    ``seeds`` has a row for every ``node``. ``error_expr`` is an aggregate over the columns ``x`` and
    ``x_residual`` that bounds the error; the solver returns once it is within ``tolerance``.

    Fixed-point iteration would take thousands of passes when a bot loops over a few pages. Restarted
    GMRES (Saad and Schultz, 1986) instead finds the linear combination of the passes so far that
    minimises the residual, using a few dot products per pass.
    """
    with _prepare_edge_join(edges) as join_edges:
        solver = _LinearSolver(join_edges, seeds)
        restart_length, previous_norm = FIRST_CYCLE, math.inf
        while True:
            residual_norm, error_bound = solver.measure(error_expr)
            log.info("pass %d: the error is at most %s", solver.passes, error_bound)
            if not math.isfinite(residual_norm):
                raise ArithmeticError("the equations have no finite solution")
            if not residual_norm or error_bound <= tolerance:
                return solver.state.select(*seeds.columns)
            if residual_norm > previous_norm / 2:
                restart_length *= 2
            solver.improve(
                residual_norm,
                max(tolerance / error_bound / 4, _MIN_SHRINK_FACTOR),
                restart_length,
            )
            previous_norm = residual_norm


class _LinearSolver:
    """GMRES state per node and unknown x: ``x``, ``x_seed`` and the Krylov basis ``x_0, x_1``..."""

    def __init__(self, join_edges: Callable[[DataFrame], DataFrame], seeds: DataFrame):
        self._follow = join_edges
        self._states = LoopCheckpointer(seeds.sparkSession)
        self._names = seeds.drop("node").columns
        self.state = seeds.withColumns(self._define("{}_seed", "{}"))
        self._lasting, self.passes = self.state.columns, 0

    def measure(self, error_expr: str) -> tuple[float, float]:
        """Compute the true residuals and return their L2 norm and the error bound."""
        self._pass_on("{}")
        self.state = self.state.withColumns(
            self._define("{}_residual", "{}_seed + {}_inflow - {}")
        )
        squared_norm = self._dot("{}_residual", "{}_residual")
        return self.state.selectExpr(
            f"coalesce(sqrt({squared_norm}), 0)", error_expr
        ).first()

    def improve(
        self, residual_norm: float, relative_tolerance: float, length: int
    ) -> None:
        """Run one GMRES cycle of up to ``length`` steps, stopping early at ``relative_tolerance``."""
        next_vector = f"{{}}_residual / {residual_norm}D"
        hessenberg = np.zeros((length + 1, length))
        for size in range(1, length + 1):
            basis = [f"{{}}_{i}" for i in range(size)]
            self.state = self.state.withColumns(self._define(basis[-1], next_vector))
            self._pass_on(basis[-1])
            dot_products = (
                self._dot("{}_inflow", vector) for vector in (*basis, "{}_inflow")
            )
            *projections, squared_norm = self.state.selectExpr(*dot_products).first()
            orthogonal_norm = math.sqrt(
                max(0, squared_norm - math.sumprod(projections, projections))
            )
            hessenberg[: size + 1, size - 1] = *projections, orthogonal_norm

            matrix = np.eye(size + 1, size) - hessenberg[: size + 1, :size]
            rhs = np.eye(size + 1)[0]
            coefficients = np.linalg.lstsq(matrix, rhs)[0]
            is_breakdown = orthogonal_norm <= _MIN_SHRINK_FACTOR * math.sqrt(
                squared_norm
            )
            if (
                is_breakdown
                or np.linalg.norm(matrix @ coefficients - rhs) <= relative_tolerance
            ):
                break
            next_vector = f"({{}}_inflow - {_linear_combination_expr(projections, basis)}) / {orthogonal_norm}D"
        updated_solution = self._define(
            "{}",
            f"{{}} + {_linear_combination_expr(residual_norm * coefficients, basis)}",
        )
        self.state = self.state.withColumns(updated_solution).select(*self._lasting)

    def _pass_on(self, vector: str) -> None:
        """Store as ``x_inflow`` the weighted sum of ``vector`` over each node's incoming edges."""
        inflow_columns = [f"{name}_inflow" for name in self._names]
        messages = self._follow(self.state).withColumns(
            self._define("{}_inflow", f"weight * {vector}")
        )
        combined = self.state.withColumns(self._define("{}_inflow", "0D")).unionByName(
            messages.selectExpr("dst AS node", *inflow_columns),
            allowMissingColumns=True,
        )
        sum_aggs = aliased_columns(
            **format_per_column("sum({})", combined.drop("node").columns)
        )
        self.state = self._states.advance(combined.groupBy("node").agg(*sum_aggs))
        self.passes += 1

    def _define(self, name_template: str, sql_template: str) -> dict:
        return columns(
            **{
                name_template.format(name): sql_template.replace("{}", name)
                for name in self._names
            }
        )

    def _dot(self, left: str, right: str) -> str:
        return f"sum({' + '.join(format_per_column(f'{left} * {right}', self._names).values())})"


def _linear_combination_expr(factors: Sequence[float], terms: Sequence[str]) -> str:
    return (
        f"({' + '.join(f'{factor}D * {term}' for factor, term in zip(factors, terms))})"
    )


@contextmanager
def _prepare_edge_join(edges: DataFrame) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Salt, partition and cache the edges once; yield a function joining nodes to outgoing edges."""
    salting = Salting(edges, ["src"])
    join_keys = salting.join_keys
    partitioned_edges = (
        salting.spread(edges)
        .repartition(*join_keys)
        .sortWithinPartitions(*join_keys)
        .persist()
    )

    def join_edges(nodes: DataFrame) -> DataFrame:
        return partitioned_edges.join(
            salting.copy(nodes.withColumnRenamed("node", "src")), join_keys
        )

    try:
        yield join_edges
    finally:
        partitioned_edges.unpersist()
