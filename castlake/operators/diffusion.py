"""Graph diffusion: propagate values between nodes through shared groups until convergence.

Both operators solve symmetric linear systems with one unknown per node::

    weight(n) * x(n) - sum over n's groups g of group_agg(x over g's members) = rhs(n)

Aggregating per group keeps each iteration linear in the number of links. The conjugate gradient
method needs far fewer iterations than repeated averaging, especially along chains. Each operator
stops on a proven error bound rather than after a fixed number of iterations.
"""

from collections import ChainMap
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from castlake.functions.aggregates import total
from castlake.operators.graphs import breadth_first
from castlake.operators.link_index import indexed_links
from castlake.operators.skew import HotKeys, skew_join
from castlake.runtime.scratch import materialize, save

# Residuals below this are floating-point noise, so further iterations don't improve the result.
_EPSILON = 1e-12


def compute_pagerank(
    links: DataFrame,
    group_col: str,
    node_col: str,
    damping: float = 0.85,
    tolerance: float = 0.01,
) -> DataFrame:
    """Compute PageRank over shared groups, scaled so that ``share`` averages 1.

    With probability ``damping``, the random walk picks one of the current node's groups and then
    one of that group's members; otherwise it teleports to a random node. Every value is accurate to
    within the relative ``tolerance``.
    """
    reset_prob = 1 - damping
    # Solve for each node's share per link, which makes the system symmetric.
    system = links.groupBy(node_col).agg(
        F.count("*").alias("weight"),
        F.count("*").alias("pivot"),
        F.lit(reset_prob).alias("per_link"),
    )

    def has_converged(progress: Mapping[str, _Progress]) -> bool:
        error_bound = progress["per_link"].residual / reset_prob
        return error_bound <= tolerance * (progress["per_link"].least - error_bound)

    solution = _solve(
        system,
        links,
        group_col,
        node_col,
        ["per_link"],
        lambda x: damping * F.avg(x),
        has_converged,
    )
    return solution.select(
        node_col, (F.col("per_link") * F.col("weight")).alias("share")
    )


def harmonic_fill(
    nodes: DataFrame,
    links: DataFrame,
    group_col: str,
    node_col: str,
    value_col: str,
    tolerance: float = 0.001,
) -> DataFrame:
    """Impute nulls so that each equals the mean over the endpoints of its node-group-node paths.

    Returns ``filled``, accurate to within the relative ``tolerance``, for each null-valued node
    that is reachable from a node with a known value. Links to nodes not in ``nodes`` are ignored.
    """
    hot_keys = HotKeys(links, group_col)
    node_values = nodes.select(
        node_col, F.col(value_col).cast("double").alias("_known")
    )
    link_values = skew_join(links.select(group_col, node_col), node_values, node_col)
    group_stats = link_values.groupBy(group_col).agg(
        F.count("*").alias("_size"),
        F.count("_known").alias("_anchors"),
        total("_known").alias("_sum"),
    )
    null_links = materialize(
        hot_keys.join(link_values.where(F.col("_known").isNull()), group_stats)
    )

    equations = save(
        null_links.groupBy(node_col).agg(
            F.sum("_size").alias("weight"),
            F.sum(F.col("_size") - 1).alias("pivot"),
            F.sum("_sum").alias("filled"),
            F.sum("_size").alias("walk"),
            (F.max("_anchors") > 0).alias("_anchored"),
        ),
        loose=F.count_if(~F.col("_anchored") & (F.col("pivot") > 0)),
    )
    system = equations.rows.where("_anchored")
    if equations.metrics["loose"]:
        reachable = breadth_first(
            null_links.select(group_col, node_col), group_col, node_col, system
        )
        system = materialize(equations.rows.join(reachable, node_col, "left_semi"))

    # ``walk`` solves for the expected number of steps to a known value (the hitting time), which
    # converts the residual into an error bound.
    def has_converged(progress: Mapping[str, _Progress]) -> bool:
        filled = progress["filled"]
        walk = progress["walk"]
        if walk.residual >= 1:
            return False
        error_bound = filled.residual * walk.greatest / (1 - walk.residual)
        return error_bound <= tolerance * (filled.least - error_bound)

    solution = _solve(
        system,
        null_links,
        group_col,
        node_col,
        ["filled", "walk"],
        F.sum,
        has_converged,
    )
    return solution.select(node_col, "filled")


@dataclass(frozen=True)
class _Progress:
    """Convergence metrics for one unknown after an iteration.

    ``residual`` is relative to the node weights, and ``least`` and ``greatest`` are the solution's
    minimum and maximum absolute values. The other fields are the conjugate gradient scalars, in the
    variant that needs one aggregation per iteration (Chronopoulos and Gear, 1989).
    """

    residual: float = 0.0
    least: float = 0.0
    greatest: float = 0.0
    energy: float = 0.0
    step: float = 0.0
    momentum: float = 0.0

    def after(self, metrics: Sequence[float]) -> "_Progress":
        residual, min_abs, max_abs, energy, curvature = metrics
        if residual <= _EPSILON:
            return _Progress(residual, min_abs, max_abs)
        momentum = energy / self.energy if self.step else 0.0
        step_size = energy / (
            curvature - (momentum * energy / self.step if self.step else 0.0)
        )
        return _Progress(residual, min_abs, max_abs, energy, step_size, momentum)


class _SolverState:
    """State columns and conjugate gradient expressions for one linear system."""

    def __init__(self, name: str):
        self.name = name
        self.columns = [name, f"{name}_residual", f"{name}_direction", f"{name}_effect"]
        self.inflow = f"{name}_inflow"
        self._solution, self._residual, self._direction, self._effect = map(
            F.col, self.columns
        )
        self.correction = self._residual / F.col("pivot")
        self._correction_effect = F.col("weight") * self.correction - F.col(self.inflow)
        self.metrics = F.array(
            F.max(F.abs(self._residual) / F.col("weight")),
            F.min(F.abs(self._solution)),
            F.max(F.abs(self._solution)),
            F.sum(self._residual * self.correction),
            F.sum(self._correction_effect * self.correction),
        )

    def start(self) -> dict[str, Column]:
        """Initialize the solution to zero, so the residual equals the right-hand side."""
        zero = F.lit(0.0)
        rhs = self._solution.cast("double")
        return dict(zip(self.columns, [zero, rhs, zero, zero]))

    def advance(self, progress: _Progress) -> dict[str, Column]:
        direction = self.correction + progress.momentum * self._direction
        direction_matvec = self._correction_effect + progress.momentum * self._effect
        solution = self._solution + progress.step * direction
        residual = self._residual - progress.step * direction_matvec
        return dict(
            zip(self.columns, [solution, residual, direction, direction_matvec])
        )


def _solve(
    system: DataFrame,
    links: DataFrame,
    group_col: str,
    node_col: str,
    rhs_cols: Sequence[str],
    group_agg: Callable[[str], Column],
    has_converged: Callable[[Mapping[str, _Progress]], bool],
) -> DataFrame:
    """Solve for each right-hand side in ``rhs_cols``, replacing the column with its solution.

    ``system`` must also have each node's ``weight`` and ``pivot`` (a positive preconditioner).
    """
    unknowns = [_SolverState(name) for name in rhs_cols]
    messages = [u.correction.alias(u.name) for u in unknowns]
    group_exprs = [group_agg(u.name).alias(u.name) for u in unknowns]
    inflow_exprs = [F.sum(u.name).alias(u.inflow) for u in unknowns]
    metrics = {u.name: u.metrics for u in unknowns}

    state = system.withColumns(dict(ChainMap(*(u.start() for u in unknowns))))
    progress, checkpoint = dict.fromkeys(rhs_cols, _Progress()), None
    with indexed_links(links.select(node_col, group_col), node_col, group_col) as (
        by_node,
        by_group,
    ):
        while True:
            group_values = (
                by_node.join(state.select(node_col, *messages))
                .groupBy(group_col)
                .agg(*group_exprs)
            )
            inflow = by_group.join(group_values).groupBy(node_col).agg(*inflow_exprs)
            previous, checkpoint = checkpoint, save(
                state.join(inflow, node_col), **metrics
            )
            if previous:
                previous.discard()
            if not checkpoint.count:
                return checkpoint.rows

            progress = {
                name: progress[name].after(checkpoint.metrics[name])
                for name in rhs_cols
            }
            if has_converged(progress) or not any(p.step for p in progress.values()):
                return checkpoint.rows
            updates = dict(ChainMap(*(u.advance(progress[u.name]) for u in unknowns)))
            state = checkpoint.rows.withColumns(updates).drop(
                *(u.inflow for u in unknowns)
            )
