"""Per-group geometric median: the point that minimises the mean distance to a set of 2D points.

The ellipsoid method maintains an ellipse containing the optimum and bisects it using the gradient
at its centre. Unlike Weiszfeld's algorithm, it needs no extra iterations when the points are collinear
or split evenly between distant clusters, and it provides an error bound to test for convergence.
"""

from collections.abc import Sequence
from math import sqrt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbside.scale.frames import alias_columns, union_all
from kerbside.scale.grouped import SkewAwareGroups
from kerbside.scale.joins import CommonKeys
from kerbside.scale.scratch import materialise

_MAX_STEPS = 200
_GROW, _SHRINK = 2 / sqrt(3), 2 / 3

# The ellipse e is the image of the unit disc under the matrix (a b; c d), centred on (x, y). The optimum
# lies within one standard deviation of the mean, which defines the initial ellipse.
_RADIUS = "sqrt(var_pop(x) + var_pop(y))"
_INITIAL_ELLIPSE = f"""named_struct(
    'x', avg(x), 'y', avg(y), 'a', {_RADIUS}, 'b', 0D, 'c', 0D, 'd', {_RADIUS}, 'settled', false)"""


def geometric_medians(
    points: DataFrame, keys: Sequence[str], tolerance: float
) -> DataFrame:
    """Compute each group's geometric median (``x``, ``y``), with a mean distance within ``tolerance`` of the minimum.

    The query fails if any group does not converge.
    """
    groups = SkewAwareGroups.by(points.select(*keys, "x", "y"), keys, costly=True)
    ellipse_dfs = [_solve_small_groups(df, keys, tolerance) for df in groups.small]
    ellipse_dfs += [_solve_large_groups(df, keys, tolerance) for df in groups.large]
    convergence_error = (
        f"raise_error('a geometric median did not settle in {_MAX_STEPS} steps')"
    )
    centre_exprs = [
        f"if(e.settled, e.{axis}, {convergence_error}) AS {axis}" for axis in "xy"
    ]
    return union_all(df.selectExpr(*keys, *centre_exprs) for df in ellipse_dfs)


def _unit_vector_component(axis: str, point_prefix: str) -> str:
    """Return SQL for one component of the unit vector from a point to the centre, or 0 if they coincide."""
    return f"coalesce(try_divide(e.{axis} - {point_prefix}{axis}, hypot(e.x - {point_prefix}x, e.y - {point_prefix}y)), 0D)"


def _next_ellipse(tolerance: float) -> str:
    """Return SQL for the smallest ellipse enclosing the half of ``e`` on the descent side of the gradient ``g``."""
    u = "(e.a * g.x + e.c * g.y)"
    v = "(e.b * g.x + e.d * g.y)"
    error_bound = f"hypot({u}, {v})"
    dx = f"(e.a * {u} + e.b * {v}) / {error_bound}"
    dy = f"(e.c * {u} + e.d * {v}) / {error_bound}"
    matrix_fields = ", ".join(
        f"'{name}', {_GROW}D * e.{name} + {_SHRINK - _GROW}D * {step} * {gradient_component} / {error_bound}"
        for name, step, gradient_component in (
            ("a", dx, u),
            ("b", dx, v),
            ("c", dy, u),
            ("d", dy, v),
        )
    )
    return f"""if({error_bound} <= {tolerance}D,
                  struct(e.x, e.y, e.a, e.b, e.c, e.d, true AS settled),
                  named_struct('x', e.x - {dx} / 3, 'y', e.y - {dy} / 3, {matrix_fields}, 'settled', false))"""


def _solve_small_groups(
    points: DataFrame, keys: Sequence[str], tolerance: float
) -> DataFrame:
    """Solve groups that fit in one task by running all iterations in a single expression over the collected points."""
    gradient = f"""aggregate(points, named_struct('x', 0D, 'y', 0D), (total, p) -> named_struct(
        'x', total.x + {_unit_vector_component("x", "p.")} / size(points), 'y', total.y + {_unit_vector_component("y", "p.")} / size(points)))"""
    final_ellipse = f"""aggregate(array_repeat(0, {_MAX_STEPS}), start,
        (e, step) -> if(e.settled, e, transform(array({gradient}), g -> {_next_ellipse(tolerance)})[0])) AS e"""
    grouped_points = points.groupBy(*keys).agg(
        *alias_columns(
            {"start": _INITIAL_ELLIPSE, "points": "collect_list(struct(x, y))"}
        )
    )
    return grouped_points.selectExpr(*keys, f"inline(array(struct({final_ellipse})))")


def _solve_large_groups(
    points: DataFrame, keys: Sequence[str], tolerance: float
) -> DataFrame:
    """Solve large groups with one distributed gradient aggregation per iteration, joining ellipses to their points."""
    gradient = f"named_struct('x', avg({_unit_vector_component('x', '')}), 'y', avg({_unit_vector_component('y', '')}))"
    initial_ellipses = materialise(
        points.groupBy(*keys).agg(
            *alias_columns({"e": _INITIAL_ELLIPSE, "_rows": "count(*)"})
        )
    )
    hot_keys = CommonKeys.counted(initial_ellipses, keys, "_rows")
    ellipses = initial_ellipses.drop("_rows")
    for _ in range(_MAX_STEPS):
        if ellipses.where("NOT e.settled").isEmpty():
            break
        group_gradients = (
            hot_keys.join(points, ellipses)
            .groupBy(*keys)
            .agg(*alias_columns({"e": "any_value(e)", "g": gradient}))
        )
        ellipses = materialise(
            group_gradients.selectExpr(*keys, f"{_next_ellipse(tolerance)} AS e")
        )
    return ellipses
