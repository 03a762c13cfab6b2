"""Penalised cubic B-splines (Eilers and Marx 1996) that scale to any number of points.

Spark aggregates the points into a dozen power sums for each of seven intervals. The driver then only has to
solve a system of ten equations per candidate penalty.
"""

from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from halfstar.frames import with_columns, create_small_df, aggregate_by
from halfstar.functions.numeric import array_literal, double
from halfstar.operators.loess import BAND_SIGMAS, CURVE_SCHEMA, GRID_POINTS
from halfstar.sources.workspace import checkpointed_with

N_INTERVALS = 7
N_SPLINES = N_INTERVALS + 3
PENALTIES = tuple(10.0**exponent for exponent in range(-3, 6))

# The four uniform cubic B-splines that cover an interval, as coefficients of 1, t, t^2 and t^3.
_BSPLINE_COEFFICIENTS = (
    np.array([[1, -3, 3, -1], [4, 0, -6, 3], [1, 3, 3, -3], [0, 0, 0, 1]]) / 6
)


class _SplineFit(NamedTuple):
    coefficients: np.ndarray
    covariance: np.ndarray
    cross_validation: float


def spline_curve(points: DataFrame) -> DataFrame:
    """Fit a spline of ``y`` on ``x`` and evaluate it on an evenly spaced grid, with a 95% confidence band.

    The penalty is chosen by generalised cross-validation (GCV). Ties go to the largest penalty (the smoothest fit).
    """
    spark = points.sparkSession
    stats_by_x, global_stats = checkpointed_with(
        aggregate_by(points, "x", n="count(*)", y="avg(y)", spread="var_pop(y)"),
        n="coalesce(sum(n), 0)",
        mean="sum(n * y) / sum(n)",
        first="min(x)",
        last="max(x)",
    )
    n_points, y_mean, x_min, x_max = (
        global_stats[name] for name in ("n", "mean", "first", "last")
    )
    if n_points <= N_SPLINES or x_min == x_max:
        return create_small_df(spark, [], CURVE_SCHEMA)

    scaled_x_expr = f"(x - {double(x_min)}) / {double(x_max - x_min)} * {N_INTERVALS}"
    equations = _build_normal_equations(
        with_columns(stats_by_x, place=scaled_x_expr, y=f"y - {double(y_mean)}")
    )
    fits = [
        _solve(*equations, n_points, penalty)
        for penalty in sorted(PENALTIES, reverse=True)
    ]
    min_gcv = min(fit.cross_validation for fit in fits)
    best_fit = next(
        fit for fit in fits if fit.cross_validation <= min_gcv * (1 + 1e-10)
    )

    basis = _build_basis_matrix(np.linspace(0, N_INTERVALS, GRID_POINTS))
    curve = y_mean + basis @ best_fit.coefficients
    margin = BAND_SIGMAS * np.sqrt(((basis @ best_fit.covariance) * basis).sum(axis=1))
    grid = np.linspace(x_min, x_max, GRID_POINTS)
    return create_small_df(
        spark,
        zip(range(GRID_POINTS), grid, curve, curve - margin, curve + margin),
        CURVE_SCHEMA,
    )


def _build_normal_equations(
    stats_by_x: DataFrame,
) -> tuple[np.ndarray, np.ndarray, float]:
    """Compute B'B, B'y and y'y from the count, mean and variance of ``y`` at each distinct ``x``."""
    binned_df = with_columns(stats_by_x, piece=f"least(int(place), {N_INTERVALS - 1})")
    intervals = aggregate_by(
        binned_df,
        "piece",
        powers=array_literal(
            f"sum(n * pow(place - piece, {power}))" for power in range(7)
        ),
        products=array_literal(
            f"sum(n * y * pow(place - piece, {power}))" for power in range(4)
        ),
        squares="sum(n * (y * y + spread))",
    ).collect()
    gram = np.zeros((N_SPLINES, N_SPLINES))
    moments = np.zeros(N_SPLINES)
    for interval in intervals:
        active = slice(interval.piece, interval.piece + 4)
        gram[active, active] += (
            _BSPLINE_COEFFICIENTS
            @ [interval.powers[row : row + 4] for row in range(4)]
            @ _BSPLINE_COEFFICIENTS.T
        )
        moments[active] += _BSPLINE_COEFFICIENTS @ interval.products
    return gram, moments, sum(interval.squares for interval in intervals)


def _solve(
    gram: np.ndarray,
    moments: np.ndarray,
    sum_of_squares: float,
    n_points: int,
    penalty: float,
) -> _SplineFit:
    second_diff = np.diff(np.eye(N_SPLINES), n=2, axis=0)
    inverse = np.linalg.inv(gram + penalty * second_diff.T @ second_diff)
    coefficients = inverse @ moments
    rss = max(sum_of_squares - coefficients @ (2 * moments - gram @ coefficients), 0)
    residual_dof = n_points - np.trace(inverse @ gram)
    return _SplineFit(coefficients, inverse * rss / residual_dof, rss / residual_dof**2)


def _build_basis_matrix(positions: np.ndarray) -> np.ndarray:
    basis = np.zeros((len(positions), N_SPLINES))
    for row, position in zip(basis, positions):
        interval_idx = min(int(position), N_INTERVALS - 1)
        row[interval_idx : interval_idx + 4] = _BSPLINE_COEFFICIENTS @ (
            position - interval_idx
        ) ** np.arange(4)
    return basis
