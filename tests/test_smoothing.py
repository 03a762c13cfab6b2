"""Test LOESS and penalised spline smoothing against dense-matrix reference implementations."""

import numpy as np
import pytest

from halfstar.frames import create_small_df
from halfstar.operators import local_fits, loess
from halfstar.operators.spline import spline_curve
from halfstar.plans import modelling, modelling_sql, trends
from tests.compare import run_sql


def loess_matrix(x, targets):
    rows = []
    for target in targets:
        u = (x - target) / np.sort(np.abs(x - target))[int(0.75 * len(x)) - 1]
        sqrt_weights = np.sqrt(np.clip(1 - np.abs(u) ** 3, 0, None) ** 3)
        rows.append(
            np.linalg.pinv(sqrt_weights[:, None] * np.vander(u, 3, increasing=True))[0]
            * sqrt_weights
        )
    return np.array(rows)


def b_spline_basis(x, x_min, x_max):
    """Evaluate the cubic B-spline basis using the Cox-de Boor recursion on 14 evenly spaced knots."""
    step = (x_max - x_min) / 7
    knots = x_min + step * np.arange(-3, 11)
    x = x[:, None]
    basis = ((knots[:-1] <= x) & (x < knots[1:])).astype(float)
    for degree in (1, 2, 3):
        rising = x - knots[: -degree - 1]
        falling = knots[degree + 1 :] - x
        basis = (rising * basis[:, :-1] + falling * basis[:, 1:]) / (degree * step)
    return basis


def assert_curve_matches(curve_df, grid, fit, std_error):
    expected = np.column_stack(
        [np.arange(80), grid, fit, fit - 1.96 * std_error, fit + 1.96 * std_error]
    )
    np.testing.assert_allclose(sorted(curve_df.collect()), expected, rtol=1e-6)


def make_points(spark, x, y):
    return create_small_df(
        spark, zip(map(float, x), map(float, y)), "x double, y double"
    )


@pytest.mark.parametrize(
    ("job", "key"),
    [(trends.smooth_weekly, "week_ts"), (trends.smooth_seasonal, "week_of_year")],
)
def test_local_regression(spark, world, job, key):
    means = world.ratings.groupby(key).rating.mean()
    x = means.index.to_numpy(float)
    y = means.to_numpy()
    grid = np.linspace(x.min(), x.max(), 80)
    smoother = loess_matrix(x, x)
    grid_smoother = loess_matrix(x, grid)
    residual_var = ((y - smoother @ y) ** 2).sum() / (
        len(x) - 2 * np.trace(smoother) + (smoother**2).sum()
    )
    assert_curve_matches(
        job(spark, world.folder),
        grid,
        grid_smoother @ y,
        np.sqrt(residual_var * (grid_smoother**2).sum(axis=1)),
    )


@pytest.mark.parametrize(
    ("job", "key"),
    [
        (trends.smooth_movie_popularity, "movie_id"),
        (trends.smooth_user_activity, "user_id"),
    ],
)
def test_penalised_spline(spark, world, job, key):
    groups = world.ratings.groupby(key).rating
    x = np.log10(groups.size().to_numpy())
    y = groups.mean().to_numpy()
    grid = np.linspace(x.min(), x.max(), 80)
    basis = b_spline_basis(x, x.min(), x.max())
    grid_basis = b_spline_basis(grid, x.min(), x.max())
    second_diff = np.diff(np.eye(10), 2, axis=0)
    fits_by_gcv = {}
    for penalty in 10.0 ** np.arange(-3, 6):
        inverse = np.linalg.inv(basis.T @ basis + penalty * second_diff.T @ second_diff)
        smoother = basis @ inverse @ basis.T
        rss = ((y - smoother @ y) ** 2).sum()
        residual_dof = len(x) - np.trace(smoother)
        std_error = np.sqrt(
            np.diag(grid_basis @ inverse @ grid_basis.T) * rss / residual_dof
        )
        fits_by_gcv[rss / residual_dof**2] = (
            grid_basis @ inverse @ basis.T @ y,
            std_error,
        )
    assert_curve_matches(job(spark, world.folder), grid, *fits_by_gcv[min(fits_by_gcv)])


def test_smooth_time_effect_matches_loess_of_model_effects(spark, world):
    time_effects = (
        run_sql(world.folder, modelling_sql.FIT_MODEL)
        .to_pandas()
        .query("effect == 'time'")
    )
    weeks = (
        time_effects.astype({"level": float})
        .sort_values("level")[["level", "n", "value"]]
        .to_numpy()
    )
    expected = np.column_stack(
        [weeks, loess_matrix(weeks[:, 0], weeks[:, 0]) @ weeks[:, 2]]
    )
    actual = sorted(modelling.smooth_time_effect(spark, world.folder).collect())
    np.testing.assert_allclose(actual, expected, rtol=1e-6, atol=1e-9)


@pytest.mark.parametrize(
    "far_off", [[], [-(10**15), 10**12]], ids=["plain", "wrong clocks"]
)
def test_loess_reproduces_quadratic_across_tasks(spark, many_tasks, far_off):
    x = np.array([0, 1, 2, 4, 7, 11, 16, 40, *far_off], object)
    y = 3 - x + x**2 / 8 if not far_off else 3 - x / 2**40
    for row in loess.loess_curve(make_points(spark, x, y)).collect():
        expected = 3 - row.x / 2**40 if far_off else 3 - row.x + row.x**2 / 8
        assert (row.fit, row.low, row.high) == pytest.approx([expected] * 3)


def test_loess_uses_nearest_neighbours_for_targets_in_wide_gaps(spark, many_tasks):
    x = np.array([-900, -890, *range(0, 60, 3), 61, 700, 2000], float)
    y = np.random.default_rng(1).normal(size=len(x))
    grid = np.linspace(x[0], x[-1], 80)
    actual = [
        row.fit for row in sorted(loess.loess_curve(make_points(spark, x, y)).collect())
    ]
    np.testing.assert_allclose(actual, loess_matrix(x, grid) @ y, rtol=1e-6)


@pytest.mark.parametrize("range_size", [7, 400, 10_000])
def test_loess_from_range_moments_matches_reference_on_long_series(
    spark, monkeypatch, range_size
):
    monkeypatch.setattr(loess, "POINTS_PER_RANGE", range_size)
    rng = np.random.default_rng(range_size)
    n = min(8 * range_size, 3000)
    weeks = np.cumsum(rng.integers(1, 4, n) + 400 * (np.arange(n) == n // 3))
    x = np.array([0, *(1.5e9 + 604_800 * weeks), 8e9])
    y = 3 + np.sin(x / 3e8) + rng.normal(size=len(x))
    sample_indices = np.linspace(0, len(x) - 1, 50).astype(int)
    grid = np.linspace(x[0], x[-1], 80)
    point_fits = np.array(
        sorted(loess.loess_at_points(make_points(spark, x, y)).collect())
    )
    np.testing.assert_array_equal(point_fits[:, :2], np.column_stack([x, y]))
    np.testing.assert_allclose(
        point_fits[sample_indices, 2], loess_matrix(x, x[sample_indices]) @ y, rtol=1e-8
    )
    grid_fits = [
        row.fit for row in sorted(loess.loess_curve(make_points(spark, x, y)).collect())
    ]
    np.testing.assert_allclose(grid_fits, loess_matrix(x, grid) @ y, rtol=1e-6)


def test_weight_count_per_target_is_bounded_on_long_series(monkeypatch):
    weight_counts = []
    original_solve = local_fits._solve
    monkeypatch.setattr(
        local_fits,
        "_solve",
        lambda *args: weight_counts.append(len(args[0]) * len(args[2]))
        or original_solve(*args),
    )
    x = np.arange(20_000.0)
    fits = local_fits.fit_local_regressions(
        x, np.full(len(x), 9000.5), np.column_stack([x, np.ones(len(x)), 1 + x**2])
    )
    np.testing.assert_allclose(fits[0], 1 + x**2, atol=1e-5)
    assert sum(weight_counts) < 1000 * len(x)


def test_returns_no_curve_for_too_few_points(spark):
    points_df = make_points(spark, range(7), range(7))
    assert loess.loess_curve(points_df).isEmpty()
    assert [row.fit for row in loess.loess_at_points(points_df).collect()] == [None] * 7
    assert spline_curve(make_points(spark, range(10), range(10))).isEmpty()
    assert spline_curve(make_points(spark, [1] * 20, range(20))).isEmpty()
