"""Test the iterative joint fits against the exact solution of their normal equations."""

import numpy as np
import pandas as pd
import pytest

from halfstar.frames import select_columns
from halfstar.models import joint
from halfstar.models.effects import EFFECTS, MOVIE, USER
from halfstar.plans import modelling
from halfstar.sources.tables import read_valid_ratings
from tests.dense_ratings import N_RATINGS, build_dense_ratings
from tests.task_loads import watched_tasks


def solve_ridge_reference(ratings, effects):
    """Return the design matrix (one column per effect and level), the centred ratings and the ridge solution."""
    columns = {
        effect.name: pd.get_dummies(ratings[effect.key].map(str), dtype=float)
        for effect in effects
    }
    design = pd.concat(columns, axis=1)
    target = ratings.rating - ratings.rating.mean()
    solution = np.linalg.solve(
        design.T @ design + 5 * np.eye(design.shape[1]), design.T @ target
    )
    return design, target, pd.Series(solution, design.columns)


def index_by_effect_level(rows, column):
    return pd.Series(
        {
            (row.effect, str(row.level)): row[column]
            for row in rows
            if row.effect != "mu"
        }
    )


def test_joint_effects_converge_to_exact_solution(spark, world, out):
    design, _, exact_solution = solve_ridge_reference(world.ratings, (MOVIE, USER))
    rows = modelling.joint_effects(spark, world.folder, out.folder).collect()
    report = out.read_report("convergence")
    assert index_by_effect_level(rows, "n_ratings").to_dict() == design.sum().to_dict()
    assert report["converged"]
    assert (
        (index_by_effect_level(rows, "value") - exact_solution).abs().max()
        <= report["max_value_error"]
        <= 1e-3
    )
    assert all(
        row.adjusted_mean - row.value == pytest.approx(world.ratings.rating.mean())
        for row in rows
    )


def test_full_linear_model_converges_to_minimum_cost(spark, world, out):
    design, target, exact_solution = solve_ridge_reference(world.ratings, EFFECTS)

    def compute_cost(coefficients):
        return ((target - design @ coefficients) ** 2).sum() + 5 * (
            coefficients**2
        ).sum()

    rows = modelling.full_linear_model(spark, world.folder, out.folder).collect()
    report = out.read_report("convergence")
    assert index_by_effect_level(rows, "n").to_dict() == design.sum().to_dict()
    assert report["converged"] and report["iterations"] <= 12
    assert report["cost"] == pytest.approx(
        compute_cost(index_by_effect_level(rows, "value"))
    )
    assert report["cost"] <= 1.0001 * compute_cost(exact_solution)


@pytest.mark.parametrize("fit", [joint.fit_movies_and_users, joint.fit_all_effects])
def test_iterations_do_not_shuffle_ratings(spark, request, fit):
    ratings = build_dense_ratings(spark)
    broadcast_fit = fit(ratings, tolerance=0, max_iterations=2)
    request.getfixturevalue("no_broadcasts")
    with watched_tasks(spark) as metrics:
        partitioned_fit = fit(ratings, tolerance=0, max_iterations=2)
    assert (
        partitioned_fit.progress == pytest.approx(broadcast_fit.progress)
        and metrics.shuffled_rows < 3 * N_RATINGS
    )


def test_fit_reports_non_convergence_at_max_iterations(spark, world):
    fit = joint.fit_movies_and_users(
        read_valid_ratings(spark, world.folder), max_iterations=1
    )
    assert not fit.converged
    assert fit.progress.iterations == 1


def test_constant_ratings_converge_with_zero_effects(spark):
    ratings = select_columns(
        spark.range(9), rating_id="id", user_id="id % 3", movie_id="id % 2", rating="3D"
    )
    fit = joint.fit_movies_and_users(ratings)
    assert fit.converged
    assert {
        row.value for row in fit.model.as_table(spark).where("effect != 'mu'").collect()
    } == {0}
