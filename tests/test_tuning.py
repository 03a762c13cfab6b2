"""Test the two evaluation jobs with no exact expected result: the lambda search and the bootstrap."""

import numpy as np
import pyarrow.parquet as pq
import pytest

from halfstar.frames import select_columns
from halfstar.models.diagnostics import bootstrap_error
from halfstar.plans import evaluation, evaluation_sql
from halfstar.sources.workspace import drop_scratch_table, materialize
from tests.compare import run_sql


def test_lambda_search_converges_near_local_minimum(spark, world, out):
    result = evaluation.lambda_search(spark, world.folder, out.folder).first()
    lambdas = sorted(
        {
            max(result.lam - 0.1, 0),
            result.lam,
            min(result.lam + 0.1, 50),
            *evaluation_sql.SWEEP_LAMBDAS,
        }
    )
    reference_sweep = run_sql(world.folder, evaluation_sql.sweep(lambdas)).to_pandas()
    best = reference_sweep[reference_sweep.is_best].iloc[0]
    assert tuple(result) == pytest.approx(
        (best.lam, best.rmse, best.n_scored), rel=1e-9
    )
    assert out.read("lambdas").where("is_best").first().lam == result.lam


def test_drop_scratch_table_ignores_published_and_derived_dataframes(spark, out):
    published_df = out.write("numbers", spark.range(3))
    scratch_df = materialize(spark.range(3))
    drop_scratch_table(published_df)
    drop_scratch_table(scratch_df.where("id > 0"))
    assert published_df.count() == scratch_df.count() == 3


def test_bootstrap_matches_delta_method(spark, world):
    predictions = (
        run_sql(world.folder, evaluation_sql.VALIDATION_PREDICTIONS)
        .to_pandas()
        .dropna()
    )
    squared_errors = (predictions.prediction - predictions.rating) ** 2
    rmse = np.sqrt(squared_errors.mean())
    std_error = squared_errors.std() / (2 * rmse * np.sqrt(len(squared_errors)))
    result = evaluation.bootstrap_rmse(spark, world.folder).first()
    assert (result.n_scored, result.rmse) == pytest.approx((len(squared_errors), rmse))
    assert result.se == pytest.approx(std_error, rel=0.3)
    assert (result.low, result.high) == pytest.approx(
        (rmse - 1.96 * std_error, rmse + 1.96 * std_error), abs=std_error
    )


def test_bootstrap_is_independent_of_partitioning(spark):
    df = select_columns(
        spark.range(300),
        rating_id="id",
        rating="3D",
        prediction="nullif(id % 7 / 2, 0)",
    )
    assert tuple(bootstrap_error(df).first()) == pytest.approx(
        tuple(bootstrap_error(df.repartition(7)).first())
    )


@pytest.mark.parametrize(("n_rows", "rmse"), [(0, None), (99, 1.0)])
def test_bootstrap_omits_confidence_interval_for_too_few_rows(spark, n_rows, rmse):
    df = select_columns(
        spark.range(n_rows), rating_id="id", rating="3D", prediction="4D"
    )
    assert tuple(bootstrap_error(df).first()) == (n_rows, rmse, None, None, None)
