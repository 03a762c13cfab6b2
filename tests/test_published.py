"""Test the auxiliary tables and reports that jobs publish, and the settings they accept."""

import math

import numpy as np
import pytest
from halfstar.frames import stack
from halfstar.models.additive import AdditiveModel
from halfstar.plans import archive, evaluation, evaluation_sql, preparation
from halfstar.plans.inputs import Subsets
from halfstar.sources import files
from halfstar.sources.outputs import Output
from halfstar.sources.tables import read_table
from tests.compare import assert_tables_equal, run_sql
from tests.made_up import write_tables

N_INVALID_RATINGS = 5
AUXILIARY_TABLES = (
    "count_histograms",
    "rating_trend",
    "weekly_trend_line",
    "smooth_weekly",
    "smooth_seasonal",
    "smooth_movie_popularity",
    "smooth_user_activity",
    "popular_genres",
    "single_genre_mean",
)


@pytest.fixture(scope="module")
def pruned(world):
    train, validation = world.train, world.validation
    return train[
        train.user_id.isin(validation.user_id)
        & train.movie_id.isin(validation.movie_id)
    ]


def read_published_ids(out):
    return [sorted(row.rating_id for row in df.collect()) for df in Subsets.read(out)]


def test_split_is_published_with_row_counts(spark, world, out):
    preparation.train_validation_split(spark, world.folder, out.folder)
    assert read_published_ids(out) == [
        sorted(world.train.rating_id),
        sorted(world.validation.rating_id),
    ]
    expected_counts = {
        "unusable": N_INVALID_RATINGS,
        "train": len(world.train),
        "validation": len(world.validation),
    }
    assert out.read_report("row_counts") == expected_counts


def test_model_tables_are_published_with_row_counts(spark, world, pruned, out):
    preparation.prepare_model_tables(spark, world.folder, out.folder)
    assert read_published_ids(out) == [
        sorted(pruned.rating_id),
        sorted(world.validation.rating_id),
    ]
    expected_counts = {
        "usable": len(world.ratings),
        "train": len(pruned),
        "validation": len(world.validation),
    }
    assert out.read_report("row_counts") == {
        **expected_counts,
        "pruned": len(world.train) - len(pruned),
    }


def test_preview_reports_schema(spark, world, out):
    preparation.preview_ratings(spark, world.folder, out.folder)
    bigint_columns = dict.fromkeys(["rating_id", "user_id", "movie_id", "ts"], "bigint")
    assert out.read_report("columns") == {
        **bigint_columns,
        "rating": "double",
        "title": "string",
        "genres": "string",
    }


def test_final_model_and_predictions_are_published(spark, world, pruned, out):
    lam = evaluation.final_validation(spark, world.folder, out.folder).first().lam
    train = pruned.fillna({"genres": "?"})
    validation = world.validation.fillna({"genres": "?"})
    residuals = train.rating - train.rating.mean()
    expected = train.rating.mean()
    for key, shrinkage in {
        "movie_id": lam,
        "user_id": lam,
        "week_of_year": 0,
        "week_ts": 0,
        "genres": lam,
    }.items():
        effect = residuals.groupby(train[key]).sum() / (
            train[key].value_counts() + shrinkage
        )
        residuals = residuals - train[key].map(effect)
        expected = expected + validation[key].map(effect)

    model = AdditiveModel.load(spark, out.current("model"))
    for predictions in (
        out.read("predictions"),
        model.predict(spark.createDataFrame(world.validation)),
    ):
        actual = predictions.toPandas().set_index("rating_id").prediction
        np.testing.assert_allclose(actual[validation.rating_id], expected)


def test_reingestion_replaces_both_tables_and_preserves_byte_order_marks(
    spark, out, tmp_path
):
    # Synthetic input. The byte-order marks are deliberate and invalidate a line regardless of its position in the file.
    for lines in (
        ["9::9::1::9", "stale"],
        ["\ufeff1::2::3::4", "\ufeff1::2::3::5", "1::2::3::6"],
    ):
        data_dir = write_tables(tmp_path, rating_lines=[(line, "a") for line in lines])
        archive.ingest_rating_log(spark, data_dir, out.folder)
    accepted, rejected = out.read_together("ratings", "accepted", "rejected")
    assert [row.ts for row in accepted.collect()] == [6]
    reasons = sorted((row.rating_id[:11], row.status) for row in rejected.collect())
    assert reasons == [(line, "bad_value") for line in lines[:2]]


def test_replicated_run_saves_lambda_sweep_model_and_settings(spark, world, out):
    [run] = evaluation.replicate_study(
        spark, world.folder, out.folder, runs=[(9, 35, 2), (9, 35, 2)]
    ).collect()
    assert_tables_equal(
        out.read("comparison"),
        run_sql(world.folder, evaluation_sql.study_run_sql(9, 35, 2)),
    )
    run_output = Output(spark, out.path("runs/seed-9-percent-35-holdouts-2"))
    sweep = run_output.read("lambdas").collect()
    assert len(sweep) == 9 and [
        (row.lam, row.rmse) for row in sweep if row.is_best
    ] == [(run.lam, run.holdout_rmse)]
    model = AdditiveModel.load(spark, run_output.current("model"))
    assert (model.n_ratings, model.shrinkage.movie) == (run.n_train, run.lam)
    settings = files.read_json(spark, f"{run_output.current('model')}/settings.json")
    assert settings == {
        "seed": 9,
        "holdout_percent": 35,
        "n_holdouts": 2,
        "lam": run.lam,
    }
