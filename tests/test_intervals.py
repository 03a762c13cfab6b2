"""Test prediction intervals against hand-computed margins and their target coverage on unseen ratings."""

import os
from fractions import Fraction

import pytest

from halfstar.frames import measure, create_small_df
from halfstar.models.effects import BASELINE
from halfstar.models.fitting import fit_additive
from halfstar.models.intervals import POOLED_BAND, IntervalModel
from halfstar.plans.modelling import prediction_intervals
from halfstar.sources.tables import read_valid_ratings
from tests.compare import assert_tables_equal

SCHEMA = "rating_id bigint, user_id bigint, movie_id bigint, rating double"


def test_band_with_fewer_than_nine_residuals_falls_back_to_pooled_margin(spark):
    model = fit_additive(
        create_small_df(
            spark, [(0, user_id, 1, 3.0) for user_id in (1, 2, 2, 2)], SCHEMA
        ),
        BASELINE,
    )
    errors_by_user = {1: [0.5] * 8 + [1.0], 2: [2.0] * 8, 99: [0.25] * 19 + [4.0]}
    calibration_rows = [
        (0, user_id, 1, 3 + error)
        for user_id, errors in errors_by_user.items()
        for error in errors
    ]
    interval_model = IntervalModel.calibrate(
        model, create_small_df(spark, calibration_rows, SCHEMA)
    )
    assert interval_model.margins == {
        POOLED_BAND: (37, 2.0),
        0: (20, 0.25),
        1: (9, 1.0),
        2: (8, None),
    }
    input_df = create_small_df(
        spark, [(1, 1), (2, 1), (None, None)], "user_id bigint, movie_id bigint"
    )
    assert sorted(row[2:] for row in interval_model.predict(input_df).collect()) == [
        (0, 20, 3, 2.75, 3.25),
        (1, 9, 3, 2, 4),
        (2, 8, 3, 1, 5),
    ]


@pytest.mark.parametrize("coverage", [Fraction(1, 2), Fraction(9, 10)])
def test_intervals_reach_target_coverage_on_unseen_ratings(spark, coverage):
    ratings = read_valid_ratings(spark, f"{os.environ['TEST_DATA_DIR']}/sf0.01")
    train, calibration, test = (
        ratings.filter(f"pmod(xxhash64(rating_id), 3) = {bucket}")
        for bucket in range(3)
    )
    intervals = IntervalModel.calibrate(
        fit_additive(train, BASELINE), calibration, coverage
    ).predict(test)
    assert measure(
        intervals, share="avg(int(rating BETWEEN low AND high))"
    ).share == pytest.approx(coverage, abs=0.015)


def test_saved_model_and_margins_reproduce_published_intervals(spark, sample_dir, out):
    prediction_intervals(spark, sample_dir, out.folder)
    assert_tables_equal(
        prediction_intervals(spark, sample_dir, model_dir=out.current("model")),
        out.read("ranges"),
    )
