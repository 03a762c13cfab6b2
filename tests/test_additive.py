"""Test the additive model on eight ratings against exact, hand-computed values."""

from datetime import UTC, datetime

import pytest

from halfstar.frames import create_small_df
from halfstar.models.effects import FULL_MODEL, UNSHRUNK, Shrinkage
from halfstar.models.fitting import EffectFits, TrainingSplits, fit_additive
from halfstar.operators.features import with_calendar
from tests.compare import assert_tables_equal

GENRES = {10: "Action|Drama", 20: None, 30: "Action|Drama", 40: "", 50: None}
TRAIN = [
    (1, 10, 5.0, 3),
    (1, 20, 3.0, 6),
    (1, 30, 4.5, 10),
    (2, 10, 4.0, 6),
    (2, 20, 2.0, 10),
    (3, 10, 4.5, 10),
    (3, 30, 3.5, 3),
    (3, 40, 1.5, 6),
]
TEST = [(2, 30, 4.0, 3), (3, 20, 2.5, 10), (1, 50, 3.0, 6)]

LEVELS = {
    "mu": [""],
    "movie": ["10", "20", "30", "40"],
    "user": ["1", "2", "3"],
    "week": ["1", "2"],
    "time": ["946771200", "947376000"],
    "genre": ["Action|Drama", None, ""],
}
EXPECTED_EFFECTS = {
    UNSHRUNK: {
        "mu": [7 / 2],
        "movie": [1, -1, 1 / 2, -2],
        "user": [1 / 2, -1 / 2, -1 / 6],
        "week": [-1 / 30, 1 / 18],
        "time": [-2 / 15, 2 / 45],
        "genre": [-2 / 225, -1 / 18, 7 / 45],
    },
    FULL_MODEL: {
        "mu": [7 / 2],
        "movie": [3 / 8, -2 / 7, 1 / 7, -1 / 3],
        "user": [99 / 448, -61 / 392, -199 / 1344],
        "week": [-599 / 3920, 1649 / 14112],
        "time": [28573 / 47040, -28573 / 141120],
        "genre": [312773 / 1411200, -9907 / 65856, -20521 / 105840],
    },
}


def make_january_ratings(spark, ratings):
    rows = [
        (
            user_id,
            movie_id,
            rating,
            GENRES[movie_id],
            int(datetime(2000, 1, day, tzinfo=UTC).timestamp()),
        )
        for user_id, movie_id, rating, day in ratings
    ]
    return with_calendar(
        create_small_df(
            spark,
            rows,
            "user_id long, movie_id long, rating double, genres string, ts long",
        )
    )


@pytest.fixture(scope="module")
def fits(spark):
    return EffectFits(
        make_january_ratings(spark, TRAIN),
        list(EXPECTED_EFFECTS),
        TrainingSplits([0, 1], "split = 0 OR user_id != 2"),
    )


@pytest.mark.parametrize("variant", EXPECTED_EFFECTS, ids=["plain", "shrunk"])
def test_effects_match_expected_values(spark, fits, variant):
    actual = {
        (row.effect, row.level): row.value
        for row in fits.model(variant).as_table(spark).collect()
    }
    expected = {
        (effect, level): value
        for effect in LEVELS
        for level, value in zip(LEVELS[effect], EXPECTED_EFFECTS[variant][effect])
    }
    assert actual == pytest.approx(expected)


def test_split_model_matches_standalone_fit_without_broadcasts(
    spark, fits, no_broadcasts
):
    standalone_model = fit_additive(
        make_january_ratings(spark, [rating for rating in TRAIN if rating[0] != 2])
    )
    assert_tables_equal(
        fits.model(FULL_MODEL, split=1).as_table(spark),
        standalone_model.as_table(spark),
    )


def test_rejects_negative_lambda():
    with pytest.raises(ValueError, match="negative"):
        Shrinkage.shared(-1)


def test_all_variants_and_splits_share_three_scans(spark):
    ratings = make_january_ratings(spark, TRAIN)
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    EffectFits(
        ratings.mapInArrow(count_rows, ratings.schema),
        list(EXPECTED_EFFECTS),
        TrainingSplits([0, 1], "split = 0 OR user_id != 2"),
    )
    assert rows_read.value == 3 * len(TRAIN)
