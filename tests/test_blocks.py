"""Test that fits on block-partitioned ratings match unpartitioned results without reshuffling the ratings."""

import pytest

from halfstar.frames import select_columns, aggregate_by
from halfstar.models.effects import FULL_MODEL, Shrinkage
from halfstar.models.fitting import EffectFits, TrainingSplits
from halfstar.operators.blocks import BLOCK_COLUMN, Blocks
from halfstar.operators.lookup import Lookup
from tests.compare import assert_tables_equal
from tests.dense_ratings import N_RATINGS, build_dense_ratings
from tests.task_loads import watched_tasks


@pytest.mark.parametrize(
    "user",
    ["id % 400", "IF(id % 2 = 0, 0, id % 400)"],
    ids=["even users", "a hot user"],
)
def test_blocks_are_balanced_and_join_matches_left_join(spark, no_broadcasts, user):
    ratings = select_columns(
        spark.range(8000), rating_id="id", user_id=user, movie_id="nullif(id % 37, 0)"
    )
    users = aggregate_by(ratings.filter("user_id != 5"), "user_id", n="count(*)")
    movies = select_columns(spark.range(30), movie_id="id", title="string(id)")
    blocks = Blocks.of(ratings)
    assert blocks.rows.groupBy(BLOCK_COLUMN).count().filter("count > 2000").isEmpty()
    joined = blocks.attach(
        blocks.rows,
        Lookup.of_query(users, "user_id"),
        Lookup.of_query(movies, "movie_id"),
    )
    expected = ratings.join(users, "user_id", "left").join(movies, "movie_id", "left")
    assert_tables_equal(blocks.store(joined).rows.select(expected.columns), expected)
    assert spark.conf.get("spark.sql.requireAllClusterKeysForCoPartition") == "true"


def test_multiple_variants_and_splits_shuffle_ratings_once(spark, no_broadcasts):
    ratings = build_dense_ratings(spark)
    splits = TrainingSplits(range(3), "rating_id % 3 != split")
    with watched_tasks(spark) as metrics:
        fits = EffectFits(ratings, [Shrinkage.shared(1), FULL_MODEL], splits)
    assert metrics.shuffled_rows < 1.5 * N_RATINGS
    standalone_fit = EffectFits(
        Blocks(ratings.filter("rating_id % 3 != 2")), [FULL_MODEL]
    )
    assert_tables_equal(
        fits.model(FULL_MODEL, 2).as_table(spark),
        standalone_fit.model(FULL_MODEL).as_table(spark),
    )


def test_movie_sums_joined_to_blocks_preserve_half_star_ratings(spark, no_broadcasts):
    ratings = build_dense_ratings(spark)
    variant = Shrinkage(movie=0.0)
    fits = EffectFits(Blocks.of(ratings), [variant])
    df = fits.with_sums(select_columns(fits.ratings, "*", split="0"))
    actual = aggregate_by(
        df,
        "movie_id",
        total="max(movie_sums.r0)",
        mean=f"max({fits.prediction(variant)})",
    )
    assert_tables_equal(
        actual,
        aggregate_by(ratings, "movie_id", total="sum(rating)", mean="avg(rating)"),
    )
