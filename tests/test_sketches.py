"""Test that approximate aggregates stay within their error bounds relative to exact counts."""

import pytest

from halfstar.frames import select_columns
from halfstar.operators import sketches
from halfstar.plans import exploration


def test_weekly_reach(spark, world):
    rows = exploration.approx_weekly_reach(spark, world.folder).collect()
    assert len(rows) == world.ratings.week_ts.nunique()
    for row in rows:
        ratings_to_date = world.ratings[world.ratings.week_ts <= row.week_ts]
        week_ratings = ratings_to_date[ratings_to_date.week_ts == row.week_ts]
        exact_counts = (
            week_ratings.user_id.nunique(),
            week_ratings.movie_id.nunique(),
            ratings_to_date.user_id.nunique(),
        )
        assert row.n_ratings == len(week_ratings)
        assert (row.n_users, row.n_movies, row.users_to_date) == pytest.approx(
            exact_counts, rel=0.05, abs=3
        )


def test_weekly_reach_when_cardinality_exceeds_sketch_size(spark):
    overlapping_users_df = select_columns(
        spark.range(300_000),
        week_ts="id div 100000",
        user_id="id - week_ts * 50000",
        movie_id="id % 10",
    )
    weeks = sorted(sketches.estimate_weekly_reach(overlapping_users_df).collect())
    assert [week.n_users for week in weeks] == pytest.approx([100_000] * 3, rel=0.05)
    assert [week.users_to_date for week in weeks] == pytest.approx(
        [100_000, 150_000, 200_000], rel=0.05
    )


def test_count_quantiles(spark, world):
    rows = exploration.approx_count_quantiles(spark, world.folder).collect()
    group_keys = {"movie": "movie_id", "user": "user_id", "genres": "genres"}
    assert len({(row.dimension, row.q) for row in rows}) == len(rows) == 15
    for row in rows:
        group_sizes = (
            world.ratings.groupby(group_keys[row.dimension], dropna=False)
            .size()
            .to_numpy()
        )
        assert row.n_groups == len(group_sizes) and row.group_size in group_sizes
        assert (group_sizes < row.group_size).sum() <= (row.q + 0.001) * len(
            group_sizes
        ) + 1
        assert (group_sizes <= row.group_size).sum() >= (row.q - 0.001) * len(
            group_sizes
        ) - 1


def test_popular_movies(spark, world):
    counts = world.ratings.movie_id.value_counts()
    total = len(world.ratings)
    expected = {
        (movie_id, n, total) for movie_id, n in counts.items() if n >= 0.005 * total
    }
    assert (
        set(
            map(tuple, exploration.approx_popular_movies(spark, world.folder).collect())
        )
        == expected
    )


@pytest.mark.parametrize("is_heavy", ["id < 100", "id >= 19900", "id % 200 = 0"])
def test_finds_heavy_hitter_at_threshold_regardless_of_row_order(spark, is_heavy):
    df = select_columns(
        spark.range(0, 20_000, numPartitions=3), movie_id=f"IF({is_heavy}, -1, id)"
    )
    assert list(map(tuple, sketches.find_heavy_hitters(df, "movie_id").collect())) == [
        (-1, 100, 20_000)
    ]


def test_empty_input_has_no_heavy_hitters(spark):
    assert sketches.find_heavy_hitters(spark.range(0), "id").isEmpty()
