"""Test the physical plan properties that determine how a job scales."""

import pytest

from halfstar.plans import exploration, preparation, trends
from tests.compare import get_physical_plan


def test_scan_prunes_columns_and_pushes_down_filters(spark, world):
    plan = get_physical_plan(
        exploration.genre_stats(spark, world.folder), mode="formatted"
    )
    assert "rating_id" not in plan and "title" not in plan
    assert all(
        f"IsNotNull({column})" in plan
        for column in ("user_id", "movie_id", "rating", "ts")
    )


@pytest.mark.parametrize(
    "job", [exploration.movie_popularity, exploration.user_activity, trends.weekly_mean]
)
def test_partial_aggregation_precedes_single_shuffle(spark, world, job):
    _, pre_shuffle_plan = get_physical_plan(job(spark, world.folder)).split("Exchange")
    assert "partial_avg" in pre_shuffle_plan


@pytest.mark.parametrize(
    "job",
    [preparation.time_features, preparation.explode_genres, preparation.enrich_ratings],
)
def test_row_level_jobs_avoid_shuffles_and_python_udfs(spark, world, job):
    plan = get_physical_plan(job(spark, world.folder))
    assert "partitioning" not in plan and "Python" not in plan
