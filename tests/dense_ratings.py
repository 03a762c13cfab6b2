"""Synthetic ratings with few users and movies, so shuffling raw rows is easy to distinguish from shuffling aggregates."""

from pyspark.sql import DataFrame, SparkSession

from halfstar.frames import select_columns
from halfstar.operators.features import with_calendar
from halfstar.sources.workspace import materialize

N_RATINGS = 40_000


def build_dense_ratings(spark: SparkSession) -> DataFrame:
    """Build a materialized ratings table with model features and unique (user, movie) pairs."""
    ratings_df = select_columns(
        spark.range(N_RATINGS, numPartitions=2),
        rating_id="id",
        user_id="id % 400",
        movie_id="id % 101",
        rating="(1 + pmod(xxhash64(id), 10)) / 2",
        genres="string(id % 101 % 3)",
        ts="1700000000 + 60 * id",
    )
    return materialize(with_calendar(ratings_df))
