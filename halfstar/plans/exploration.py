"""Exploratory analysis jobs that summarise ratings by user, movie, genre and time."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from halfstar.frames import select_columns, stack
from halfstar.functions.validity import IS_VALID
from halfstar.operators import sketches, statistics
from halfstar.operators.components import connected_components
from halfstar.operators.features import with_calendar
from halfstar.operators.sampling import Sampling
from halfstar.operators.trend import Trend
from halfstar.plans.inputs import InputTables
from halfstar.plans.trends import curve_over_counts, curve_over_weeks
from halfstar.session import run_concurrently, map_concurrently
from halfstar.sources.outputs import Output
from halfstar.sources.tables import read_table, read_valid_ratings
from halfstar.sources.workspace import checkpoint_reliably


def global_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the naive baseline: the mean of all valid ratings and its in-sample RMSE."""
    ratings = select_columns(
        read_table(spark, data_dir, "ratings"), usable=f"IF({IS_VALID}, rating, NULL)"
    )
    return select_columns(
        ratings,
        n_ratings="count(usable)",
        n_skipped="count_if(usable IS NULL)",
        mu="avg(usable)",
        rmse="stddev_pop(usable)",
    )


def movie_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rating count and mean rating per rated movie, including movies missing from the catalogue."""
    return statistics.mean_by(read_valid_ratings(spark, data_dir), "movie_id")


def user_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rating count and mean rating per user."""
    return statistics.mean_by(read_valid_ratings(spark, data_dir), "user_id")


def genre_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rating count, mean rating and error bar (two standard errors) per compound genre."""
    return statistics.error_bars(_compute_movie_totals(spark, data_dir), "genres")


def popular_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 2% of compound genres by rating count, with error bars, ranked by ascending mean rating."""
    return statistics.popular_compound_genres(_compute_movie_totals(spark, data_dir))


def single_genre_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank single genres by ascending mean of per-movie means, so every movie has equal weight."""
    return statistics.mean_of_movie_means(_compute_movie_totals(spark, data_dir))


def single_genre_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute movie and user counts and error bars per single genre; a rating counts for every genre of its movie."""
    inputs = InputTables(spark, data_dir)
    return statistics.single_genre_audiences(inputs.ratings, inputs.movies)


def count_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute log-scale histograms of rating counts per movie, user and compound genre to show their long tails."""
    return statistics.log_histograms(_compute_group_sizes(spark, data_dir))


def ratings_by_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rating distribution per user activity bucket, to check if occasional users rate more extremely."""
    return statistics.rating_spread_by_activity(read_valid_ratings(spark, data_dir))


def rating_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the user-movie graph; effects are not comparable across components."""
    return connected_components(read_valid_ratings(spark, data_dir))


def approx_weekly_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct users and movies per week, and cumulative distinct users."""
    return sketches.estimate_weekly_reach(
        with_calendar(read_valid_ratings(spark, data_dir))
    )


def approx_count_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of rating counts per movie, user and compound genre, up to the 98% popularity threshold."""
    return sketches.estimate_size_quantiles(_compute_group_sizes(spark, data_dir))


def approx_popular_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find movies with at least 0.5% of all ratings, using a heavy-hitters sketch of a few hundred counters."""
    return sketches.find_heavy_hitters(read_valid_ratings(spark, data_dir), "movie_id")


def exploration_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    sampling: Sampling = Sampling(),
) -> DataFrame:
    """Write all tables for the exploratory charts, using only the training set. See ``explore``."""
    out = Output.for_job(spark, "exploration_report", out_dir)
    return explore(InputTables(spark, data_dir, sampling).subsets().train, out)


def explore(train: DataFrame, out: Output) -> DataFrame:
    """Write the group statistics, histograms, trend, curves and genre rankings of a materialized training table.

    The ratings are aggregated four times: by movie, user, calendar week and week of the year. Every output is
    derived from those aggregates. Returns the group statistics, one row per ``section`` and ``level``.
    """
    movie_totals, user_stats, seasonal_stats, trend = run_concurrently(
        out.spark,
        lambda: checkpoint_reliably(statistics.movie_totals(train)),
        lambda: checkpoint_reliably(statistics.mean_by(train, "user_id")),
        lambda: checkpoint_reliably(statistics.mean_by(train, "week_of_year")),
        lambda: Trend.fit(train),
    )
    movie_stats = select_columns(
        movie_totals, "movie_id", n_ratings="n", mean_rating="total / n"
    )
    single_genre_stats = statistics.mean_of_movie_means(movie_totals)
    sections = [
        _build_report_section("movie", movie_stats, "movie_id"),
        _build_report_section("user", user_stats, "user_id"),
        _build_report_section(
            "genres", statistics.error_bars(movie_totals, "genres"), "genres"
        ),
        _build_report_section("time", trend.weeks, "week_ts"),
        _build_report_section("week", seasonal_stats, "week_of_year"),
        _build_report_section(
            "single_genre", single_genre_stats, "genre", count="n_entries"
        ),
    ]
    table_builders = {
        "group_statistics": partial(stack, sections),
        "count_histograms": partial(
            statistics.log_histograms, statistics.group_sizes(movie_totals, user_stats)
        ),
        "rating_trend": trend.coefficients,
        "weekly_trend_line": trend.by_week,
        "smooth_weekly": partial(curve_over_weeks, trend.weeks, "week_ts"),
        "smooth_seasonal": partial(curve_over_weeks, seasonal_stats, "week_of_year"),
        "smooth_movie_popularity": partial(curve_over_counts, movie_stats),
        "smooth_user_activity": partial(curve_over_counts, user_stats),
        "popular_genres": partial(statistics.popular_compound_genres, movie_totals),
        "single_genre_mean": lambda: single_genre_stats,
    }
    group_statistics, *_ = map_concurrently(
        out.spark, lambda name: out.write(name, table_builders[name]()), table_builders
    )
    return group_statistics


def _build_report_section(
    name: str, group_stats: DataFrame, level: str, count: str = "n_ratings"
) -> DataFrame:
    return select_columns(
        group_stats,
        section=f"'{name}'",
        level=f"string({level})",
        n=count,
        mean_rating="mean_rating",
    )


def _compute_movie_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs = InputTables(spark, data_dir)
    return statistics.movie_totals(inputs.ratings, inputs.movies)


def _compute_group_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    return statistics.group_sizes(
        _compute_movie_totals(spark, data_dir), user_activity(spark, data_dir)
    )
