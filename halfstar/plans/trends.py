"""Jobs that analyse rating trends by time, season and popularity."""

from pyspark.sql import DataFrame, SparkSession

from halfstar.frames import select_columns
from halfstar.operators.features import with_calendar
from halfstar.operators.loess import loess_curve
from halfstar.operators.spline import spline_curve
from halfstar.operators.statistics import mean_by
from halfstar.operators.trend import Trend
from halfstar.sources.tables import read_valid_ratings


def weekly_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rating count and mean rating per calendar week, omitting weeks with no ratings."""
    return mean_by(_read_ratings_with_calendar(spark, data_dir), "week_ts")


def seasonal_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rating count and mean rating per week of the year, across all years."""
    return mean_by(_read_ratings_with_calendar(spark, data_dir), "week_of_year")


def rating_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress individual ratings on calendar week; return the OLS coefficients and the slope's standard error."""
    return Trend.fit(_read_ratings_with_calendar(spark, data_dir)).coefficients()


def weekly_trend_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each week's mean rating and fitted trend value."""
    return Trend.fit(_read_ratings_with_calendar(spark, data_dir)).by_week()


def anomalous_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each week's residual from the trend and flag outliers beyond three robust standard deviations."""
    return Trend.fit(_read_ratings_with_calendar(spark, data_dir)).anomalies()


def smooth_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a LOESS curve with a confidence band to the weekly mean ratings."""
    return curve_over_weeks(weekly_mean(spark, data_dir), "week_ts")


def smooth_seasonal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a LOESS curve with a confidence band to the week-of-year mean ratings."""
    return curve_over_weeks(seasonal_mean(spark, data_dir), "week_of_year")


def smooth_movie_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a spline of per-movie mean rating against log rating count."""
    return curve_over_counts(mean_by(read_valid_ratings(spark, data_dir), "movie_id"))


def smooth_user_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a spline of per-user mean rating against log rating count."""
    return curve_over_counts(mean_by(read_valid_ratings(spark, data_dir), "user_id"))


def curve_over_weeks(weeks: DataFrame, week: str) -> DataFrame:
    """Smooth ``mean_rating`` over the ``week`` column, weighting weeks equally regardless of rating count."""
    return loess_curve(select_columns(weeks, x=week, y="mean_rating"))


def curve_over_counts(groups: DataFrame) -> DataFrame:
    """Smooth ``mean_rating`` over ``log10(n_ratings)``, weighting groups equally."""
    return spline_curve(select_columns(groups, x="log10(n_ratings)", y="mean_rating"))


def _read_ratings_with_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_calendar(read_valid_ratings(spark, data_dir))
