"""Feature columns for ratings and requests, used as grouping keys in exploration and modelling."""

from pyspark.sql import DataFrame

from halfstar.frames import with_columns
from halfstar.functions import calendar
from halfstar.operators.lookup import Lookup, attach

MODEL_COLUMNS = ("user_id", "movie_id", "rating", "genres", "week_ts", "week_of_year")


def with_calendar(df: DataFrame) -> DataFrame:
    """Add the calendar week ``week_ts`` and the ``week_of_year`` of each row's ``ts``."""
    return with_columns(
        df, week_ts=calendar.week_ts("ts"), week_of_year=calendar.week_of_year("ts")
    )


def build_genre_lookup(movies: DataFrame) -> Lookup:
    """Build a lookup from ``movie_id`` to the movie's compound ``genres`` string."""
    return Lookup.of_table(movies.select("movie_id", "genres"), "movie_id")


def with_model_features(df: DataFrame, genre_lookup: Lookup) -> DataFrame:
    """Add ``genres`` (null for an unknown movie) and both calendar features."""
    return with_calendar(attach(df, genre_lookup))
