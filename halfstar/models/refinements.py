"""Finer-grained effects fitted on an additive model's residuals: genre preferences and changes over time."""

from pyspark.sql import DataFrame

from halfstar.frames import with_columns, select_columns, aggregate_by
from halfstar.functions import calendar
from halfstar.functions.genres import single_genres
from halfstar.functions.numeric import double, regularised_mean
from halfstar.functions.parsing import release_year
from halfstar.models.effects import DEFAULT_LAMBDA


def fit_single_genre_effects(
    residuals: DataFrame, lam: float = DEFAULT_LAMBDA
) -> DataFrame:
    """Fit a regularised effect per single genre. Residuals are pre-aggregated per compound genre before the explode."""
    compound_totals = aggregate_by(
        residuals, "genres", n="count(*)", total="sum(residual)"
    )
    exploded = with_columns(
        compound_totals, genre=f"explode({single_genres('genres')})"
    )
    return aggregate_by(
        exploded,
        "genre",
        n_ratings="sum(n)",
        value=f"sum(total) / (sum(n) + {double(lam)})",
    )


def fit_user_genre_effects(
    residuals: DataFrame, lam: float = DEFAULT_LAMBDA
) -> DataFrame:
    """Fit each user's regularised preference for each single genre that they have rated."""
    exploded = with_columns(residuals, genre=f"explode({single_genres('genres')})")
    return aggregate_by(
        exploded,
        "user_id",
        "genre",
        n_ratings="count(*)",
        value=regularised_mean("residual", lam),
    )


def fit_movie_year_effects(
    residuals: DataFrame, lam: float = DEFAULT_LAMBDA
) -> DataFrame:
    """Fit a regularised ``shift`` per movie and rating year; ``year_effect`` is the movie effect plus that shift."""
    shift_sql = regularised_mean("residual", lam)
    return aggregate_by(
        with_columns(residuals, rating_year=calendar.year("ts")),
        "movie_id",
        "rating_year",
        n_ratings="count(*)",
        shift=shift_sql,
        year_effect=f"min(b_i) + {shift_sql}",
    )


def fit_movie_age_effects(
    residuals: DataFrame, movies: DataFrame, lam: float = DEFAULT_LAMBDA
) -> DataFrame:
    """Fit a regularised effect per ``age``: the years from a movie's release to the rating, or null if unknown."""
    with_year = with_columns(residuals, rating_year=calendar.year("ts"))
    yearly_totals = aggregate_by(
        with_year,
        "movie_id",
        "rating_year",
        n="count(*)",
        stars="sum(rating)",
        total="sum(residual)",
    )
    release_years = select_columns(movies, "movie_id", released=release_year("title"))
    return aggregate_by(
        with_columns(
            yearly_totals.join(release_years, "movie_id", "left"),
            age="rating_year - released",
        ),
        "age",
        n_ratings="sum(n)",
        mean_rating="sum(stars) / sum(n)",
        value=f"sum(total) / (sum(n) + {double(lam)})",
    )


def fit_user_drift(residuals: DataFrame, lam: float = DEFAULT_LAMBDA) -> DataFrame:
    """Fit the regularised slope of each user's residuals over time, in stars per year.

    Covariance and variance are centred on the user's mean time and support partial aggregation, so no second pass or
    window over a user's ratings is needed.
    """
    with_years = select_columns(
        residuals,
        "user_id",
        "b_u",
        "residual",
        years=f"ts / {calendar.SECONDS_PER_YEAR}",
    )
    drift_sql = f"count(*) * covar_pop(years, residual) / (count(*) * var_pop(years) + {double(lam)})"
    return aggregate_by(
        with_years, "user_id", n_ratings="count(*)", b_u="min(b_u)", drift=drift_sql
    )
