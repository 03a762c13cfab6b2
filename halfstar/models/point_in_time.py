"""Point-in-time global mean, movie effect and user effect, as of just before each rating."""

from pyspark.sql import DataFrame

from halfstar.frames import with_columns
from halfstar.functions.numeric import double
from halfstar.models.effects import DEFAULT_LAMBDA
from halfstar.operators.past import with_prior_totals


def with_point_in_time_effects(
    ratings: DataFrame, lam: float = DEFAULT_LAMBDA
) -> DataFrame:
    """Add ``n_past, n_movie, n_user, mu, b_i, b_u`` to valid ratings, using only ratings from strictly earlier seconds.

    ``b_i`` compares the movie's prior ratings with the current mean. ``b_u`` uses the residuals of the user's prior
    ratings, each as of its own timestamp. With no history, ``mu`` is null, and the effects and the residual are zero.
    """

    def regularised_mean_sql(total_sql: str, count_column: str) -> str:
        return f"IF({count_column} = 0, 0D, ({total_sql}) / ({count_column} + {double(lam)}))"

    df = with_columns(
        with_prior_totals(ratings, "0", "rating", "n_past", "total"),
        mu="try_divide(total, n_past)",
    ).drop("total")
    df = with_prior_totals(df, "movie_id", "rating", "n_movie", "total")
    df = with_columns(
        df, b_i=regularised_mean_sql("total - n_movie * mu", "n_movie")
    ).drop("total")
    df = with_prior_totals(
        df, "user_id", "coalesce(rating - mu - b_i, 0)", "n_user", "total"
    )
    return with_columns(df, b_u=regularised_mean_sql("total", "n_user")).drop("total")
