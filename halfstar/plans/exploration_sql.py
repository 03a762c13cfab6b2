"""DuckDB SQL reference queries for the exploration jobs."""

from halfstar.plans.inputs_sql import (
    GENRE_ARRAY,
    LOGGED_CTE,
    PREPARED_CTE,
    SINGLE_GENRES,
    USABLE_CTE,
    build_query,
)

_MEAN_AGGREGATES = "count(*) AS n_ratings, avg(rating) AS mean_rating"
_ERROR_BAR_AGGREGATES = f"""{_MEAN_AGGREGATES}, stddev_samp(rating) / sqrt(count(*)) AS se,
    mean_rating - 2 * se AS low, mean_rating + 2 * se AS high"""


def _exploded_genres_cte(source: str) -> str:
    return f"""pieces AS (
        SELECT genre, count(*) AS n_entries, avg(movie_mean) AS mean_rating
        FROM (
            SELECT unnest({GENRE_ARRAY}) AS genre, movie_mean
            FROM (SELECT genres, avg(rating) AS movie_mean FROM {source} GROUP BY movie_id, genres))
        GROUP BY genre)"""


GLOBAL_MEAN = build_query(
    USABLE_CTE,
    """
    SELECT count(*) AS n_ratings, (SELECT count(*) FROM ratings) - count(*) AS n_skipped,
        avg(rating) AS mu, stddev_pop(rating) AS rmse
    FROM usable""",
)

MOVIE_POPULARITY = build_query(
    USABLE_CTE, f"SELECT movie_id, {_MEAN_AGGREGATES} FROM usable GROUP BY movie_id"
)

USER_ACTIVITY = build_query(
    USABLE_CTE, f"SELECT user_id, {_MEAN_AGGREGATES} FROM usable GROUP BY user_id"
)

GENRE_STATS = build_query(
    LOGGED_CTE, f"SELECT genres, {_ERROR_BAR_AGGREGATES} FROM logged GROUP BY genres"
)

POPULAR_GENRES = build_query(
    LOGGED_CTE,
    f"bars AS (SELECT genres, {_ERROR_BAR_AGGREGATES} FROM logged GROUP BY genres)",
    """
    SELECT genres, CAST(row_number() OVER (ORDER BY mean_rating, genres NULLS FIRST) AS INTEGER) AS position,
        n_ratings, mean_rating, se, low, high
    FROM bars WHERE n_ratings >= (SELECT quantile_cont(n_ratings, 0.98) FROM bars)""",
)

SINGLE_GENRE_MEAN = build_query(
    LOGGED_CTE,
    _exploded_genres_cte("logged"),
    """
    SELECT genre,
        CAST(row_number() OVER (ORDER BY round(mean_rating, 9), genre NULLS FIRST) AS INTEGER) AS position,
        n_entries, mean_rating
    FROM pieces""",
)

SINGLE_GENRE_RATINGS = build_query(
    LOGGED_CTE,
    f"""
    SELECT genre, count(DISTINCT movie_id) AS n_movies, count(DISTINCT user_id) AS n_users, {_ERROR_BAR_AGGREGATES}
    FROM (SELECT *, unnest({SINGLE_GENRES}) AS genre FROM logged) GROUP BY genre""",
)

COUNT_HISTOGRAMS = build_query(
    LOGGED_CTE,
    """sizes AS (
        SELECT 'movie' AS dimension, log10(count(*)) AS x FROM logged GROUP BY movie_id
        UNION ALL SELECT 'user', log10(count(*)) FROM logged GROUP BY user_id
        UNION ALL SELECT 'genres', log10(count(*)) FROM logged GROUP BY genres)""",
    """axes AS (
        SELECT dimension, coalesce(nullif((max(x) - min(x)) / 29, 0), 0.1) AS width,
            width / 2 + width * floor((min(x) - width / 2) / width) AS origin
        FROM sizes GROUP BY dimension)""",
    """binned AS (
        SELECT dimension, CAST(greatest(ceil((x - origin) / width - 1e-8) - 1, 0) AS INTEGER) AS bin, x
        FROM sizes JOIN axes USING (dimension))""",
    """bins AS (
        SELECT dimension, CAST(unnest(range(max(bin) + 1)) AS INTEGER) AS bin FROM binned GROUP BY dimension)""",
    """
    SELECT dimension, bin, 10 ** (origin + bin * width) AS lower_edge,
        10 ** (origin + (bin + 1) * width) AS upper_edge, count(x) AS n_groups
    FROM bins JOIN axes USING (dimension) LEFT JOIN binned USING (dimension, bin) GROUP BY ALL""",
)

RATINGS_BY_ACTIVITY = build_query(
    USABLE_CTE,
    """banded AS (
        SELECT *, CAST(2 ** floor(log2(count(*) OVER (PARTITION BY user_id))) AS BIGINT) AS band FROM usable)""",
    """
    SELECT band, rating, count(*) AS n_ratings, count(DISTINCT user_id) AS n_users,
        count(*) / sum(count(*)) OVER (PARTITION BY band) AS share
    FROM banded GROUP BY band, rating""",
)

EXPLORATION_REPORT = build_query(
    PREPARED_CTE,
    _exploded_genres_cte("train"),
    """
    SELECT 'movie' AS section, CAST(movie_id AS VARCHAR) AS level, count(*) AS n, avg(rating) AS mean_rating
    FROM train GROUP BY ALL
    UNION ALL SELECT 'user', CAST(user_id AS VARCHAR), count(*), avg(rating) FROM train GROUP BY ALL
    UNION ALL SELECT 'genres', genres, count(*), avg(rating) FROM train GROUP BY ALL
    UNION ALL SELECT 'time', CAST(week_ts AS VARCHAR), count(*), avg(rating) FROM train GROUP BY ALL
    UNION ALL SELECT 'week', CAST(week_of_year AS VARCHAR), count(*), avg(rating) FROM train GROUP BY ALL
    UNION ALL SELECT 'single_genre', genre, n_entries, mean_rating FROM pieces""",
)
