"""DuckDB reference queries for the modelling jobs. The joint fits are checked against NumPy instead."""

from halfstar.plans.inputs_sql import (
    ALL_LOGGED_TRAIN_QUERY,
    LOGGED_CTE,
    LOGGED_FIT_CTE,
    SINGLE_GENRES,
    USABLE_CTE,
    PREDICTION_WITH_FALLBACK,
    YEAR,
    holdout_samples_cte,
    features_cte,
    fit_cte,
    model_levels_cte,
    scored_cte,
    shared_lambdas_sql,
    build_query,
)

_RESIDUAL = "(rating - mu - b_i - b_u)"


def _plain_and_shrunk_sql(key: str, term: str) -> str:
    return build_query(
        LOGGED_CTE,
        fit_cte("fit", ALL_LOGGED_TRAIN_QUERY, shared_lambdas_sql([0, 5])),
        f"""
        SELECT {key}, count(*) FILTER (variant = 0) AS n_ratings,
            min({term}) FILTER (variant = 0) AS plain, min({term}) FILTER (variant = 5) AS shrunk
        FROM fit GROUP BY {key}""",
    )


FIT_MODEL = build_query(LOGGED_FIT_CTE, model_levels_cte("model", "fit"), "FROM model")

PREDICT_REQUESTS = build_query(
    scored_cte("score_requests"),
    "SELECT request_id, week_ts, week_of_year, b_i, b_u, b_w, b_t, b_g, prediction FROM scored",
)

PREDICTION_INTERVALS = build_query(
    LOGGED_CTE,
    holdout_samples_cte("candidates", "logged", "[0]"),
    features_cte("asked", "score_requests"),
    fit_cte(
        "fit",
        """SELECT *, NOT held_out AS trains FROM candidates
        UNION ALL BY NAME SELECT *, 0 AS split, false AS trains FROM asked""",
    ),
    f"""banded AS (
        SELECT request_id, held_out, {PREDICTION_WITH_FALLBACK} AS expected, abs(expected - rating) AS miss,
            CAST(CASE WHEN n_user = 0 THEN 0 ELSE 2 ** (length(bin(n_user)) - 1) END AS BIGINT) AS band
        FROM fit)""",
    """margins AS (
        SELECT band, count(*) AS n, list(miss ORDER BY miss)[(9 * (count(*) + 1) + 9) // 10] AS margin
        FROM banded WHERE held_out GROUP BY ROLLUP (band))""",
    """
    SELECT request_id, band, coalesce(n, 0) AS n_calibration, expected AS prediction,
        expected - coalesce(margin, pooled) AS low, expected + coalesce(margin, pooled) AS high
    FROM banded LEFT JOIN margins USING (band), (SELECT margin AS pooled FROM margins WHERE band IS NULL)
    WHERE request_id IS NOT NULL""",
)

POINT_IN_TIME_FEATURES = build_query(
    USABLE_CTE,
    """with_movies AS (
        SELECT *, count(*) OVER past AS n_past, count(*) OVER past_of_movie AS n_movie, avg(rating) OVER past AS mu,
            coalesce(sum(rating) OVER past_of_movie - n_movie * mu, 0) / (n_movie + 5) AS b_i
        FROM usable
        WINDOW past AS (ORDER BY ts GROUPS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
            past_of_movie AS (PARTITION BY movie_id ORDER BY ts GROUPS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))""",
    """
    SELECT rating_id, rating, n_past, n_movie, count(*) OVER past AS n_user, mu, b_i,
        coalesce(sum(rating - mu - b_i) OVER past, 0) / (n_user + 5) AS b_u
    FROM with_movies
    WINDOW past AS (PARTITION BY user_id ORDER BY ts GROUPS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)""",
)

MOVIE_EFFECT = _plain_and_shrunk_sql("movie_id", "b_i")

USER_EFFECT = _plain_and_shrunk_sql("user_id", "b_u")

GENRE_EFFECT = _plain_and_shrunk_sql("genres", "b_g")

CALENDAR_EFFECTS = build_query(
    LOGGED_CTE,
    fit_cte("fit", ALL_LOGGED_TRAIN_QUERY, shared_lambdas_sql([0])),
    """
    SELECT 'week' AS effect, CAST(week_of_year AS BIGINT) AS level, count(*) AS n_ratings, min(b_w) AS value
    FROM fit GROUP BY ALL
    UNION ALL SELECT 'time', week_ts, count(*), min(b_t) FROM fit GROUP BY ALL""",
)

SINGLE_GENRE_EFFECTS = build_query(
    LOGGED_FIT_CTE,
    f"""
    SELECT genre, count(*) AS n_ratings, sum({_RESIDUAL} - b_w - b_t) / (count(*) + 5) AS value
    FROM (SELECT *, unnest({SINGLE_GENRES}) AS genre FROM fit) GROUP BY genre""",
)

USER_GENRE_EFFECTS = build_query(
    LOGGED_FIT_CTE,
    f"""
    SELECT user_id, genre, count(*) AS n_ratings, sum({_RESIDUAL}) / (count(*) + 5) AS value
    FROM (SELECT *, unnest({SINGLE_GENRES}) AS genre FROM fit) GROUP BY user_id, genre""",
)

MOVIE_YEAR_EFFECTS = build_query(
    LOGGED_FIT_CTE,
    f"""
    SELECT movie_id, rating_year, count(*) AS n_ratings, sum({_RESIDUAL}) / (count(*) + 5) AS shift,
        min(b_i) + shift AS year_effect
    FROM (SELECT *, {YEAR} AS rating_year FROM fit) GROUP BY movie_id, rating_year""",
)

MOVIE_AGE_EFFECTS = build_query(
    LOGGED_FIT_CTE,
    f"""
    SELECT {YEAR} - try_cast(regexp_extract(title, '[(]([0-9]{{4}})[)] *$', 1) AS INTEGER) AS age,
        count(*) AS n_ratings, avg(rating) AS mean_rating, sum({_RESIDUAL}) / (count(*) + 5) AS value
    FROM fit LEFT JOIN movies USING (movie_id) GROUP BY ALL""",
)

USER_DRIFT = build_query(
    LOGGED_FIT_CTE,
    f"""
    SELECT user_id, count(*) AS n_ratings, min(dated.b_u) AS b_u, sum(age * residual) / (sum(age * age) + 5) AS drift
    FROM (
        SELECT *, {_RESIDUAL} AS residual, (ts - avg(ts) OVER (PARTITION BY user_id)) / 31557600 AS age FROM fit
    ) AS dated
    GROUP BY user_id""",
)

VARIANCE_COMPONENTS = build_query(
    LOGGED_FIT_CTE,
    """residuals AS (
        SELECT 'movie' AS effect, CAST(movie_id AS VARCHAR) AS level, rating - mu AS y FROM fit
        UNION ALL SELECT 'user', CAST(user_id AS VARCHAR), rating - mu - b_i FROM fit
        UNION ALL SELECT 'week', CAST(week_of_year AS VARCHAR), rating - mu - b_i - b_u FROM fit
        UNION ALL SELECT 'time', CAST(week_ts AS VARCHAR), rating - mu - b_i - b_u - b_w FROM fit
        UNION ALL SELECT 'genre', genres, rating - mu - b_i - b_u - b_w - b_t FROM fit)""",
    """centred AS (
        SELECT *, count(*) OVER same_level AS n, avg(y) OVER same_level AS level_mean,
            row_number() OVER same_level = 1 AS is_first, avg(y) OVER (PARTITION BY effect) AS overall_mean
        FROM residuals WINDOW same_level AS (PARTITION BY effect, level))""",
    """squares AS (
        SELECT effect, count(y) AS n_ratings, count(*) FILTER (is_first) AS n_levels,
            CASE WHEN 1 < n_levels AND n_levels < n_ratings
                THEN sum((y - level_mean) ** 2) / (n_ratings - n_levels) END AS noise_variance,
            sum((level_mean - overall_mean) ** 2) / (n_levels - 1) AS between_levels,
            (between_levels - noise_variance) * (n_levels - 1) / (n_ratings - sum(n) / n_ratings) AS excess
        FROM (SELECT unnest(['movie', 'user', 'week', 'time', 'genre']) AS effect) LEFT JOIN centred USING (effect)
        GROUP BY effect)""",
    """
    SELECT effect, n_ratings, n_levels, noise_variance,
        CASE WHEN noise_variance >= 1e-9 THEN between_levels / noise_variance END AS f_ratio,
        CASE WHEN excess < 0 THEN 0 ELSE excess END AS effect_variance,
        CASE WHEN excess >= 1e-9 THEN noise_variance / excess END AS implied_lambda
    FROM squares""",
)
