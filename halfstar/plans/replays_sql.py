"""DuckDB reference queries for the final results of the streaming jobs, computed in batch over the full input."""

from halfstar.plans.archive_sql import RATING_LINES_CTE
from halfstar.plans.inputs_sql import (
    EVENTS_CTE,
    LOGGED_FIT_CTE,
    USABLE_CTE,
    WEEK_TS,
    PREDICTION_WITH_FALLBACK,
    features_cte,
    scored_cte,
    build_query,
)
from halfstar.plans.maintenance_sql import MERGE_RATING_FEED
from halfstar.plans.recommendations_sql import NEIGHBOURS_CTE

_ARRIVAL_DELAY_SECONDS = "(floor(epoch_us(received_at) / 1000000) - ts)"

STREAM_INGEST_RATING_LOG = build_query(
    RATING_LINES_CTE,
    """
    SELECT file_name, status, count(*) AS n_lines,
        min(ts) FILTER (status = 'ok') AS first_ts, max(ts) FILTER (status = 'ok') AS last_ts
    FROM rating_values GROUP BY ALL""",
)

STREAM_PREPARE_RATINGS = build_query(
    EVENTS_CTE,
    features_cte("prepared", "events"),
    "SELECT event_id, user_id, movie_id, rating, genres, week_ts, week_of_year FROM prepared",
)

STREAM_WEEKLY_MEAN = build_query(
    EVENTS_CTE,
    f"""
    SELECT {WEEK_TS} AS week_ts, count(*) AS n_ratings, count(*) FILTER ({_ARRIVAL_DELAY_SECONDS} > 86400) AS n_late,
        avg(rating) AS mean_rating
    FROM events GROUP BY ALL""",
)

STREAM_WEEKLY_TOP_MOVIES = build_query(
    EVENTS_CTE,
    f"""counts AS (
        SELECT {WEEK_TS} AS week_ts, movie_id, count(*) AS n_ratings, avg(rating) AS mean_rating
        FROM events WHERE {_ARRIVAL_DELAY_SECONDS} BETWEEN -86400 AND 604800 GROUP BY ALL)""",
    """
    SELECT week_ts,
        CAST(row_number() OVER (PARTITION BY week_ts ORDER BY n_ratings DESC, movie_id) AS INTEGER) AS position,
        movie_id, n_ratings, mean_rating
    FROM counts QUALIFY position <= 10""",
)

STREAM_MOVIE_EFFECT = build_query(
    USABLE_CTE,
    EVENTS_CTE,
    "appended AS (FROM usable UNION ALL BY NAME FROM events)",
    """
    SELECT movie_id, count(*) AS n_ratings, count(event_id) AS n_live, avg(rating) AS mean_rating,
        sum(rating - (SELECT avg(rating) FROM appended)) / (count(*) + 5) AS b_i
    FROM appended GROUP BY movie_id""",
)

STREAM_USER_EFFECT = build_query(
    EVENTS_CTE,
    """standing AS (
        FROM events QUALIFY row_number() OVER (PARTITION BY user_id, movie_id ORDER BY ts DESC, event_id DESC) = 1)""",
    scored_cte("standing"),
    """
    SELECT user_id, count(*) AS n_movies, sum(rating - mu - coalesce(b_i, 0)) / (count(*) + 5) AS b_u,
        max(n_user) = 0 AS is_new
    FROM scored GROUP BY user_id""",
)

STREAM_SCORE_REQUESTS = build_query(
    scored_cte("score_requests"),
    f"""
    SELECT request_id, CAST(5 - list_count([b_i, b_u, b_w, b_t, b_g]) AS INTEGER) AS n_missing,
        {PREDICTION_WITH_FALLBACK} AS prediction
    FROM scored""",
)

STREAM_MODEL_ERROR = build_query(
    EVENTS_CTE,
    scored_cte("events"),
    f"""
    SELECT CAST(make_timestamp(epoch_us(received_at)) AS DATE) AS received_day, count(*) AS n_ratings,
        count(*) FILTER (b_i IS NULL OR b_u IS NULL) AS n_cold, avg({PREDICTION_WITH_FALLBACK} - rating) AS bias,
        sqrt(avg(({PREDICTION_WITH_FALLBACK} - rating) ** 2)) AS rmse, sqrt(avg((mu - rating) ** 2)) AS naive_rmse
    FROM scored GROUP BY ALL""",
)

STREAM_REQUEST_OUTCOMES = build_query(
    EVENTS_CTE,
    """
    SELECT request_id, event_id, rating, events.ts - requests.ts AS delay_seconds
    FROM score_requests AS requests
    LEFT JOIN events ON events.user_id = requests.user_id AND events.movie_id = requests.movie_id
        AND events.ts - requests.ts BETWEEN 0 AND 86400
    WHERE requests.user_id IS NOT NULL AND requests.movie_id IS NOT NULL AND requests.ts IS NOT NULL""",
)

STREAM_RECOMMENDATIONS = build_query(
    LOGGED_FIT_CTE,
    NEIGHBOURS_CTE,
    EVENTS_CTE,
    f"standing AS (FROM ({MERGE_RATING_FEED}) SEMI JOIN events USING (user_id))",
    """candidates AS (
        SELECT user_id, neighbour_id AS movie_id, sum(similarity) AS score,
            first(standing.movie_id ORDER BY round(similarity, 9) DESC, standing.movie_id) AS because_of
        FROM standing JOIN neighbours USING (movie_id) WHERE rating >= 4 GROUP BY user_id, neighbour_id)""",
    """
    SELECT user_id,
        CAST(row_number() OVER (PARTITION BY user_id ORDER BY round(score, 9) DESC, movie_id) AS INTEGER) AS position,
        movie_id, score, because_of
    FROM candidates ANTI JOIN standing USING (user_id, movie_id) QUALIFY position <= 10""",
)
