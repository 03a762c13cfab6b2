"""DuckDB SQL reference queries for the maintenance jobs, applying all changes in a single batch."""

from halfstar.plans.inputs_sql import (
    EVENTS_CTE,
    LOGGED_FIT_CTE,
    USABLE_CTE,
    PREDICTION_WITH_FALLBACK,
    features_cte,
    fit_cte,
    model_levels_cte,
    build_query,
)

MERGE_RATING_FEED = build_query(
    USABLE_CTE,
    EVENTS_CTE,
    """
    FROM (
        SELECT user_id, movie_id, rating, ts, 'log' AS origin, rating_id AS origin_id FROM usable
        UNION ALL SELECT user_id, movie_id, rating, ts, 'feed', event_id FROM events)
    QUALIFY row_number() OVER (
        PARTITION BY user_id, movie_id ORDER BY ts DESC, origin = 'feed' DESC, origin_id DESC) = 1""",
)

MERGE_CATALOGUE = build_query(
    """deciding AS (
        FROM movie_updates WHERE movie_id IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY changed_at DESC, update_id DESC) = 1)""",
    """
    SELECT movie_id, title, genres, 'kept' AS status FROM movies ANTI JOIN deciding USING (movie_id)
    UNION ALL
    SELECT movie_id, title, genres,
        CASE WHEN movie_id IN (SELECT movie_id FROM movies) THEN 'updated' ELSE 'added' END
    FROM deciding WHERE NOT removed""",
)

REFRESH_MODEL = build_query(
    LOGGED_FIT_CTE,
    EVENTS_CTE,
    "appended AS (FROM usable UNION ALL BY NAME FROM events)",
    features_cte("refreshed", "appended"),
    fit_cte("refit", "SELECT *, 0 AS split, true AS trains FROM refreshed"),
    model_levels_cte("earlier", "fit"),
    model_levels_cte("later", "refit"),
    """
    SELECT later.effect, later.level, coalesce(earlier.n, 0) AS old_n, earlier.value AS old_value,
        later.n AS new_n, later.value AS new_value
    FROM later LEFT JOIN earlier ON earlier.effect = later.effect AND earlier.level IS NOT DISTINCT FROM later.level""",
)

PROMOTE_MODEL = build_query(
    USABLE_CTE,
    EVENTS_CTE,
    """appended AS (
        SELECT *, coalesce(epoch_us(received_at) >= epoch_us(TIMESTAMP '2025-01-01'), false) AS is_test
        FROM (FROM usable UNION ALL BY NAME FROM events))""",
    features_cte("everything", "appended"),
    "models AS (SELECT unnest(['current', 'candidate']) AS split)",
    fit_cte(
        "fit",
        "SELECT *, NOT is_test AND (split = 'candidate' OR event_id IS NULL) AS trains FROM everything, models",
    ),
    f"errors AS (SELECT split, event_id, ({PREDICTION_WITH_FALLBACK} - rating) ** 2 AS square FROM fit WHERE is_test)",
    """scores AS (
        SELECT own.split, count(*) AS n_test, sqrt(avg(own.square)) AS rmse, avg(other.square - own.square) AS gain,
            stddev_samp(other.square - own.square) / sqrt(count(*)) AS gain_se
        FROM errors AS own JOIN errors AS other ON own.event_id = other.event_id AND own.split != other.split
        GROUP BY own.split)""",
    """
    SELECT split AS model, (SELECT count(*) FROM fit WHERE trains AND fit.split = models.split) AS n_train,
        coalesce(n_test, 0) AS n_test, rmse, gain, gain_se,
        (split = 'candidate') = EXISTS (FROM scores WHERE split = 'candidate' AND gain > 1e-9 AND gain > 2 * gain_se)
            AS is_live
    FROM models LEFT JOIN scores USING (split)""",
)
