"""DuckDB reference queries for the preparation jobs."""

from halfstar.plans.inputs_sql import (
    GENRE_ARRAY,
    IS_USABLE,
    LABELLED_CTE,
    PREPARED_CTE,
    USABLE_CTE,
    WEEK_OF_YEAR,
    WEEK_TS,
    holdout_samples_cte,
    build_query,
)

PREVIEW_RATINGS = """
SELECT ratings.*, title, genres FROM ratings LEFT JOIN movies USING (movie_id) ORDER BY rating_id LIMIT 3"""

AUDIT_RATINGS = build_query(
    USABLE_CTE,
    f"""
    SELECT 'total' AS finding, count(*) AS n_rows FROM ratings
    UNION ALL SELECT 'null_user', count(*) FROM ratings WHERE user_id IS NULL
    UNION ALL SELECT 'null_movie', count(*) FROM ratings WHERE movie_id IS NULL
    UNION ALL SELECT 'null_ts', count(*) FROM ratings WHERE ts IS NULL
    UNION ALL SELECT 'bad_rating', count(*) FROM ratings WHERE rating IS NULL OR NOT isfinite(rating)
    UNION ALL SELECT 'usable', count(*) FROM ratings WHERE {IS_USABLE}
    UNION ALL SELECT 'uncatalogued', count(*) FROM usable ANTI JOIN movies USING (movie_id)
    UNION ALL SELECT 'repeated_pair', count(*) - count(DISTINCT (user_id, movie_id)) FROM usable
    UNION ALL SELECT 'repeated_row', count(*) - count(DISTINCT (user_id, movie_id, rating, ts)) FROM usable""",
)

ENRICH_RATINGS = """
SELECT ratings.*, title, genres, movies.movie_id IS NOT NULL AS in_catalogue
FROM ratings LEFT JOIN movies ON ratings.movie_id = movies.movie_id"""

TIME_FEATURES = f"SELECT rating_id, ts, {WEEK_TS} AS week_ts, {WEEK_OF_YEAR} AS week_of_year FROM ratings"

EXPLODE_GENRES = f"""
SELECT movie_id, CAST(generate_subscripts(pieces, 1) AS INTEGER) AS position, unnest(pieces) AS genre
FROM (SELECT movie_id, {GENRE_ARRAY} AS pieces FROM movies)"""

RATING_STRATA = build_query(
    USABLE_CTE,
    holdout_samples_cte("draw", "usable", "[0]"),
    """
    SELECT stratum, breaks[stratum + 1] AS lower_break, coalesce(breaks[stratum + 2], breaks[1]) AS upper_break,
        count(*) AS n_ratings, count(*) FILTER (held_out) AS quota
    FROM draw GROUP BY stratum, breaks""",
)

STRATIFIED_HOLDOUT = build_query(
    USABLE_CTE,
    holdout_samples_cte("draw", "usable", "[0]"),
    "SELECT rating_id, stratum, user_id, movie_id, rating FROM draw WHERE held_out",
)

REPEATED_HOLDOUTS = build_query(
    USABLE_CTE,
    holdout_samples_cte("draws", "usable", "[1, 2, 3, 4, 5]"),
    "SELECT split AS rep, rating_id, stratum FROM draws WHERE held_out",
)

TRAIN_VALIDATION_SPLIT = build_query(
    LABELLED_CTE,
    "SELECT rating_id, subset, returned, user_id, movie_id, rating FROM labelled",
)

PREPARE_MODEL_TABLES = build_query(PREPARED_CTE, "FROM prepared")

MUTUAL_COVERAGE = build_query(
    LABELLED_CTE,
    """passes AS (
        SELECT rating_id, subset, user_id, movie_id, false AS settled FROM labelled
        UNION ALL
        SELECT rating_id, subset, user_id, movie_id, bool_and(stays) OVER ()
        FROM (
            SELECT *, count(DISTINCT subset) OVER (PARTITION BY user_id) = 2
                AND count(DISTINCT subset) OVER (PARTITION BY movie_id) = 2 AS stays
            FROM passes WHERE NOT settled)
        QUALIFY stays)""",
    "SELECT rating_id, subset, user_id, movie_id FROM passes WHERE settled",
)
