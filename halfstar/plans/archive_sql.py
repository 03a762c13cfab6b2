"""DuckDB SQL reference queries for the archive jobs."""

from halfstar.plans.evaluation_sql import SWEEP_LAMBDAS, model_comparison_sql
from halfstar.plans.inputs_sql import prepared, build_query


def _parse_field_sql(
    field_expr: str, pattern: str = "-?[0-9]+", sql_type: str = "BIGINT"
) -> str:
    return f"CASE WHEN regexp_full_match({field_expr}, ' *{pattern} *') THEN try_cast({field_expr} AS {sql_type}) END"


RATING_LINES_CTE = f"""
rating_fields AS (
    SELECT file_name, line || '#' || row_number() OVER (PARTITION BY line) AS rating_id,
        string_split(line, '::') AS fields
    FROM rating_lines),
rating_values AS (
    SELECT file_name, rating_id, {_parse_field_sql("fields[1]")} AS user_id, {_parse_field_sql("fields[2]")} AS movie_id,
        {_parse_field_sql("fields[3]", "-?[0-9]+([.][0-9]+)?", "DOUBLE")} AS rating, {_parse_field_sql("fields[4]")} AS ts,
        CASE WHEN len(fields) != 4 THEN 'field_count'
            WHEN user_id IS NOT NULL AND movie_id IS NOT NULL AND ts IS NOT NULL AND isfinite(rating) THEN 'ok'
            ELSE 'bad_value' END AS status
    FROM rating_fields),
archived_ratings AS (FROM rating_values WHERE status = 'ok')"""

_MOVIE_LINES_CTE = f"""
movie_values AS (
    SELECT line, {_parse_field_sql("fields[1]")} AS movie_id, coalesce(fields[2], '') AS title,
        coalesce(array_to_string(fields[3:], '::'), '') AS genres
    FROM (SELECT line, string_split(line, '::') AS fields FROM movie_lines)),
movie_entries AS (
    SELECT line,
        CASE WHEN movie_id IS NULL THEN 'bad_id'
            WHEN row_number() OVER (PARTITION BY movie_id ORDER BY line) = 1 THEN 'ok'
            ELSE 'duplicate' END AS status,
        movie_id, title, genres
    FROM movie_values),
archived_movies AS (FROM movie_entries WHERE status = 'ok')"""

_PREPARED_CTE = f"{RATING_LINES_CTE}, {_MOVIE_LINES_CTE}, {prepared('archived_ratings', 'archived_movies')}"

INGEST_RATING_LOG = build_query(
    RATING_LINES_CTE,
    """
    SELECT rating_id, status, user_id, movie_id, rating, ts FROM archived_ratings
    UNION ALL BY NAME SELECT rating_id, status FROM rating_values WHERE status != 'ok'""",
)

INGEST_CATALOGUE = build_query(_MOVIE_LINES_CTE, "FROM movie_entries")

ARCHIVE_TO_MODEL_TABLES = build_query(_PREPARED_CTE, "FROM prepared")

ARCHIVE_TO_SCORES = model_comparison_sql(_PREPARED_CTE, SWEEP_LAMBDAS)
