"""Shared common table expressions (CTEs) and column expressions for the DuckDB reference queries.

They favour clarity over performance: holdouts are sampled by sorting, and every fit is a chain of window functions.
"""

from collections.abc import Iterable

IS_USABLE = "coalesce(user_id IS NOT NULL AND movie_id IS NOT NULL AND ts IS NOT NULL AND isfinite(rating), false)"
WEEK_TS = "CAST(floor((ts + 43200) / 604800) AS BIGINT) * 604800 + 259200"
WEEK_OF_YEAR = "CAST(ceil(dayofyear(make_timestamp(ts * 1000000)) / 7) AS INTEGER)"
YEAR = "CAST(year(make_timestamp(ts * 1000000)) AS INTEGER)"
GENRE_ARRAY = "coalesce(string_split(genres, '|'), [NULL])"
SINGLE_GENRES = (
    "list_distinct(list_filter(string_split(genres, '|'), lambda piece: piece != ''))"
)
SCORE_AGGREGATES = """
    sqrt(avg((prediction - rating) ** 2)) AS rmse,
    count(prediction) AS n_scored,
    count(*) - count(prediction) AS n_dropped"""

USABLE_CTE = f"usable AS (FROM ratings WHERE {IS_USABLE})"
EVENTS_CTE = f"events AS (SELECT DISTINCT * FROM rating_feed WHERE {IS_USABLE})"

_EFFECT_STAGES = (
    ("movie", "movie_id", "b_i"),
    ("user", "user_id", "b_u"),
    ("week", "week_of_year", "b_w"),
    ("time", "week_ts", "b_t"),
    ("genre", "genres", "b_g"),
)


def build_query(*parts: str) -> str:
    """Build a SQL statement from CTEs followed by the final query."""
    *ctes, query = parts
    return "WITH RECURSIVE\n" + ",\n".join(ctes) + "\n" + query


def features_cte(name: str, source: str, catalogue: str = "movies") -> str:
    """Build a CTE that adds genre and calendar features to ``source``."""
    return f"""{name} AS (
        SELECT {source}.*, genres, {WEEK_TS} AS week_ts, {WEEK_OF_YEAR} AS week_of_year
        FROM {source} LEFT JOIN {catalogue} USING (movie_id))"""


def holdout_samples_cte(
    name: str, source: str, split_ids: str, seed: int = 1, holdout_percent: int = 10
) -> str:
    """Build CTEs that draw one stratified holdout sample of ``source`` per split ID.

    Each row appears once per ``split``, with its ``stratum``, its rank in that stratum (``place``) and ``held_out``.
    """
    return f"""{name}_strata AS (
        SELECT *, CAST(len(list_filter(breaks[2:], lambda edge: edge < rating)) AS INTEGER) AS stratum
        FROM {source}, (
            SELECT list_sort(list_distinct(quantile_cont(rating, [0, 0.25, 0.5, 0.75, 1]))) AS breaks
            FROM {source})),
    {name} AS (
        SELECT *,
            row_number() OVER (PARTITION BY split, stratum ORDER BY md5('{seed}:' || split || ':' || rating_id))
                AS place,
            place <= ceil(count(*) OVER (PARTITION BY split, stratum) * {holdout_percent} / 100) AS held_out
        FROM {name}_strata, (SELECT unnest({split_ids}) AS split))"""


def labelled_cte(source: str, seed: int = 1, holdout_percent: int = 10) -> str:
    """Build the ``labelled`` CTE, which assigns each row of ``source`` to a training or validation ``subset``.

    ``returned`` flags held-out rows moved back to training because their user or movie had no training rows.
    """
    return f"""{holdout_samples_cte("candidates", source, "[0]", seed, holdout_percent)},
    checked_candidates AS (
        SELECT *, user_id IN (SELECT user_id FROM candidates WHERE NOT held_out)
            AND movie_id IN (SELECT movie_id FROM candidates WHERE NOT held_out) AS covered
        FROM candidates),
    labelled AS (
        SELECT rating_id, user_id, movie_id, rating, ts,
            CASE WHEN held_out AND covered THEN 'validation' ELSE 'train' END AS subset,
            held_out AND NOT covered AS returned
        FROM checked_candidates)"""


def prepared(
    source: str, catalogue: str, seed: int = 1, holdout_percent: int = 10
) -> str:
    """Build the ``prepared`` CTE (``source`` split, pruned and with features) and its training subset ``train``."""
    return f"""{labelled_cte(source, seed, holdout_percent)},
    pruned AS (
        FROM labelled
        WHERE user_id IN (SELECT user_id FROM labelled WHERE subset = 'validation')
            AND movie_id IN (SELECT movie_id FROM labelled WHERE subset = 'validation')),
    {features_cte("pruned_with_features", "pruned", catalogue)},
    prepared AS (
        SELECT rating_id, subset, user_id, movie_id, rating, genres, week_ts, week_of_year
        FROM pruned_with_features),
    train AS (FROM prepared WHERE subset = 'train')"""


def shared_lambdas_sql(lambdas: Iterable[float] | str) -> str:
    """Build a subquery with one full-model variant per lambda, shared by the movie, user and genre effects."""
    return f"""(
        SELECT lam AS variant, lam AS lam_movie, lam AS lam_user, 0 AS lam_week, 0 AS lam_time, lam AS lam_genre
        FROM (SELECT CAST(unnest({lambdas if isinstance(lambdas, str) else list(lambdas)}) AS DOUBLE) AS lam))"""


def fit_cte(
    name: str, input_query: str, variants: str = shared_lambdas_sql([5])
) -> str:
    """Build CTEs that fit each variant per split and emit every row once per variant with its terms and ``prediction``.

    ``input_query`` must select the model features, ``split`` and the boolean ``trains``. A null lambda excludes the
    corresponding effect.
    """
    ctes = [f"""{name}_0 AS (
            SELECT *, avg(rating) FILTER (trains) OVER (PARTITION BY variant, split) AS mu
            FROM ({input_query}), {variants})"""]
    prediction_expr = "mu"
    for stage, (effect, key, term) in enumerate(_EFFECT_STAGES):
        ctes.append(
            f"""{name}_{stage + 1} AS (
                SELECT *, count(*) FILTER (trains) OVER same_level AS n_{effect},
                    CASE WHEN lam_{effect} IS NULL THEN 0 ELSE
                        sum(rating - ({prediction_expr})) FILTER (trains) OVER same_level / (n_{effect} + lam_{effect})
                    END AS {term}
                FROM {name}_{stage} WINDOW same_level AS (PARTITION BY variant, split, {key}))"""
        )
        prediction_expr += f" + {term}"
    return ",\n".join(
        [
            *ctes,
            f"{name} AS (SELECT *, {prediction_expr} AS prediction FROM {name}_{len(_EFFECT_STAGES)})",
        ]
    )


def model_levels_cte(name: str, fit_table: str) -> str:
    """Build a CTE that reshapes the fit of one variant on one split into ``effect, level, n, value`` rows."""
    level_queries = [
        f"SELECT '{effect}', CAST({key} AS VARCHAR), count(*), min({term}) FROM {fit_table} GROUP BY {key}"
        for effect, key, term in _EFFECT_STAGES
    ]
    mean_query = f"SELECT 'mu' AS effect, '' AS level, count(*) AS n, min(mu) AS value FROM {fit_table}"
    return f"{name} AS ({' UNION ALL '.join([mean_query, *level_queries])})"


def scored_cte(source: str) -> str:
    """Build the ``scored`` CTE: the rows of ``source`` with the terms of the model fitted on all valid ratings."""
    union_query = """SELECT *, 0 AS split FROM (
        SELECT *, true AS trains FROM logged UNION ALL BY NAME SELECT *, false AS trains FROM asked)"""
    return f"{LOGGED_CTE}, {features_cte('asked', source)}, {fit_cte('fit', union_query)}, scored AS (FROM fit WHERE NOT trains)"


LOGGED_CTE = f"{USABLE_CTE}, {features_cte('logged', 'usable')}"
ALL_LOGGED_TRAIN_QUERY = "SELECT *, 0 AS split, true AS trains FROM logged"
LOGGED_FIT_CTE = f"{LOGGED_CTE}, {fit_cte('fit', ALL_LOGGED_TRAIN_QUERY)}"
LABELLED_CTE = f"{USABLE_CTE}, {labelled_cte('usable')}"
PREPARED_CTE = f"{USABLE_CTE}, {prepared('usable', 'movies')}"
PREDICTION_WITH_FALLBACK = " + ".join(
    ["mu", *(f"coalesce({term}, 0)" for _, _, term in _EFFECT_STAGES)]
)
