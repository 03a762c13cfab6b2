"""DuckDB SQL reference queries for the evaluation jobs."""

from halfstar.plans.inputs_sql import (
    LOGGED_CTE,
    PREPARED_CTE,
    SCORE_AGGREGATES,
    SINGLE_GENRES,
    USABLE_CTE,
    PREDICTION_WITH_FALLBACK,
    YEAR,
    holdout_samples_cte,
    features_cte,
    fit_cte,
    prepared,
    shared_lambdas_sql,
    build_query,
)

SWEEP_LAMBDAS = [3.5, 4, 4.5, 5, 5.5, 6, 6.5, 7, 7.5]

_LAMBDA_COLUMNS = "lam_movie, lam_user, lam_week, lam_time, lam_genre"
_HOLDOUTS_CTE = holdout_samples_cte("holdouts", "train", "[1, 2, 3, 4, 5]")
_VALIDATION_SPLIT_QUERY = (
    "SELECT *, 0 AS split, subset = 'train' AS trains FROM prepared"
)


def _holdout_scores_cte(name: str, variants: str, filter_clause: str = "") -> str:
    """Build CTEs for each variant's mean holdout RMSE; ``filter_clause`` optionally filters the held-out rows."""
    return f"""{fit_cte(f"{name}_fit", "SELECT *, NOT held_out AS trains FROM holdouts", variants)},
    {name}_splits AS (
        SELECT variant, {SCORE_AGGREGATES} FROM (FROM {name}_fit WHERE held_out {filter_clause}) GROUP BY variant, split),
    {name} AS (
        SELECT variant, avg(rmse) AS rmse, CAST(coalesce(sum(n_scored), 0) AS BIGINT) AS n_scored,
            CAST(coalesce(sum(n_dropped), 0) AS BIGINT) AS n_dropped,
            row_number() OVER (ORDER BY round(avg(rmse), 12) NULLS LAST, variant) = 1 AS is_best
        FROM {variants} LEFT JOIN {name}_splits USING (variant) GROUP BY variant)"""


def _split_scores_sql(split_ids: str) -> str:
    """Build the ``by_split`` CTE: training set statistics and test metrics for each listed split of ``fit``."""
    return f"""by_split AS (
        SELECT split, count(*) FILTER (trains) AS n_train, min(mu) AS mu,
            count(DISTINCT user_id) FILTER (trains) AS n_users,
            count(DISTINCT movie_id) FILTER (trains) AS n_movies,
            count(prediction) FILTER (NOT trains) AS n_scored,
            count(*) FILTER (NOT trains AND prediction IS NULL) AS n_dropped,
            sqrt(avg((prediction - rating) ** 2) FILTER (NOT trains)) AS rmse
        FROM (SELECT unnest({split_ids}) AS split) LEFT JOIN fit USING (split) GROUP BY split)"""


def _tuning_cte(lambdas: list[float]) -> str:
    """Build the ``sweep`` CTE (holdout scores per lambda) and ``by_split`` (validation scores at the best lambda)."""
    best_variant = shared_lambdas_sql("(SELECT list(variant) FROM sweep WHERE is_best)")
    sweep_cte = _holdout_scores_cte("sweep", shared_lambdas_sql(lambdas))
    return f"{sweep_cte}, {fit_cte('fit', _VALIDATION_SPLIT_QUERY, best_variant)}, {_split_scores_sql('[0]')}"


_LADDER_CTE = _holdout_scores_cte(
    "ladder",
    f"""(FROM (VALUES
        (1, NULL, NULL, NULL, NULL, NULL), (2, 0, NULL, NULL, NULL, NULL), (3, 0, 0, NULL, NULL, NULL),
        (4, 0, 0, 0, NULL, NULL), (5, 0, 0, 0, 0, NULL), (6, 0, 0, 0, 0, 0)) AS steps(variant, {_LAMBDA_COLUMNS}))""",
)
_STEP_COLUMNS = "variant AS step, ['naive', 'movie', 'user', 'week', 'time', 'genre'][variant] AS method"


def sweep(lambdas: list[float]) -> str:
    """Build the query for the holdout RMSE at each lambda."""
    return build_query(
        PREPARED_CTE,
        _HOLDOUTS_CTE,
        _holdout_scores_cte("sweep", shared_lambdas_sql(lambdas)),
        "SELECT variant AS lam, rmse, n_scored, n_dropped, is_best FROM sweep",
    )


def model_comparison_sql(input_ctes: str, lambdas: list[float]) -> str:
    """Build the eight-row model comparison query. ``input_ctes`` must define ``prepared`` and ``train``."""
    return build_query(
        input_ctes,
        _HOLDOUTS_CTE,
        _LADDER_CTE,
        _tuning_cte(lambdas),
        f"""
        SELECT {_STEP_COLUMNS}, CAST(NULL AS DOUBLE) AS lam, rmse, n_scored, n_dropped FROM ladder
        UNION ALL SELECT 7, 'regularised', variant, rmse, n_scored, n_dropped FROM sweep WHERE is_best
        UNION ALL
        SELECT 8, 'final', (SELECT variant FROM sweep WHERE is_best), rmse, n_scored, n_dropped FROM by_split""",
    )


def study_run_sql(seed: int, holdout_percent: int, n_holdouts: int) -> str:
    """Build the query for the tuned lambda and validation RMSE of a full study run with the given settings."""
    return build_query(
        USABLE_CTE,
        prepared("usable", "movies", seed, holdout_percent),
        holdout_samples_cte(
            "holdouts",
            "train",
            str(list(range(1, n_holdouts + 1))),
            seed,
            holdout_percent,
        ),
        _tuning_cte(SWEEP_LAMBDAS),
        f"""
        SELECT {seed} AS seed, {holdout_percent} AS holdout_percent, {n_holdouts} AS n_holdouts,
            (SELECT variant FROM sweep WHERE is_best) AS lam, (SELECT rmse FROM sweep WHERE is_best) AS holdout_rmse,
            n_train, n_scored, n_dropped, rmse
        FROM by_split""",
    )


REPLICATE_STUDY = " UNION ALL ".join(
    f"({study_run_sql(*run)})" for run in [(1, 10, 5), (2, 10, 5), (3, 20, 3)]
)

EFFECT_LADDER = build_query(
    PREPARED_CTE,
    _HOLDOUTS_CTE,
    _LADDER_CTE,
    f"SELECT {_STEP_COLUMNS}, rmse, n_scored, n_dropped FROM ladder",
)

LAMBDA_SWEEP = sweep(SWEEP_LAMBDAS)

SEPARATE_LAMBDA_SWEEP = build_query(
    PREPARED_CTE,
    _HOLDOUTS_CTE,
    "grid AS (SELECT CAST(unnest([3.5, 5.5, 7.5]) AS DOUBLE) AS lam)",
    _holdout_scores_cte(
        "sweep",
        """(
            SELECT [m.lam, u.lam, g.lam] AS variant, m.lam AS lam_movie, u.lam AS lam_user,
                0 AS lam_week, 0 AS lam_time, g.lam AS lam_genre
            FROM grid AS m, grid AS u, grid AS g)""",
    ),
    "SELECT variant[1] AS lam_movie, variant[2] AS lam_user, variant[3] AS lam_genre, rmse, is_best FROM sweep",
)

EFFECT_ABLATION = build_query(
    PREPARED_CTE,
    _HOLDOUTS_CTE,
    _holdout_scores_cte(
        "ablation",
        f"""(FROM (VALUES
            ('none', 5, 5, 0, 0, 5), ('movie', NULL, 5, 0, 0, 5), ('user', 5, NULL, 0, 0, 5),
            ('week', 5, 5, NULL, 0, 5), ('time', 5, 5, 0, NULL, 5), ('genre', 5, 5, 0, 0, NULL)
        ) AS choices(variant, {_LAMBDA_COLUMNS}))""",
        "QUALIFY bool_and(prediction IS NOT NULL) OVER (PARTITION BY split, rating_id)",
    ),
    "SELECT variant AS left_out, n_scored, rmse FROM ablation",
)

FINAL_VALIDATION = build_query(
    PREPARED_CTE,
    _HOLDOUTS_CTE,
    _tuning_cte(SWEEP_LAMBDAS),
    """
    SELECT (SELECT variant FROM sweep WHERE is_best) AS lam, mu, n_train, n_scored, n_dropped, rmse,
        CASE WHEN n_dropped = 0 THEN rmse END AS strict_rmse
    FROM by_split""",
)

MODEL_REPORT = model_comparison_sql(PREPARED_CTE, [4, 4.5, 5, 5.5, 6, 6.5, 7])

VALIDATION_PREDICTIONS = build_query(
    PREPARED_CTE,
    fit_cte("fit", _VALIDATION_SPLIT_QUERY),
    "SELECT rating_id, user_id, movie_id, rating, prediction FROM fit WHERE NOT trains",
)

PREDICTION_CALIBRATION = build_query(
    PREPARED_CTE,
    fit_cte("fit", _VALIDATION_SPLIT_QUERY),
    """
    SELECT round(2 * round(prediction, 9)) / 2 AS stars, count(*) AS n_scored,
        avg(prediction) AS mean_prediction, avg(rating) AS mean_rating,
        sqrt(avg((prediction - rating) ** 2)) AS rmse,
        sqrt(avg((least(greatest(prediction, 0.5), 5) - rating) ** 2)) AS clipped_rmse
    FROM fit WHERE NOT trains AND prediction IS NOT NULL GROUP BY ALL""",
)

ERROR_BY_GENRE = build_query(
    PREPARED_CTE,
    fit_cte("fit", _VALIDATION_SPLIT_QUERY),
    f"""
    SELECT genre, count(*) AS n_scored, avg(error) AS bias, sqrt(avg(error ** 2)) AS rmse
    FROM (SELECT prediction - rating AS error, unnest({SINGLE_GENRES}) AS genre FROM fit WHERE NOT trains)
    WHERE error IS NOT NULL GROUP BY genre""",
)

ERROR_BY_SUPPORT = build_query(
    PREPARED_CTE,
    fit_cte("fit", _VALIDATION_SPLIT_QUERY, shared_lambdas_sql([0, 5])),
    """errors AS (
        SELECT variant, (prediction - rating) ** 2 AS square,
            unnest(['movie', 'user']) AS dimension, unnest([n_movie, n_user]) AS support
        FROM fit WHERE NOT trains AND prediction IS NOT NULL)""",
    """
    SELECT dimension, CAST(2 ** floor(log2(support)) AS BIGINT) AS band, count(*) FILTER (variant = 0) AS n_scored,
        sqrt(avg(square) FILTER (variant = 0)) AS plain_rmse, sqrt(avg(square) FILTER (variant = 5)) AS shrunk_rmse
    FROM errors GROUP BY ALL""",
)

SPLIT_RMSE = build_query(
    LOGGED_CTE,
    holdout_samples_cte("holdouts", "logged", "[1, 2, 3, 4, 5]"),
    fit_cte("fit", "SELECT *, NOT held_out AS trains FROM holdouts"),
    _split_scores_sql("[1, 2, 3, 4, 5]"),
    "SELECT split AS rep, n_train, mu, n_scored, n_dropped, rmse FROM by_split",
)

KFOLD_RMSE = build_query(
    LOGGED_CTE,
    holdout_samples_cte("dealt", "logged", "[0]"),
    "folds AS (SELECT * EXCLUDE (split), unnest([1, 2, 3, 4, 5]) AS split FROM dealt)",
    fit_cte("fit", "SELECT *, 1 + (place - 1) % 5 != split AS trains FROM folds"),
    _split_scores_sql("[1, 2, 3, 4, 5]"),
    "SELECT split AS fold, n_train, n_scored, n_dropped, rmse FROM by_split",
)

YEARLY_BACKTEST = build_query(
    LOGGED_CTE,
    f"dated AS (SELECT *, {YEAR} AS rating_year FROM logged)",
    """test_years AS (
        SELECT DISTINCT rating_year AS split FROM dated WHERE rating_year > (SELECT min(rating_year) FROM dated))""",
    fit_cte(
        "fit",
        "SELECT *, rating_year < split AS trains FROM dated JOIN test_years ON rating_year <= split",
    ),
    f"""
    SELECT split AS test_year, count(*) FILTER (trains) AS n_train, count(*) FILTER (NOT trains) AS n_test,
        count(*) FILTER (b_i IS NULL OR b_u IS NULL) AS n_cold,
        sqrt(avg((mu - rating) ** 2) FILTER (NOT trains)) AS naive_rmse,
        sqrt(avg(({PREDICTION_WITH_FALLBACK} - rating) ** 2) FILTER (NOT trains)) AS rmse
    FROM fit GROUP BY split""",
)

PRUNE_IMPACT = build_query(
    PREPARED_CTE,
    features_cte("whole", "labelled"),
    fit_cte(
        "fit",
        """SELECT *, subset = 'train' AS trains FROM (
            SELECT *, 'full' AS split FROM whole UNION ALL BY NAME SELECT *, 'pruned' AS split FROM prepared)""",
    ),
    _split_scores_sql("['full', 'pruned']"),
    "SELECT split AS variant, n_train, n_users, n_movies, mu, n_scored, n_dropped, rmse FROM by_split",
)
