"""DuckDB reference queries for the trend jobs. The smoothed curves are checked against NumPy instead."""

from halfstar.plans.inputs_sql import LOGGED_CTE, build_query

_WEEKLY_STATS_CTE = "weeks AS (SELECT week_ts, count(*) AS n_ratings, avg(rating) AS mean_rating FROM logged GROUP BY ALL)"

_TREND_LINE_CTE = """line AS (
    SELECT CASE WHEN count(DISTINCT week_ts) > 1 THEN regr_slope(rating, week_ts) END AS slope,
        avg(rating) - slope * avg(week_ts) AS intercept, avg(week_ts) AS centre
    FROM logged)"""

WEEKLY_MEAN = build_query(LOGGED_CTE, _WEEKLY_STATS_CTE, "FROM weeks")

SEASONAL_MEAN = build_query(
    LOGGED_CTE,
    "SELECT week_of_year, count(*) AS n_ratings, avg(rating) AS mean_rating FROM logged GROUP BY ALL",
)

RATING_TREND = build_query(
    LOGGED_CTE,
    _TREND_LINE_CTE,
    """
    SELECT count(*) AS n_ratings, min(line.slope) AS slope, min(line.intercept) AS intercept,
        CASE WHEN count(*) > 2 THEN sqrt(
            sum((rating - line.intercept - line.slope * week_ts) ** 2)
            / (count(*) - 2) / sum((week_ts - centre) ** 2)) END AS slope_se
    FROM logged, line""",
)

WEEKLY_TREND_LINE = build_query(
    LOGGED_CTE,
    _WEEKLY_STATS_CTE,
    _TREND_LINE_CTE,
    "SELECT weeks.*, intercept + slope * week_ts AS trend FROM weeks, line",
)

ANOMALOUS_WEEKS = build_query(
    LOGGED_CTE,
    _WEEKLY_STATS_CTE,
    _TREND_LINE_CTE,
    "gaps AS (SELECT weeks.*, mean_rating - intercept - slope * week_ts AS gap FROM weeks, line)",
    "centred AS (SELECT *, gap - median(gap) OVER () AS excess FROM gaps)",
    "scaled AS (SELECT *, median(abs(excess)) OVER () AS spread FROM centred)",
    """
    SELECT week_ts, n_ratings, mean_rating, gap,
        CASE WHEN spread >= 1e-9 THEN excess / (1.4826 * spread) END AS score,
        coalesce(abs(score) > 3, false) AS is_anomalous
    FROM scaled""",
)
