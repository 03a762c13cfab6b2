"""DuckDB reference queries for the recommendation jobs, computed by brute force over all pairs."""

from halfstar.plans.inputs_sql import (
    LABELLED_CTE,
    LOGGED_FIT_CTE,
    SINGLE_GENRES,
    build_query,
)

_MOVIES_CTE = """rated_movies AS (
    SELECT movie_id, count(*) AS n_ratings, min(mu) AS mu, min(b_i) AS b_i, min(b_g) AS b_g
    FROM fit GROUP BY movie_id)"""

_USERS_CTE = "users AS (SELECT user_id, min(b_u) AS b_u FROM fit GROUP BY user_id)"

NEIGHBOURS_CTE = """
residuals AS (SELECT user_id, movie_id, avg(rating - mu - b_i - b_u) AS x FROM fit GROUP BY ALL),
pairs AS (
    SELECT a.movie_id, b.movie_id AS neighbour_id, count(*) AS n_common,
        sum(a.x * b.x) / nullif(sqrt(sum(a.x * a.x) * sum(b.x * b.x)), 0) * count(*) / (count(*) + 100)
            AS similarity
    FROM residuals AS a JOIN residuals AS b ON a.user_id = b.user_id AND a.movie_id != b.movie_id
    GROUP BY a.movie_id, b.movie_id),
neighbours AS (
    SELECT movie_id,
        CAST(row_number() OVER (PARTITION BY movie_id ORDER BY round(similarity, 9) DESC, neighbour_id)
            AS INTEGER) AS position,
        neighbour_id, n_common, similarity
    FROM pairs WHERE n_common >= 5 AND similarity >= 1e-6 QUALIFY position <= 20)"""

RECOMMEND_MOVIES = build_query(
    LOGGED_FIT_CTE,
    _MOVIES_CTE,
    _USERS_CTE,
    """
    SELECT user_id,
        CAST(row_number() OVER (PARTITION BY user_id ORDER BY round(b_i + b_g, 9) DESC, movie_id) AS INTEGER)
            AS position,
        movie_id, title, mu + b_i + b_u + b_g AS score
    FROM (FROM users, (FROM rated_movies JOIN movies USING (movie_id))) ANTI JOIN usable USING (user_id, movie_id)
    QUALIFY position <= 10""",
)

TOP_MOVIES_PER_GENRE = build_query(
    LOGGED_FIT_CTE,
    _MOVIES_CTE,
    f"""
    SELECT genre,
        CAST(row_number() OVER (PARTITION BY genre ORDER BY round(b_i, 9) DESC, movie_id) AS INTEGER) AS position,
        movie_id, title, n_ratings, mu + b_i AS score
    FROM (SELECT *, unnest({SINGLE_GENRES}) AS genre FROM rated_movies JOIN movies USING (movie_id))
    QUALIFY position <= 10""",
)

RANKING_QUALITY = build_query(
    LABELLED_CTE,
    "train AS (FROM labelled WHERE subset = 'train')",
    """liked AS (
        SELECT DISTINCT user_id, movie_id FROM labelled ANTI JOIN train USING (user_id, movie_id)
        WHERE rating >= 4)""",
    "users AS (SELECT user_id, count(*) AS n_liked FROM liked GROUP BY user_id)",
    """merits AS (
        SELECT 'effect' AS ranker, movie_id,
            round(sum(rating - (SELECT avg(rating) FROM train)) / (count(*) + 5), 9) AS merit
        FROM train GROUP BY movie_id
        UNION ALL SELECT 'popular', movie_id, count(*) FROM train GROUP BY movie_id)""",
    """lists AS (
        SELECT *, row_number() OVER (PARTITION BY ranker, user_id ORDER BY merit DESC, movie_id) AS position
        FROM (FROM users, merits) ANTI JOIN train USING (user_id, movie_id) QUALIFY position <= 10)""",
    """hits AS (
        SELECT ranker, user_id, count(*) AS n_hits, sum(1 / log2(position + 1)) AS gain
        FROM lists SEMI JOIN liked USING (user_id, movie_id) GROUP BY ALL)""",
    """ideals AS (
        SELECT ranker, user_id, n_liked,
            list_sum([1 / log2(place + 2) FOR place IN range(least(n_liked, 10))]) AS ideal
        FROM (SELECT unnest(['effect', 'popular']) AS ranker) LEFT JOIN users ON true)""",
    """
    SELECT ranker, count(user_id) AS n_users,
        coalesce(sum(n_hits / 10), 0) / nullif(n_users, 0) AS precision_at_10,
        coalesce(sum(n_hits / n_liked), 0) / nullif(n_users, 0) AS recall_at_10,
        coalesce(sum(gain / ideal), 0) / nullif(n_users, 0) AS ndcg_at_10
    FROM ideals LEFT JOIN hits USING (ranker, user_id) GROUP BY ranker""",
)

MOVIE_NEIGHBOURS = build_query(LOGGED_FIT_CTE, NEIGHBOURS_CTE, "FROM neighbours")

NEIGHBOUR_PREDICTIONS = build_query(
    LOGGED_FIT_CTE,
    _MOVIES_CTE,
    _USERS_CTE,
    NEIGHBOURS_CTE,
    """evidence AS (
        SELECT request_id, count(*) AS n, sum(similarity * x) / (1 + sum(similarity)) AS adjustment
        FROM score_requests JOIN neighbours USING (movie_id)
        JOIN residuals ON residuals.user_id = score_requests.user_id AND residuals.movie_id = neighbour_id
        GROUP BY request_id)""",
    """
    SELECT request_id, (SELECT avg(rating) FROM usable) + coalesce(b_i, 0) + coalesce(b_u, 0) AS baseline,
        CAST(coalesce(n, 0) AS INTEGER) AS n_neighbours,
        (SELECT avg(rating) FROM usable) + coalesce(b_i, 0) + coalesce(b_u, 0) + coalesce(adjustment, 0)
            AS prediction
    FROM score_requests
    LEFT JOIN rated_movies USING (movie_id) LEFT JOIN users USING (user_id) LEFT JOIN evidence USING (request_id)""",
)
