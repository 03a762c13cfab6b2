"""Test running totals over prior rows when a key or timestamp spans multiple range partitions."""

import numpy as np

from halfstar.frames import select_columns
from halfstar.operators.past import with_prior_totals
from tests.task_loads import watched_tasks


def test_totals_are_exact_when_hot_key_and_timestamp_span_partitions(spark):
    df = select_columns(
        spark.range(3000),
        rating_id="id",
        movie_id="IF(id % 4 = 0, id % 7 - 3, 0)",
        ts=f"CASE WHEN id = 1 THEN {-(2**63)}L WHEN id % 3 = 0 THEN 0 ELSE id * 31 % 200 - 100 END",
        rating="id % 11 / 2",
    )
    with watched_tasks(spark) as metrics:
        actual = with_prior_totals(df, "movie_id", "rating", "n", "total").toPandas()
    movie_ids = actual.movie_id.to_numpy()
    ts = actual.ts.to_numpy()
    is_prior = (movie_ids[:, None] == movie_ids) & (ts[:, None] > ts)
    np.testing.assert_array_equal(
        actual[["n", "total"]].T, [is_prior.sum(axis=1), is_prior @ actual.rating]
    )
    assert len(actual) == 3000 and max(map(max, metrics.rows_read.values())) < 400


def test_rows_are_shuffled_once(spark):
    df = select_columns(
        spark.range(3000),
        rating_id="id",
        movie_id="id % 7",
        ts="id * 31 % 200",
        rating="id % 11 / 2",
    )
    with watched_tasks(spark) as metrics:
        with_prior_totals(df, "movie_id", "rating", "n", "total").collect()
    assert metrics.shuffled_rows < 1.5 * 3000
