"""Test the grid join against a nested-loop join, and its task balance when a key is skewed on both sides."""

from collections import Counter

from halfstar.frames import create_small_df
from halfstar.operators import grid_join as module
from halfstar.operators.grid_join import grid_join


def test_emits_each_pair_once_and_spreads_hot_key_across_tasks(
    spark, no_broadcasts, monkeypatch
):
    monkeypatch.setattr(module, "CELL_SIDE", 20)
    shared_rows = [(None, 1), (2, None), (2, 5), (2, 5)]
    left = [
        *shared_rows,
        (4, 1),
        *((key, value) for key in (1, 3, 5) for value in range(200)),
    ]
    right = [
        *shared_rows,
        (3, 1),
        *((key, value) for key in (1, 4) for value in range(150)),
    ]
    joined = grid_join(
        create_small_df(spark, left, "key int, a int"),
        create_small_df(spark, right, "key int, b int"),
        "key",
    )
    actual = joined.selectExpr("*", "spark_partition_id() AS task").collect()
    expected = [
        (key, a, b)
        for key, a in left
        for right_key, b in right
        if key == right_key and key is not None
    ]
    assert Counter(row[:3] for row in actual) == Counter(expected)
    assert max(Counter(row.task for row in actual).values()) < 0.5 * len(actual)
