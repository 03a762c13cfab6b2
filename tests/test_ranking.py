"""Test distributed ranking and exact quantiles."""

import numpy as np
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from halfstar.frames import select_columns, create_small_df
from halfstar.operators import quantiles, ranking
from tests.compare import get_physical_plan

PROBABILITIES = [0, 0.25, 0.5, 0.98, 1]


def test_running_totals_carry_across_range_partitions(spark):
    df = select_columns(
        spark.range(1000), value="nullif(id * 37 % 1000, 0)", weight="id % 7"
    )
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        totals = (
            ranking.with_running_total(df, ["value"], "weight", "total")
            .orderBy("value")
            .toPandas()
        )
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert totals.total.tolist() == totals.weight.cumsum().tolist()


def test_long_sequences_are_exploded_without_gaps(spark, monkeypatch):
    monkeypatch.setattr(ranking, "NUMBERS_PER_TASK", 4)
    lengths = [1, 4, 5, 8, 23]
    rows = ranking.explode_sequence(
        create_small_df(spark, zip(lengths), "n bigint"), "n", "number"
    ).collect()
    assert sorted(map(tuple, rows)) == [
        (n, number) for n in lengths for number in range(1, n + 1)
    ]


def test_top_k_limits_each_group_before_shuffle(spark):
    top_df = ranking.top_k(
        select_columns(spark.range(100), "id", side="id % 2"), "side", "id DESC", 2
    )
    assert "2, Partial" in get_physical_plan(top_df)
    assert sorted(map(tuple, top_df.collect())) == [
        (96, 0, 2),
        (97, 1, 2),
        (98, 0, 1),
        (99, 1, 1),
    ]


@pytest.mark.parametrize("limit", [quantiles.MAX_COLLECTED_VALUES, 0])
@settings(
    max_examples=8,
    deadline=None,
    database=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
@given(
    values=st.lists(st.integers(-8, 8).map(lambda n: n / 2), min_size=1, max_size=30)
)
def test_quantiles_match_numpy(spark, monkeypatch, limit, values):
    monkeypatch.setattr(quantiles, "MAX_COLLECTED_VALUES", limit)
    df = create_small_df(spark, zip([*values, None]), "x double")
    actual = quantiles.exact_quantiles(df, "x", PROBABILITIES)
    assert [quantile.value for quantile in actual] == pytest.approx(
        np.quantile(values, PROBABILITIES)
    )
    assert all(
        quantile.n_at_most == sum(x <= quantile.value for x in values)
        for quantile in actual
    )


def test_median_of_empty_input_is_none(spark):
    assert quantiles.median(create_small_df(spark, [], "x double"), "x") is None
