"""Test that both broadcast and salted lookups match a plain left join."""

from dataclasses import replace

import pytest

from halfstar.frames import with_columns, select_columns, aggregate_by
from halfstar.operators.lookup import (
    BROADCAST_LIMIT_CONF_KEY,
    Lookup,
    attach,
    hot_key_hashes,
)
from tests.compare import assert_tables_equal, get_physical_plan

N_ROWS = 60_000


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame where half the rows have join key 7 and a quarter have a null key."""
    key_expr = "CASE WHEN id % 2 = 0 THEN 7 WHEN id % 4 = 1 THEN id % 1000 END"
    return select_columns(spark.range(N_ROWS), rating_id="id", movie_id=key_expr)


@pytest.fixture
def titles(spark):
    return select_columns(spark.range(500), movie_id="id", title="concat('Movie ', id)")


def test_lookup_is_broadcast_only_within_size_limit(
    spark, skewed, titles, no_broadcasts
):
    lookup = Lookup.of_table(titles, "movie_id")
    for limit, is_broadcast in [(lookup.n_bytes, True), (lookup.n_bytes - 1, False)]:
        spark.conf.set(BROADCAST_LIMIT_CONF_KEY, str(limit))
        joined = attach(skewed, lookup)
        assert ("Broadcast" in get_physical_plan(joined)) == is_broadcast
        assert_tables_equal(joined, skewed.join(titles, "movie_id", "left"))


def test_salting_balances_partitions(spark, skewed, titles, no_broadcasts):
    assert len(hot_key_hashes(skewed, "movie_id")) == 2
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        joined = with_columns(
            attach(skewed, Lookup.of_query(titles, "movie_id")),
            task="spark_partition_id()",
        )
        partition_sizes = [
            row.n for row in aggregate_by(joined, "task", n="count(*)").collect()
        ]
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert sum(partition_sizes) == N_ROWS
    assert max(partition_sizes) < N_ROWS / 2


def test_null_keys_match_only_when_match_null_is_set(spark, skewed, no_broadcasts):
    lookup = Lookup.of_table(
        spark.sql("SELECT bigint(NULL) AS movie_id, 'unknown' AS title"), "movie_id"
    )
    assert attach(skewed, lookup).filter("title IS NOT NULL").count() == 0
    assert (
        attach(skewed, replace(lookup, match_null=True))
        .filter("title IS NOT NULL")
        .count()
        == N_ROWS / 4
    )


def test_size_estimate_includes_strings_and_arrays(spark):
    df = select_columns(
        spark.range(10), "id", text="repeat('x', 1000)", numbers="sequence(1L, 100L)"
    )
    assert 18_000 < Lookup.of_table(df, "id").n_bytes < 20_000
    assert Lookup.of_query(df.filter("id < 0"), "id").is_empty
