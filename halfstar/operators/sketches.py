"""Approximate aggregations using fixed-size mergeable sketches, where exact results would shuffle every key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from halfstar.frames import with_columns, select_columns, stack, aggregate_by
from halfstar.functions.numeric import array_literal, double
from halfstar.sources.workspace import checkpoint_reliably, checkpointed_with

# 2^14 HyperLogLog registers have a standard error of 0.8%.
HLL_BITS = 14
N_SPANS = 8
# Approximate quantiles have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
SIZE_QUANTILES = (0.25, 0.5, 0.75, 0.9, 0.98)
POPULAR_SHARE = 0.005


def estimate_weekly_reach(ratings: DataFrame) -> DataFrame:
    """Estimate each week's distinct users and movies, and the cumulative distinct users through that week.

    Only sketches are shuffled. For the running union, the weeks are range-partitioned into spans that are processed
    independently, each seeded with the sketches of the earlier spans.
    """
    weekly = aggregate_by(
        ratings,
        "week_ts",
        n_ratings="count(*)",
        users=f"hll_sketch_agg(user_id, {HLL_BITS})",
        n_movies=f"hll_sketch_estimate(hll_sketch_agg(movie_id, {HLL_BITS}))",
    )
    partitioned = checkpoint_reliably(
        with_columns(
            weekly.repartitionByRange(N_SPANS, "week_ts"), span="spark_partition_id()"
        )
    )
    span_sketches = aggregate_by(partitioned, "span", users="hll_union_agg(users)")
    prior_sketches = with_columns(
        span_sketches, span=f"explode(sequence(span + 1, {N_SPANS}))"
    )
    running_union = (
        "hll_union_agg(users) OVER (PARTITION BY span ORDER BY week_ts NULLS FIRST)"
    )
    reach = select_columns(
        stack([partitioned, prior_sketches]),
        "week_ts",
        "n_ratings",
        n_users="hll_sketch_estimate(users)",
        n_movies="n_movies",
        users_to_date=f"hll_sketch_estimate({running_union})",
    )
    return reach.filter("n_ratings IS NOT NULL")


def estimate_size_quantiles(
    sizes: DataFrame, probabilities: Sequence[float] = SIZE_QUANTILES
) -> DataFrame:
    """Return the number of groups and the approximate quantiles of their ``size`` for each ``dimension``."""
    probabilities_sql = array_literal(map(double, probabilities))
    estimates = f"approx_percentile(size, {probabilities_sql}, {QUANTILE_ACCURACY})"
    by_dimension = aggregate_by(
        sizes, "dimension", n_groups="count(*)", estimates=estimates
    )
    exploded = by_dimension.selectExpr(
        "*",
        f"explode(map_from_arrays({probabilities_sql}, estimates)) AS (q, group_size)",
    )
    return exploded.select("dimension", "q", "n_groups", "group_size")


def find_heavy_hitters(
    df: DataFrame, key: str, min_share: float = POPULAR_SHARE
) -> DataFrame:
    """Return the values of an integer ``key`` that account for at least ``min_share`` of the rows, with their counts.

    The first pass keeps ``2 / min_share`` counters (Misra and Gries 1982) and has no false negatives, regardless of
    row order. The second pass counts only those candidates, which removes the false positives.
    """
    candidates = df.freqItems([key], min_share / 2).collect()[0][0]
    is_candidate = f"{key} IN ({', '.join(map(str, candidates)) or 'NULL'})"
    masked_keys = select_columns(df, **{key: f"IF({is_candidate}, {key}, NULL)"})
    counts, totals = checkpointed_with(
        aggregate_by(masked_keys, key, n_estimate="count(*)"),
        n="coalesce(sum(n_estimate), 0)",
    )
    heavy_hitters = counts.filter(
        f"{key} IS NOT NULL AND n_estimate >= {min_share}BD * {totals['n']}"
    )
    return with_columns(heavy_hitters, n_total=f"{totals['n']}L")
