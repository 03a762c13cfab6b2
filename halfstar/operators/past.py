"""Point-in-time counts and sums over earlier rows, robust to heavy skew on a single key or timestamp."""

from collections.abc import Iterator
from itertools import groupby

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import broadcast

from halfstar.frames import with_columns, select_columns, create_small_df, aggregate_by
from halfstar.session import get_shuffle_partitions
from halfstar.sources.workspace import bucket_key_sql, materialize_bucketed_with_metrics

_CARRY_SCHEMA = "_range int, carry struct<key: bigint, ts: bigint, n: array<bigint>, total: array<double>>"
_RANGE_WINDOW_SPEC = "PARTITION BY _key, _bucket, _range ORDER BY ts, rating_id"


def with_prior_totals(
    df: DataFrame, key: str, value: str, count_column: str, total_column: str
) -> DataFrame:
    """Add the row count and the sum of ``value`` over rows with the same integer ``key`` and an earlier ``ts``.

    Rows are range-partitioned evenly, splitting a key or a timestamp if necessary, and summed within each range. Only
    a range's last key can continue into the next, so at most two subtotals per range are collected. Nothing is ever
    subtracted from a sum, so a later row cannot affect an earlier row's result even through rounding.
    """
    n_ranges = get_shuffle_partitions(df.sparkSession)
    key_exprs = {"_key": f"bigint({key})"}
    partitioned = (
        with_columns(df, **key_exprs)
        .repartitionByRange("_key", "ts", "rating_id")
        .drop("_key")
    )
    with_range_id = with_columns(partitioned, _range="spark_partition_id()")
    bucketed = with_columns(
        with_range_id, _bucket=bucket_key_sql(df.sparkSession, n_ranges, "_range")
    )
    stored = with_columns(
        materialize_bucketed_with_metrics(bucketed, n_ranges, "_bucket").rows,
        **key_exprs,
        _value=value,
    )
    range_ends = broadcast(aggregate_by(stored, "_range", last="max(struct(_key, ts))"))
    last_key_rows = with_columns(
        stored.join(range_ends, "_range").filter("_key = last._key"),
        is_last_second="ts = last.ts",
    )
    subtotals = aggregate_by(
        last_key_rows,
        "_range",
        "is_last_second",
        "_key",
        ts="max(ts)",
        n="count(*)",
        total="sum(_value)",
    )
    carries = create_small_df(
        df.sparkSession, _compute_carries(sorted(subtotals.collect())), _CARRY_SCHEMA
    )

    preceding = (
        f"OVER ({_RANGE_WINDOW_SPEC} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    )
    sums = f"struct(count(*) {preceding} AS n, coalesce(sum(_value) {preceding}, 0) AS total)"
    sums_at_new_ts = with_columns(
        stored, _sums=f"IF(ts <=> lag(ts) OVER ({_RANGE_WINDOW_SPEC}), NULL, {sums})"
    )
    forward_filled = with_columns(
        sums_at_new_ts,
        _sums=f"last(_sums, true) OVER ({_RANGE_WINDOW_SPEC} ROWS UNBOUNDED PRECEDING)",
    )
    add_carry_sql = (
        "_sums.{0} + IF(_key = carry.key, carry.{0}[int(ts > carry.ts)], 0)".format
    )
    joined = forward_filled.join(broadcast(carries), "_range")
    return select_columns(
        joined,
        *df.columns,
        **{count_column: add_carry_sql("n"), total_column: add_carry_sql("total")},
    )


def _compute_carries(subtotals: list[Row]) -> Iterator[tuple[int, dict]]:
    """Yield each range's carry-in: the previous range's last key and ``ts``, with totals excluding and including that ``ts``."""
    key = 0
    ts = 0
    exclusive = (0, 0.0)
    inclusive = (0, 0.0)
    for range_id, range_subtotals in groupby(subtotals, lambda row: row["_range"]):
        yield range_id, {
            "key": key,
            "ts": ts,
            "n": [exclusive[0], inclusive[0]],
            "total": [exclusive[1], inclusive[1]],
        }
        for row in range_subtotals:
            if row["_key"] != key:
                exclusive = inclusive = (0, 0.0)
            elif row.ts != ts:
                exclusive = inclusive
            key = row["_key"]
            ts = row.ts
            inclusive = (inclusive[0] + row.n, inclusive[1] + row.total)
