"""Skew-tolerant joins on one or more keys, where a single key value may account for a third of all rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, expr
from pyspark.sql.types import NumericType

from halfstar.frames import with_columns, measure, select_columns, aggregate_by
from halfstar.llm.steps import Table
from halfstar.session import get_shuffle_partitions
from halfstar.sources.workspace import materialize

# Hot keys are split into salt buckets, sized so that this many fill an average task.
SALT_BUCKETS_PER_TASK = 8
# Hot keys are detected from a sample. Sampling affects only the partitioning, never the join result.
SAMPLE_FRACTION = 0.02


def get_hot_key_threshold(n_rows: int, spark: SparkSession) -> int:
    """Return how many of ``n_rows`` rows may share a key before it needs salting."""
    return 1 + n_rows // (SALT_BUCKETS_PER_TASK * get_shuffle_partitions(spark))


def look_up(
    df: DataFrame,
    lookup_table: Table,
    *keys: str,
    how: str = "left",
    weight: str | None = None,
) -> DataFrame:
    """Join ``df`` to a lookup table, using a broadcast join if the table is small and ``salted_join`` otherwise."""
    if lookup_table.is_small:
        return df.join(broadcast(lookup_table.rows), list(keys), how)
    return salted_join(df, lookup_table.rows, *keys, how=how, weight=weight)


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    *keys: str,
    how: str = "left",
    weight: str | None = None,
) -> DataFrame:
    """Run an inner or left shuffle join, salting each hot key across tasks in proportion to its row count.

    ``weight`` names a column of ``lookup_df`` with each key's approximate row count; ``lookup_df`` must then be
    materialised and have one row per key. Without it, ``df`` is sampled and therefore read twice. The salt is a hash
    of the join keys and numeric columns, so it is deterministic across task retries.
    """
    key_hash = f"xxhash64({', '.join(keys)})"
    if weight:
        key_counts_df = select_columns(lookup_df, _hash=key_hash, n=weight)
    else:
        key_counts_df = materialize(
            aggregate_by(
                select_columns(df, _hash=key_hash).sample(SAMPLE_FRACTION, seed=1),
                "_hash",
                n="count(*)",
            )
        )
    total_count, max_count = measure(
        key_counts_df, total="coalesce(sum(n), 0)", most="coalesce(max(n), 0)"
    )
    bucket_size = get_hot_key_threshold(total_count, df.sparkSession)
    if max_count <= bucket_size:
        return df.join(lookup_df, list(keys), how)
    # Safe to broadcast: there are fewer hot keys than salt buckets, regardless of data size.
    hot_keys_df = broadcast(
        select_columns(
            key_counts_df.filter(f"n > {bucket_size}"),
            "_hash",
            _ways=f"ceil(n / {bucket_size})",
        )
    )

    def add_salt(side_df: DataFrame, salt_expr: str) -> DataFrame:
        return with_columns(
            side_df.join(hot_keys_df, expr(f"_hash = {key_hash}"), "left"),
            _salt=salt_expr,
        ).drop("_hash", "_ways")

    numeric_columns = [
        f"`{field.name}`"
        for field in df.schema
        if isinstance(field.dataType, NumericType)
    ]
    salted_df = add_salt(
        df,
        f"pmod(xxhash64({', '.join([*keys, *numeric_columns])}), coalesce(_ways, 1))",
    )
    replicated_df = add_salt(lookup_df, "explode(sequence(0L, coalesce(_ways, 1) - 1))")
    return salted_df.join(replicated_df, [*keys, "_salt"], how).drop("_salt")
