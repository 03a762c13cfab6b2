"""Bucketed ratings for repeated co-located joins with user and movie tables of any size.

``attach`` shuffles all ratings for every table that is too large to broadcast. An iterative fit instead partitions
them once, by user, into the blocks of a bucketed table. Per-user aggregations then need no shuffle, and each block
receives only the lookup rows that its ratings reference.
"""

import math
from contextlib import AbstractContextManager
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from halfstar.frames import with_columns
from halfstar.operators.lookup import (
    Lookup,
    attach,
    get_broadcast_limit,
    hot_key_hashes,
    left_join,
    total_bytes_sql,
)
from halfstar.session import SHUFFLE_CLEANUP_SETTINGS, changed_settings
from halfstar.sources.workspace import (
    MaterializedResult,
    bucket_key_sql,
    materialize_bucketed_with_metrics,
    materialize,
    stored_with,
)

BLOCK_COLUMN = "_block"
RATINGS_PER_BLOCK = 2_000_000
# Use a shuffled hash join up to this lookup size per task. Above it, use a sort-merge join, which can spill to disk.
MAX_HASH_TABLE_BYTES = 192 * 2**20

_USER_KEY = "user_id"
_MIN_ROW_BYTES = 32
_COLOCATED_JOIN_CONF = {
    # Lets a join on block and key reuse a partitioning by block alone.
    "spark.sql.requireAllClusterKeysForCoPartition": "false",
    # Otherwise a task that copies blocks would read many buckets at once, and spill while re-sorting them by bucket.
    "spark.sql.sources.bucketing.autoBucketedScan.enabled": "false",
    **SHUFFLE_CLEANUP_SETTINGS,
}


def exceeds_broadcast_limit(spark: SparkSession, n_ratings: int) -> bool:
    """Return whether a table with just one number per rating would be too large to broadcast."""
    return n_ratings * _MIN_ROW_BYTES > get_broadcast_limit(spark)


class Blocks:
    """Ratings in ``rows``, bucketed by user. If ``n_blocks`` is 0, methods fall back to unbucketed operations."""

    def __init__(
        self, rows: DataFrame, n_blocks: int = 0, has_whole_users: bool = False
    ) -> None:
        self.rows = rows
        self.n_blocks = n_blocks
        self.has_whole_users = has_whole_users
        self._routes: dict[str, MaterializedResult] = {}

    @classmethod
    def of(
        cls,
        ratings: DataFrame,
        *columns: str,
        n_rows: int | None = None,
        block_size: int = RATINGS_PER_BLOCK,
    ) -> "Blocks":
        """Select ``columns`` (all by default) and bucket them by user if ``exceeds_broadcast_limit`` is true.

        Hot users, whose ratings would overload a task, are salted across all blocks.
        """
        spark = ratings.sparkSession
        columns = columns or ratings.columns
        n_rows = ratings.count() if n_rows is None else n_rows
        if not exceeds_broadcast_limit(spark, n_rows):
            return cls(ratings.select(*columns))
        n_cores = spark.sparkContext.defaultParallelism
        n_blocks = n_cores * math.ceil(n_rows / block_size / n_cores)
        partition_key = _USER_KEY
        if hot_hashes := hot_key_hashes(ratings, _USER_KEY):
            id_columns_sql = ", ".join(
                name for name in ratings.columns if name.endswith("_id")
            )
            partition_key = f"IF(xxhash64({_USER_KEY}) IN ({', '.join(map(str, hot_hashes))}), xxhash64({id_columns_sql}), {_USER_KEY})"
        blocks = cls(ratings, n_blocks, has_whole_users=not hot_hashes)
        blocks.rows = blocks.store(
            blocks.deal(ratings, partition_key).select(*columns, BLOCK_COLUMN)
        ).rows
        return blocks

    @property
    def columns(self) -> list[str]:
        """A list containing the block column, or an empty list if the ratings are not bucketed."""
        return [BLOCK_COLUMN] if self.n_blocks else []

    def holding(self, rows: DataFrame) -> "Blocks":
        """Return ``Blocks`` with the same bucketing for ``rows``, which must already be partitioned to match."""
        return Blocks(rows, self.n_blocks, self.has_whole_users)

    def grouping(self, key: str) -> list[str]:
        """Return the grouping columns that give one row per ``key``, avoiding a shuffle where possible."""
        return (
            [key, BLOCK_COLUMN] if key == _USER_KEY and self.has_whole_users else [key]
        )

    def in_place(self) -> AbstractContextManager[None]:
        """Return a context in which actions preserve the bucketing and clean up their shuffle files on completion."""
        return changed_settings(
            self.rows.sparkSession, _COLOCATED_JOIN_CONF if self.n_blocks else {}
        )

    def deal(self, rows: DataFrame, partition_key: str) -> DataFrame:
        """Repartition rows into blocks, hashing the SQL expression ``partition_key`` the same way as a user id."""
        if not self.n_blocks:
            return rows
        block_sql = bucket_key_sql(
            rows.sparkSession, self.n_blocks, f"xxhash64(bigint({partition_key}))"
        )
        return with_columns(rows, **{BLOCK_COLUMN: block_sql}).repartition(
            self.n_blocks, BLOCK_COLUMN
        )

    def store(self, rows: DataFrame, /, **aggregates: str) -> MaterializedResult:
        """Materialize rows and compute metrics like ``stored_with``, preserving any bucketing by block."""
        with self.in_place():
            if BLOCK_COLUMN in rows.columns:
                return materialize_bucketed_with_metrics(
                    rows, self.n_blocks, BLOCK_COLUMN, **aggregates
                )
            return (
                stored_with(rows, **aggregates)
                if aggregates
                else MaterializedResult(materialize(rows), {})
            )

    def lookup(self, rows: DataFrame, key: str) -> Lookup:
        """Materialize a table with one row per ``grouping(key)`` and return it as a ``Lookup`` with a measured size."""
        rows, metrics = self.store(rows, n_bytes=total_bytes_sql(rows))
        return Lookup(rows, key, metrics["n_bytes"])

    def share_out(self, lookup: Lookup) -> Lookup:
        """Co-partition a non-broadcast lookup with the blocks and materialize it for reuse across joins."""
        if (
            not self.n_blocks
            or not self._travels_in_shares(lookup)
            or BLOCK_COLUMN in lookup.rows.columns
        ):
            return lookup
        return replace(
            self.lookup(self._shares(lookup).rows, lookup.key),
            match_null=lookup.match_null,
        )

    def attach(self, rows: DataFrame, *lookups: Lookup) -> DataFrame:
        """Left join lookups onto any subset of these ratings like ``attach``, using co-located joins where needed."""
        if BLOCK_COLUMN not in rows.columns:
            return attach(rows, *lookups)
        for lookup in lookups:
            if self._travels_in_shares(lookup):
                colocated = self._shares(lookup)
                strategy = (
                    "shuffle_hash"
                    if colocated.n_bytes <= MAX_HASH_TABLE_BYTES * self.n_blocks
                    else "merge"
                )
                rows = left_join(
                    rows,
                    colocated.rows.hint(strategy),
                    [lookup.key, BLOCK_COLUMN],
                    lookup.match_null,
                )
        return attach(
            rows, *(lookup for lookup in lookups if not self._travels_in_shares(lookup))
        )

    @staticmethod
    def _travels_in_shares(lookup: Lookup) -> bool:
        return BLOCK_COLUMN in lookup.rows.columns or not lookup.is_broadcast

    def _shares(self, lookup: Lookup) -> Lookup:
        """Replicate each lookup row to every block that contains its join key."""
        key = lookup.key
        if BLOCK_COLUMN in lookup.rows.columns:
            return lookup
        if BLOCK_COLUMN in self.grouping(key):
            return replace(lookup, rows=self.deal(lookup.rows, key))
        if key not in self._routes:
            replication_factor_sql = (
                f"count(*) / greatest(approx_count_distinct({key}), 1)"
            )
            self._routes[key] = stored_with(
                self.rows.select(key, BLOCK_COLUMN).distinct(),
                n_copies=replication_factor_sql,
            )
        routing_table, metrics = self._routes[key]
        replicated = left_join(
            routing_table, lookup.rows, [key], lookup.match_null
        ).repartition(self.n_blocks, BLOCK_COLUMN)
        return Lookup(replicated, key, math.ceil(lookup.n_bytes * metrics["n_copies"]))


def to_global_lookup(lookup: Lookup) -> Lookup:
    """Drop the block column from a ``Blocks.lookup`` result so that it can be joined to any DataFrame."""
    return replace(lookup, rows=lookup.rows.drop(BLOCK_COLUMN))
