"""Many-to-one left joins against lookup tables, for any table size or key skew.

Catalogues and effect tables grow with the data, so none is assumed small enough to broadcast. A ``Lookup`` records
its measured size. ``attach`` uses a broadcast join if that is within the limit, and otherwise a shuffle join that
salts the hot keys.
"""

from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import partial
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, desc, expr
from pyspark.sql.types import ArrayType, DataType, MapType, StringType, StructType

from halfstar.frames import with_columns, measure, select_columns
from halfstar.session import map_concurrently, get_shuffle_partitions
from halfstar.sources.workspace import checkpointed_with

BROADCAST_LIMIT_CONF_KEY = "spark.halfstar.broadcastBytes"
DEFAULT_BROADCAST_LIMIT = 64 * 2**20

# Hot keys are detected from a sample. This affects only partitioning, never the join result.
HOT_KEY_SAMPLE_FRACTION = 0.01

# Per-task lookup size limit for a shuffle hash join. Larger lookups use a sort-merge join, which can spill to disk.
MAX_HASH_TABLE_BYTES = 32 * 2**20

_WORD_BYTES = 8
_hot_key_cache: WeakKeyDictionary[DataFrame, dict[str, list[int]]] = WeakKeyDictionary()


@dataclass(frozen=True)
class Lookup:
    """A table with at most one row per ``key``, and its uncompressed size.

    With ``match_null``, the join uses null-safe equality. If ``hot_hashes`` is not set, the keys to salt are
    detected from the DataFrame that the table is joined to.
    """

    rows: DataFrame
    key: str
    n_bytes: int
    match_null: bool = False
    hot_hashes: list[int] | None = None

    @classmethod
    def of_table(cls, rows: DataFrame, key: str) -> "Lookup":
        """Build a lookup from rows that are cheap to rescan for their size, such as a stored table."""
        return cls(rows, key, measure(rows, n_bytes=total_bytes_sql(rows)).n_bytes)

    @classmethod
    def of_query(cls, rows: DataFrame, key: str) -> "Lookup":
        """Build a lookup by checkpointing the rows and measuring their size in the same pass."""
        rows, metrics = checkpointed_with(rows, n_bytes=total_bytes_sql(rows))
        return cls(rows, key, metrics["n_bytes"])

    @property
    def is_empty(self) -> bool:
        """Whether the table has no rows."""
        return self.n_bytes == 0

    @property
    def is_broadcast(self) -> bool:
        """Whether the table is small enough to broadcast."""
        return self.n_bytes <= get_broadcast_limit(self.rows.sparkSession)

    def giving(self, **columns: str) -> "Lookup":
        """Return a copy with new value columns. The size is not remeasured, so they must be no wider than before."""
        return replace(self, rows=select_columns(self.rows, self.key, **columns))

    def on(self, key: str) -> "Lookup":
        """Return a copy with the join key renamed to ``key``."""
        return replace(self, rows=self.rows.withColumnRenamed(self.key, key), key=key)

    def skewed_like(self, rows: DataFrame) -> "Lookup":
        """Detect hot keys from ``rows`` that are cheap to read, to avoid computing an expensive input for a sample."""
        return (
            self
            if self.is_broadcast
            else replace(
                self, hot_hashes=_get_cached_hot_keys(rows, {self.key})[self.key]
            )
        )

    def skewed_by(self, count_column: str) -> "Lookup":
        """Detect hot keys from a column of per-key row counts. Needed for streams, which cannot be sampled."""
        counts = select_columns(
            self.rows, key_hash=f"xxhash64({self.key})", n=count_column
        )
        return (
            self
            if self.is_broadcast
            else replace(self, hot_hashes=_select_hot_keys(counts))
        )


def attach(rows: DataFrame, *lookups: Lookup) -> DataFrame:
    """Left join each lookup to ``rows``. Its value columns are null where the key has no match."""
    hot_keys = _get_cached_hot_keys(
        rows,
        {
            lookup.key
            for lookup in lookups
            if not lookup.is_broadcast and lookup.hot_hashes is None
        },
    )
    joined = rows
    for lookup in lookups:
        if lookup.is_broadcast:
            joined = left_join(
                joined, broadcast(lookup.rows), [lookup.key], lookup.match_null
            )
        else:
            hot_hashes = (
                hot_keys[lookup.key] if lookup.hot_hashes is None else lookup.hot_hashes
            )
            joined = _salted_join(joined, lookup, hot_hashes, rows.columns)
    return joined


def semi_join_filter(keys_df: DataFrame, key: str) -> Callable[[DataFrame], DataFrame]:
    """Return a semi join filter for rows whose ``key`` is in ``keys_df``. It handles size and skew like ``attach``."""
    key_lookup = Lookup.of_query(
        select_columns(keys_df, key, _wanted="true").distinct(), key
    )
    return lambda rows: attach(rows, key_lookup).filter("_wanted").select(rows.columns)


def get_broadcast_limit(spark: SparkSession) -> int:
    """Return the maximum size in bytes of a broadcast lookup, or zero if Spark's automatic broadcasts are disabled."""
    if spark.conf.get("spark.sql.autoBroadcastJoinThreshold").startswith("-"):
        return 0
    return int(spark.conf.get(BROADCAST_LIMIT_CONF_KEY, str(DEFAULT_BROADCAST_LIMIT)))


def total_bytes_sql(rows: DataFrame) -> str:
    """Return a SQL aggregate for the total size of the rows in Spark's uncompressed row format."""
    size_exprs = [str(_fixed_width_bytes(rows.schema))]
    for field in rows.schema:
        match field.dataType:
            case StringType():
                size_exprs.append(f"coalesce(octet_length({field.name}), 0)")
            case ArrayType(elementType=element_type):
                size_exprs.append(
                    f"{_fixed_width_bytes(element_type)}L * greatest(size({field.name}), 0)"
                )
            case MapType(valueType=value_type):
                size_exprs.append(
                    f"{_WORD_BYTES + _fixed_width_bytes(value_type)}L * greatest(size({field.name}), 0)"
                )
    return f"coalesce(sum({' + '.join(size_exprs)}), 0)"


def hot_key_hashes(rows: DataFrame, key: str) -> list[int]:
    """Return the hashes of the keys that would fill more than half of an average shuffle partition."""
    return _select_hot_keys(
        select_columns(rows, key_hash=f"xxhash64({key})", n="1").sample(
            HOT_KEY_SAMPLE_FRACTION, seed=1
        )
    )


def _select_hot_keys(counts: DataFrame) -> list[int]:
    """Return the key hashes whose count exceeds half of an average partition.

    There are fewer than two such keys per partition, so collecting that many of the top keys finds them all.
    """
    max_hot_keys = 2 * get_shuffle_partitions(counts.sparkSession)
    top_counts = dict(
        counts.rollup("key_hash")
        .agg(F.sum("n").alias("n"))
        .orderBy(desc("n"))
        .take(max_hot_keys + 1)
    )
    threshold = top_counts.pop(None, 0) / max_hot_keys
    return sorted(
        key_hash for key_hash, count in top_counts.items() if count > threshold
    )


def _get_cached_hot_keys(rows: DataFrame, keys: set[str]) -> dict[str, list[int]]:
    """Return ``hot_key_hashes`` for several columns, cached because model fits join the same DataFrame repeatedly."""
    cached = _hot_key_cache.setdefault(rows, {})
    missing = sorted(keys - cached.keys())
    cached.update(
        zip(
            missing,
            map_concurrently(rows.sparkSession, partial(hot_key_hashes, rows), missing),
        )
    )
    return cached


def _salted_join(
    rows: DataFrame, lookup: Lookup, hot_hashes: list[int], source_columns: list[str]
) -> DataFrame:
    """Spread each hot key's rows across all tasks by salting, and replicate its lookup row for every salt value.

    The salt is a hash of the row's ids rather than a random number, so task retries are deterministic. Only
    ``source_columns`` are hashed: columns added by earlier lookups are derived from them, and may be unhashable maps.
    """
    n_tasks = get_shuffle_partitions(rows.sparkSession)
    # Spark may coalesce small partitions, down to one per core.
    min_tasks = min(n_tasks, rows.sparkSession.sparkContext.defaultParallelism)
    use_hash_join = (
        not rows.isStreaming and lookup.n_bytes <= MAX_HASH_TABLE_BYTES * min_tasks
    )
    table = lookup.rows.hint("shuffle_hash") if use_hash_join else lookup.rows
    if not hot_hashes:
        return left_join(rows, table, [lookup.key], lookup.match_null)
    n_salts = 4 * n_tasks
    is_hot = f"xxhash64({lookup.key}) IN ({', '.join(map(str, hot_hashes))})"
    salt_columns = [
        name for name in source_columns if name.endswith("_id") and name != lookup.key
    ] or source_columns
    salted = with_columns(
        rows,
        _salt=f"IF({is_hot}, int(pmod(xxhash64({', '.join(salt_columns)}), {n_salts})), 0)",
    )
    replicated = with_columns(
        table, _salt=f"explode(sequence(0, IF({is_hot}, {n_salts - 1}, 0)))"
    )
    return left_join(salted, replicated, [lookup.key, "_salt"], lookup.match_null).drop(
        "_salt"
    )


def left_join(
    rows: DataFrame, table: DataFrame, keys: list[str], match_null: bool
) -> DataFrame:
    """Left join on ``keys``. With ``match_null``, the first key is compared with null-safe equality."""
    if not match_null:
        return rows.join(table, keys, "left")
    aliases = {key: f"_matched_{key}" for key in keys}
    condition = " AND ".join(
        f"{key} {'<=>' if key == keys[0] else '='} {alias}"
        for key, alias in aliases.items()
    )
    return rows.join(table.withColumnsRenamed(aliases), expr(condition), "left").drop(
        *aliases.values()
    )


def _fixed_width_bytes(data_type: DataType) -> int:
    """Return the size in bytes of a value of this type, excluding variable-length content."""
    if isinstance(data_type, StructType):
        return 2 * _WORD_BYTES + sum(
            _fixed_width_bytes(field.dataType) for field in data_type
        )
    if isinstance(data_type, ArrayType | MapType):
        return 6 * _WORD_BYTES
    return _WORD_BYTES
