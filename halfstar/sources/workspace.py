"""Intermediate results, kept in the shared folder named by ``spark.checkpoint.dir``.

Nothing here lives on an executor's own disk or in its memory, so losing an executor costs only its running
tasks. There are two ways to cut a lineage:

* ``checkpointed`` suits aggregates that are read back whole. It has the lower fixed cost.
* ``stored`` writes Parquet. It suits rating-level tables, which are read a few columns at a time, and loops,
  where a checkpoint would pass an ever-growing size estimate from one iteration to the next.

Both can compute aggregates of the rows in the same pass.
"""

import tempfile
from functools import lru_cache
from typing import Any, NamedTuple
from uuid import uuid4
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, Observation, SparkSession

from halfstar.frames import to_aliased_columns, select_columns, aggregate_by
from halfstar.functions.numeric import array_literal
from halfstar.session import is_local
from halfstar.sources import files

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
# IDs and timestamps compress poorly with Spark's default codec.
RATINGS_CODEC = "zstd"

_scratch_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


class MaterializedResult(NamedTuple):
    """A materialized DataFrame and the metrics observed while writing it."""

    rows: DataFrame
    figures: dict[str, Any]


def get_shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors. Only a local session may leave it unconfigured."""
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if not is_local(spark):
            raise RuntimeError(
                f"Set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
            )
        folder = tempfile.mkdtemp(prefix="halfstar-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path in the shared directory that is deleted when the application exits."""
    return (
        files.make_temporary_folder(
            spark, get_shared_folder(spark), f"scratch-{uuid4().hex}"
        )
        + "/data"
    )


def release_scratch(spark: SparkSession) -> None:
    """Delete every table written by ``materialize``. Use in long sessions once earlier results are no longer needed."""
    files.remove_temporary_folders(spark)


def drop_scratch_table(df: DataFrame) -> None:
    """Delete a Parquet table that will not be read again. No-op unless ``df`` is a scratch table this module returned."""
    if folder := _scratch_folders.pop(df, None):
        files.remove_temporary_folder(df.sparkSession, folder)


def checkpoint_reliably(rows: DataFrame) -> DataFrame:
    """Eagerly evaluate ``rows`` and return a DataFrame backed by a reliable checkpoint."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize(rows: DataFrame, codec: str | None = None) -> DataFrame:
    """Write ``rows`` to a scratch Parquet table and return a DataFrame that reads it."""
    spark = rows.sparkSession
    path = new_scratch_path(spark)
    rows.write.parquet(path, compression=codec)
    return _register_scratch_table(spark.read.schema(rows.schema).parquet(path), path)


def checkpointed_with(rows: DataFrame, /, **measures: str) -> MaterializedResult:
    """Run ``checkpoint_reliably`` and compute the aggregate ``measures`` in the same pass."""
    observation = Observation()
    return MaterializedResult(
        checkpoint_reliably(rows.observe(observation, *to_aliased_columns(**measures))),
        observation.get,
    )


def stored_with(rows: DataFrame, /, **measures: str) -> MaterializedResult:
    """Run ``materialize`` and compute the aggregate ``measures`` in the same pass."""
    observation = Observation()
    return MaterializedResult(
        materialize(rows.observe(observation, *to_aliased_columns(**measures))),
        observation.get,
    )


def materialize_bucketed_with_metrics(
    rows: DataFrame, n_buckets: int, bucket_col: str, /, **measures: str
) -> MaterializedResult:
    """Like ``stored_with``, but bucket rows already partitioned by ``bucket_col`` so later steps avoid a shuffle on it.

    The table is dropped from the session catalog as soon as it has been opened.
    """
    spark = rows.sparkSession
    table_name = f"halfstar_buckets_{uuid4().hex}"
    observation = Observation()
    observed_df = (
        rows.observe(observation, *to_aliased_columns(**measures)) if measures else rows
    )
    writer = observed_df.write.bucketBy(n_buckets, bucket_col)
    path = new_scratch_path(spark)
    writer.saveAsTable(
        table_name, format="parquet", path=path, compression=RATINGS_CODEC
    )
    try:
        return MaterializedResult(
            _register_scratch_table(spark.table(table_name), path),
            observation.get if measures else {},
        )
    finally:
        spark.sql(f"DROP TABLE {table_name}")


def bucket_key_sql(spark: SparkSession, n_buckets: int, index_sql: str) -> str:
    """Build SQL for an integer key that hashes to bucket ``index_sql`` modulo ``n_buckets``. Raw indexes would collide."""
    bucket_keys = _find_bucket_keys(spark, n_buckets)
    return f"{array_literal(bucket_keys)}[int(pmod({index_sql}, {len(bucket_keys)}))]"


def _register_scratch_table(df: DataFrame, path: str) -> DataFrame:
    _scratch_folders[df] = path.rpartition("/")[0]
    return df


@lru_cache(maxsize=16)
def _find_bucket_keys(spark: SparkSession, n_buckets: int) -> list[int]:
    candidates_df = select_columns(
        spark.range(64 * n_buckets, numPartitions=1),
        "id",
        bucket=f"pmod(hash(int(id)), {n_buckets})",
    )
    return [
        key
        for _, key in sorted(
            aggregate_by(candidates_df, "bucket", label="min(id)").collect()
        )
    ]
