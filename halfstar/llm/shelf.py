"""Bucketed document storage for joining per-document tables of any size without reshuffling the text.

Every join with a table too large to broadcast would otherwise shuffle all texts. ``Shelf`` shuffles them once, into
a bucketed Parquet table in the shared scratch directory, so later joins shuffle only the other side.
"""

from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import DataFrame

from halfstar.frames import with_columns, select_columns
from halfstar.llm.steps import Table
from halfstar.session import get_shuffle_partitions
from halfstar.sources.workspace import new_scratch_path

# Maximum build-side size per task for a shuffled hash join. Larger tables use a sort-merge join, which can spill.
HASH_JOIN_MAX_BYTES = 32 * 2**20

# Spark uses buckets only for plain (not null-safe) equality, so the id is split into two non-null columns.
_ID_KEY_COLUMNS = {
    "_has_id": "doc_id IS NOT NULL",
    "_id": "coalesce(bigint(doc_id), 0)",
}
_BUCKET_KEY = [*_ID_KEY_COLUMNS, "digest"]


@dataclass(frozen=True)
class Shelf:
    """Input rows packed into a ``doc`` struct and bucketed by document key."""

    rows: DataFrame
    n_buckets: int

    @classmethod
    def of(cls, docs: DataFrame) -> "Shelf":
        """Write ``docs`` to a bucketed table. Its session catalogue entry is dropped once the table has been opened."""
        spark = docs.sparkSession
        table_name = f"halfstar_shelf_{uuid4().hex}"
        n_buckets = min(
            get_shuffle_partitions(spark),
            int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets")),
        )
        keyed = select_columns(
            docs, doc="struct(*)", digest="xxhash64(text)", **_ID_KEY_COLUMNS
        )
        writer = keyed.repartition(n_buckets, *_BUCKET_KEY).write.bucketBy(
            n_buckets, *_BUCKET_KEY
        )
        writer.saveAsTable(table_name, format="parquet", path=new_scratch_path(spark))
        try:
            return cls(spark.table(table_name), n_buckets)
        finally:
            spark.sql(f"DROP TABLE {table_name}")

    def beside(self, annotations: Table) -> DataFrame:
        """Left join ``annotations`` on the document key, returning ``doc``, ``digest`` and the annotation columns."""
        strategy = (
            "shuffle_hash"
            if annotations.n_bytes <= HASH_JOIN_MAX_BYTES * self.n_buckets
            else "merge"
        )
        repartitioned = with_columns(annotations.rows, **_ID_KEY_COLUMNS).repartition(
            self.n_buckets, *_BUCKET_KEY
        )
        return self.rows.join(repartitioned.hint(strategy), _BUCKET_KEY, "left").drop(
            *_ID_KEY_COLUMNS
        )
