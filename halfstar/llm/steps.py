"""Spark helpers shared by the corpus operators.

A *document* is a distinct pair of ``doc_id`` and text. Intermediate tables use ``DOCUMENT_KEY`` as the join key, so
null and duplicate ids never cause join fan-out. During processing, the input columns are packed into a struct named
``doc`` to avoid name collisions with the operator's own columns.
"""

from collections.abc import Callable, Iterator, Mapping
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, broadcast, col, desc, expr, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from halfstar.frames import (
    to_aliased_columns,
    select_columns,
    create_small_df,
    aggregate_by,
)
from halfstar.llm.arrays import SLICE_BYTES, slice_texts
from halfstar.operators.lookup import get_broadcast_limit, total_bytes_sql
from halfstar.session import changed_settings
from halfstar.sources import files
from halfstar.sources.workspace import stored_with

DOCUMENT_KEY = ["doc_id", "digest"]
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_WRITE_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}

Columns = Mapping[str, pa.Array | np.ndarray | list]


class Table(NamedTuple):
    """A DataFrame materialised in shared storage, with its row count and size in bytes."""

    rows: DataFrame
    n_rows: int
    n_bytes: int

    @property
    def is_small(self) -> bool:
        """Whether the table is small enough to broadcast."""
        return self.n_bytes <= get_broadcast_limit(self.rows.sparkSession)

    @property
    def lookup(self) -> DataFrame:
        """The rows as the right side of a join, broadcast if small. If keys may be skewed, use ``joins.look_up``."""
        return broadcast(self.rows) if self.is_small else self.rows

    def renamed(self, *names: str) -> "Table":
        """Return the table with its columns renamed by position."""
        return self._replace(rows=self.rows.toDF(*names))


def materialise(rows: DataFrame) -> Table:
    """Write a DataFrame to the shared scratch directory and record its row count and size.

    The write sends text to Python in small Arrow batches, and Spark cleans up the upstream shuffle files afterwards.
    """
    with changed_settings(rows.sparkSession, _WRITE_SETTINGS):
        stored_df, stats = stored_with(
            rows, n_rows="count(*)", n_bytes=total_bytes_sql(rows)
        )
    return Table(stored_df, **stats)


def save_tables(folder: str, **tables: Table) -> None:
    """Write tables and their sizes to a new folder."""
    for name, table in tables.items():
        table.rows.write.parquet(f"{folder}/{name}")
    sizes = {name: table[1:] for name, table in tables.items()}
    files.write_json(table.rows.sparkSession, f"{folder}/sizes.json", sizes)


def load_tables(spark: SparkSession, folder: str) -> dict[str, Table]:
    """Load the tables written by ``save_tables``."""
    sizes = files.read_json(spark, f"{folder}/sizes.json")
    return {
        name: Table(spark.read.parquet(f"{folder}/{name}"), *size)
        for name, size in sizes.items()
    }


def collect_most_frequent(counts: DataFrame, key: str, limit: int) -> pa.Table:
    """Collect up to ``limit`` keys in descending order of count ``n``, dropping all ties that straddle the limit.

    Only the selected keys and a histogram of counts are collected to the driver.
    """
    histogram = (
        aggregate_by(counts, "n", n_keys="count(*)").orderBy(desc("n")).take(limit + 1)
    )
    running_totals = accumulate(row.n_keys for row in histogram)
    cutoff = next(
        (row.n for row, total in zip(histogram, running_totals) if total > limit), 0
    )
    return (
        counts.where(f"n > {cutoff}")
        .toArrow()
        .sort_by([("n", "descending"), (key, "ascending")])
    )


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create an empty DataFrame that the optimiser can prune from joins and unions."""
    return create_small_df(spark, [], schema).limit(0)


def select_keyed_texts(docs: DataFrame, *extra_cols: str) -> DataFrame:
    """Select ``extra_cols``, the ``DOCUMENT_KEY`` and ``text``, replacing null text with an empty string."""
    return select_columns(
        docs,
        *extra_cols,
        doc_id="bigint(doc_id)",
        digest="xxhash64(text)",
        text="coalesce(text, '')",
    )


def beside(docs: DataFrame, annotations: DataFrame, *extra_keys: str) -> DataFrame:
    """Pack each row into a ``doc`` struct and left join ``annotations`` on the document key and ``extra_keys``."""
    conditions = [
        "xxhash64(doc.text) = digest",
        *(f"doc.{name} <=> {name}" for name in ("doc_id", *extra_keys)),
    ]
    return select_columns(docs, doc="struct(*)").join(
        annotations, expr(" AND ".join(conditions)), "left"
    )


def unpack_doc_struct(rows: DataFrame, **outputs: str) -> DataFrame:
    """Expand the ``doc`` struct into columns and append ``outputs``. An output replaces a column of the same name."""
    output_cols = dict(zip(outputs, to_aliased_columns(**outputs)))
    doc_cols = [
        output_cols.pop(name.lower(), col("doc")[name].alias(name))
        for name in rows.schema["doc"].dataType.names
    ]
    return rows.select(*doc_cols, *output_cols.values())


def annotate(
    rows: DataFrame,
    fn_factory: Callable[[], Callable[..., Columns]],
    schema: str,
    *input_exprs: str,
) -> DataFrame:
    """Add the columns in ``schema`` using an Arrow UDF. Only the values of ``input_exprs`` are sent to Python.

    ``fn_factory`` runs once per task and returns the function to apply to slices of the inputs. The first input must
    be non-null text.
    """
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def annotate_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        compute = fn_factory()
        for batch in batches:
            for row_slice in slice_texts(batch.field(0)):
                yield pa.record_batch(
                    compute(*batch[row_slice].flatten()), arrow_schema
                ).to_struct_array()

    result = arrow_udf(annotate_batches, spark_schema)(struct(*map(expr, input_exprs)))
    return rows.select("*", result.alias("_result")).select(*rows.columns, "_result.*")


def add_columns(
    rows: DataFrame,
    fn_factory: Callable[[], Callable[..., Columns]],
    schema: str,
    text_col: str,
) -> DataFrame:
    """Add columns computed from ``text_col`` with ``annotate``, treating null text as an empty string."""
    annotated = annotate(
        select_columns(rows, doc="struct(*)"),
        fn_factory,
        schema,
        f"coalesce(doc.{text_col}, '')",
    )
    return unpack_doc_struct(
        annotated, **{name: name for name in annotated.columns[1:]}
    )


def map_slices(
    rows: DataFrame,
    fn_factory: Callable[[], Callable[[pa.RecordBatch], Columns]],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Map each slice of about ``slice_bytes`` of ``text`` to any number of rows. ``fn_factory`` runs once per task."""
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = fn_factory()
        for batch in batches:
            for row_slice in slice_texts(batch["text"], slice_bytes):
                yield pa.record_batch(compute(batch[row_slice]), arrow_schema)

    return rows.mapInArrow(map_batches, spark_schema)


def take_document_keys(batch: pa.RecordBatch, rows: np.ndarray) -> dict[str, pa.Array]:
    """Return the ``DOCUMENT_KEY`` columns of a batch at the given row indices."""
    return {name: batch[name].take(rows) for name in DOCUMENT_KEY}
