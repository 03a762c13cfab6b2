"""DataFrame helpers that take columns as SQL expression strings."""

from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType


def to_aliased_columns(**expressions: str) -> list[Column]:
    """Convert ``name=expression`` pairs to aliased columns."""
    return [expr(f"{sql} AS `{name}`") for name, sql in expressions.items()]


def with_columns(rows: DataFrame, /, **columns: str) -> DataFrame:
    """Add or replace columns."""
    return rows.withColumns({name: expr(sql) for name, sql in columns.items()})


def select_columns(rows: DataFrame, /, *kept: str, **columns: str) -> DataFrame:
    """Select the ``kept`` columns, followed by the computed ``columns``."""
    return rows.selectExpr(
        *kept, *(f"{sql} AS `{name}`" for name, sql in columns.items())
    )


def aggregate_by(rows: DataFrame, /, *keys: str, **aggregations: str) -> DataFrame:
    """Group by ``keys`` and compute the named ``aggregations``."""
    return rows.groupBy(*keys).agg(*to_aliased_columns(**aggregations))


def measure(rows: DataFrame, /, **aggregations: str) -> Row:
    """Run a global aggregation and collect its single result row."""
    return select_columns(rows, **aggregations).collect()[0]


def stack(frames: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), frames)


def create_small_df(
    spark: SparkSession, records: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few records, such as one score per model. A single partition preserves their order."""
    struct = StructType.fromDDL(schema)
    records = list(records)
    columns = {
        name: [record[index] for record in records]
        for index, name in enumerate(struct.names)
    }
    return spark.createDataFrame(pa.table(columns), struct).coalesce(1)


def count_rows(**frames: DataFrame) -> dict[str, int]:
    """Return the row count of each named DataFrame, using a single Spark query."""
    counts = stack(
        select_columns(df, name=f"'{name}'", n="count(*)")
        for name, df in frames.items()
    )
    return dict(counts.collect())
