"""Tables split into numbered partitions, so that a small update reads and rewrites only the affected partitions."""

from collections.abc import Collection
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import DataFrame

from halfstar.frames import with_columns, measure, stack
from halfstar.sources.workspace import new_scratch_path


@dataclass(frozen=True)
class _PartitionedRun:
    """Materialised rows with a ``part`` column, written as partitioned Parquet only when a subset of partitions is read."""

    rows: DataFrame
    parts: frozenset[int]
    is_filed: bool = False

    @cached_property
    def filed(self) -> DataFrame:
        if self.is_filed:
            return self.rows
        path = new_scratch_path(self.rows.sparkSession)
        _write_partitioned(self.rows, path)
        return self.rows.sparkSession.read.schema(self.rows.schema).parquet(path)


@dataclass(frozen=True)
class Parted:
    """An immutable table with the schema of ``empty``, partitioned by the SQL expression ``key`` modulo ``n_parts``.

    Each entry of ``runs`` pairs a run with its live partitions, i.e. those that have not been overwritten since.
    """

    empty: DataFrame
    key: str
    n_parts: int
    runs: tuple[tuple[_PartitionedRun, frozenset[int]], ...] = ()

    @property
    def all_parts(self) -> frozenset[int]:
        """The ids of all partitions."""
        return frozenset(range(self.n_parts))

    def parts_of(self, df: DataFrame) -> frozenset[int]:
        """Return the ids of the partitions that the rows of ``df`` belong to."""
        return frozenset(measure(self._with_part(df), parts="collect_set(part)").parts)

    def read(self, partitions: Collection[int] | None = None) -> DataFrame:
        """Read the given partitions (all by default). Partition pruning skips the files of the others."""
        dfs = [self.empty]
        for run, live_partitions in self.runs:
            if selected := (
                live_partitions
                if partitions is None
                else live_partitions.intersection(partitions)
            ):
                df = run.rows if selected == run.parts else run.filed
                dfs.append(
                    df.filter(
                        f"part IN ({', '.join(map(str, sorted(selected)))})"
                    ).drop("part")
                )
        return stack(dfs)

    def appended(self, df: DataFrame, partitions: frozenset[int]) -> "Parted":
        """Return a new table with the materialised ``df`` appended. All its rows must belong to ``partitions``."""
        return replace(
            self,
            runs=(
                *self.runs,
                (_PartitionedRun(self._with_part(df), partitions), partitions),
            ),
        )

    def replaced(self, df: DataFrame, partitions: frozenset[int]) -> "Parted":
        """Return a new table with ``partitions`` overwritten by the materialised ``df``."""
        live_runs = tuple(
            (run, live_partitions - partitions)
            for run, live_partitions in self.runs
            if live_partitions - partitions
        )
        return replace(self, runs=live_runs).appended(df, partitions)

    def save(self, df: DataFrame, path: str) -> None:
        """Write ``df`` to a new directory using this table's partitioning."""
        _write_partitioned(self._with_part(df), path)

    def loaded(self, path: str) -> "Parted":
        """Return a new table whose contents are the rows that ``save`` wrote to ``path``."""
        df = self.empty.sparkSession.read.schema(
            self._with_part(self.empty).schema
        ).parquet(path)
        return replace(
            self,
            runs=(
                (_PartitionedRun(df, self.all_parts, is_filed=True), self.all_parts),
            ),
        )

    def _with_part(self, df: DataFrame) -> DataFrame:
        return with_columns(df, part=f"int(pmod({self.key}, {self.n_parts}))")


def _write_partitioned(df: DataFrame, path: str) -> None:
    """Write Parquet partitioned by ``part``.

    Range partitioning on all bigint columns spreads a skewed partition, or even a single hot key, across tasks.
    """
    bigint_cols = [name for name, dtype in df.dtypes if dtype == "bigint"]
    df.repartitionByRange("part", *bigint_cols).write.partitionBy("part").parquet(path)
