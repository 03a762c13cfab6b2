"""An inner join for keys that are heavily skewed on both sides (Okcan and Riedewald 2011).

Salting splits one side and replicates the other, which fails if both are large. Here each key gets a grid sized from
its row counts: a left row is replicated across one grid row, and a right row across one grid column. Each pair of
matching rows shares exactly one cell, and a key that fits in a single cell is not replicated.
"""

from pyspark.sql import DataFrame

from halfstar.frames import with_columns, select_columns, stack, aggregate_by
from halfstar.operators.lookup import Lookup, attach
from halfstar.session import get_shuffle_partitions

# Target rows per cell from each side. Exceeded once that side's grid dimension reaches its cap of several per task.
CELL_SIDE = 1000


def grid_join(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Join on ``key``, which must be the only column the inputs share. Both inputs are read more than once."""
    n_tasks = get_shuffle_partitions(left.sparkSession)
    grid_size_sql = (
        f"least(greatest(ceil(count_if({{}}) / {CELL_SIDE}), 1), {4 * n_tasks})".format
    )
    tagged_keys = stack(
        [
            select_columns(left, key, is_left="true"),
            select_columns(right, key, is_left="false"),
        ]
    )
    grid_sizes = aggregate_by(
        tagged_keys,
        key,
        _row=grid_size_sql("is_left"),
        _column=grid_size_sql("NOT is_left"),
    )
    grid_lookup = Lookup.of_query(grid_sizes.filter("_row * _column > 1"), key)
    join_keys = [key, "_row", "_column"]

    def partition_by_cell(
        df: DataFrame, hash_axis: str, replica_axis: str
    ) -> DataFrame:
        """Assign rows to cells by hash, so task retries are deterministic.

        The partition count is fixed to prevent coalescing, because cells output more rows than they read.
        """
        cell_exprs = {
            hash_axis: f"pmod(xxhash64({', '.join(df.columns)}), coalesce({hash_axis}, 1))",
            replica_axis: f"explode(sequence(0L, coalesce({replica_axis}, 1) - 1))",
        }
        return select_columns(
            attach(df, grid_lookup), *df.columns, **cell_exprs
        ).repartition(n_tasks, *join_keys)

    joined = partition_by_cell(left, "_row", "_column").join(
        partition_by_cell(right, "_column", "_row").hint("merge"), join_keys
    )
    return joined.drop("_row", "_column")
