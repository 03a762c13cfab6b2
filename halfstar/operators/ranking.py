"""Ranking and row numbering without shuffling a whole table, or a whole group, into a single partition."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame

from halfstar.frames import with_columns, stack, aggregate_by
from halfstar.functions.numeric import array_literal
from halfstar.session import get_shuffle_partitions
from halfstar.sources.workspace import checkpoint_reliably

NUMBERS_PER_TASK = 50_000


def top_k(rows: DataFrame, group: str, order_by: str, k: int) -> DataFrame:
    """Return the first ``k`` rows of each group, with their 1-based rank in ``position``.

    Spark pushes the ``row_number`` limit below the shuffle, so each input task sends at most ``k`` rows per
    group.
    """
    ranked = with_columns(
        rows, position=f"row_number() OVER (PARTITION BY {group} ORDER BY {order_by})"
    )
    return ranked.filter(f"position <= {k}")


def with_running_total(
    rows: DataFrame,
    order_by: Sequence[str],
    weight: str,
    name: str,
    range_expr: str | None = None,
) -> DataFrame:
    """Add the inclusive running total of an integer ``weight``, in ascending order of the ``order_by`` columns.

    Rows are range-partitioned and each range is summed separately; only one subtotal per range is collected. If the
    distribution is known, pass ``range_expr`` to save a shuffle: a SQL expression for a small 0-based integer that is
    non-decreasing in the sort order.
    """
    if range_expr:
        with_range_id = with_columns(rows, _range=range_expr)
    else:
        with_range_id = checkpoint_reliably(
            with_columns(
                rows.repartitionByRange(*order_by), _range="spark_partition_id()"
            )
        )
    subtotals = dict(
        aggregate_by(with_range_id, "_range", subtotal=f"sum({weight})").collect()
    )
    offsets = accumulate(
        (subtotals.get(index, 0) for index in range(max(subtotals, default=0))),
        initial=0,
    )
    local_sum = f"sum({weight}) OVER (PARTITION BY _range ORDER BY {', '.join(order_by)} ROWS UNBOUNDED PRECEDING)"
    return with_columns(
        with_range_id, **{name: f"{array_literal(offsets)}[_range] + {local_sum}"}
    ).drop("_range")


def with_global_row_number(
    rows: DataFrame, order_by: Sequence[str], name: str, range_expr: str | None = None
) -> DataFrame:
    """Add a global 1-based row number, in ascending order of the ``order_by`` columns with nulls first."""
    return with_running_total(rows, order_by, "1", name, range_expr)


def explode_sequence(rows: DataFrame, last: str, name: str) -> DataFrame:
    """Repeat each row for every number from 1 to ``last``, which must be positive. Long sequences are split across tasks."""
    chunk_size = NUMBERS_PER_TASK
    short_runs = with_columns(rows.filter(f"{last} <= {chunk_size}"), _first="1L")
    long_runs = with_columns(
        rows.filter(f"{last} > {chunk_size}"),
        _first=f"explode(sequence(1L, {last}, {chunk_size}L))",
    )
    chunks = stack(
        [
            short_runs,
            long_runs.repartition(
                get_shuffle_partitions(rows.sparkSession), *long_runs.columns
            ),
        ]
    )
    sequence_expr = (
        f"explode(sequence(_first, least(_first + {chunk_size - 1}, {last})))"
    )
    return with_columns(chunks, **{name: sequence_expr}).drop("_first")
