"""Per-group prefix sums that tolerate heavily skewed groups."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from halfstar.frames import with_columns, select_columns, aggregate_by
from halfstar.llm.steps import materialise


def add_prefix_sum(
    df: DataFrame,
    group_col: str,
    order_cols: Sequence[str],
    value_expr: str,
    output_col: str,
) -> DataFrame:
    """Add the exclusive prefix sum of the integer ``value_expr`` within each group. Null keys form their own group.

    Rows are range-partitioned evenly and each partition is summed separately. Only a group's subtotals, one per
    partition, are shuffled to a single task. ``df`` is scanned twice, so it should be materialised.
    """
    partitioned_df = materialise(
        with_columns(
            df.repartitionByRange(group_col, *order_cols), _range="spark_partition_id()"
        )
    ).rows
    subtotals_df = aggregate_by(
        partitioned_df, group_col, "_range", subtotal=f"sum({value_expr})"
    )
    partition_offsets = materialise(
        select_columns(
            subtotals_df,
            _group=group_col,
            _into="_range",
            _carry=_prefix_sum_expr("subtotal", group_col, "_range"),
        )
    )
    local_sums_df = with_columns(
        partitioned_df,
        _within=_prefix_sum_expr(
            value_expr, f"{group_col}, _range", ", ".join(order_cols)
        ),
    )
    joined_df = local_sums_df.join(
        partition_offsets.lookup, expr(f"{group_col} <=> _group AND _range = _into")
    )
    return select_columns(joined_df, *df.columns, **{output_col: "_carry + _within"})


def _prefix_sum_expr(value_expr: str, partition_by: str, order_by: str) -> str:
    return f"sum({value_expr}) OVER (PARTITION BY {partition_by} ORDER BY {order_by} ROWS UNBOUNDED PRECEDING) - ({value_expr})"
