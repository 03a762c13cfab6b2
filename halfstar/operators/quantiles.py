"""Exact, linearly interpolated quantiles for datasets of any size."""

import math
from collections.abc import Sequence
from fractions import Fraction
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import DataFrame

from halfstar.frames import measure, select_columns, aggregate_by
from halfstar.operators.ranking import with_running_total

MAX_COLLECTED_VALUES = 10_000


class Quantile(NamedTuple):
    """A value in a distribution, and the number of rows at or below it."""

    value: float
    n_at_most: int


def exact_quantiles(
    rows: DataFrame, value: str, probabilities: Sequence[float]
) -> list[Quantile]:
    """Return one quantile of the expression ``value`` per probability, or an empty list if every value is null.

    Rows are first counted per distinct value. For low-cardinality values, such as star ratings and group sizes, the
    counts are collected. Otherwise Spark ranks them, and only the values adjacent to each quantile are collected.
    """
    counts = aggregate_by(
        select_columns(rows, value=value).filter("value IS NOT NULL"),
        "value",
        n="count(*)",
    )
    collected = sorted(counts.take(MAX_COLLECTED_VALUES + 1))
    if not collected:
        return []
    if len(collected) <= MAX_COLLECTED_VALUES:
        steps = list(
            map(
                Quantile,
                (row.value for row in collected),
                accumulate(row.n for row in collected),
            )
        )
        ranks = _quantile_ranks(probabilities, steps[-1].n_at_most)
    else:
        ranked = with_running_total(counts, ["value"], "n", "n_at_most")
        ranks = _quantile_ranks(probabilities, measure(ranked, total="sum(n)").total)
        is_adjacent = " OR ".join(
            f"n_at_most >= {math.floor(r)} AND n_at_most - n < {math.ceil(r)}"
            for r in ranks
        )
        steps = sorted(
            Quantile(row.value, row.n_at_most)
            for row in ranked.filter(is_adjacent).collect()
        )
    return [_interpolate(steps, rank) for rank in ranks]


def median(rows: DataFrame, value: str) -> float | None:
    """Return the exact median, averaging the two middle values when the count is even."""
    quantiles = exact_quantiles(rows, value, [0.5])
    return quantiles[0].value if quantiles else None


def _quantile_ranks(probabilities: Sequence[float], n_rows: int) -> list[Fraction]:
    """Return the 1-based rank of each quantile, as a ``Fraction`` so that integer ranks stay exact."""
    return [
        1 + Fraction(str(probability)) * (n_rows - 1) for probability in probabilities
    ]


def _interpolate(steps: list[Quantile], rank: Fraction) -> Quantile:
    lower = next(step for step in steps if step.n_at_most >= math.floor(rank))
    upper = next(step for step in steps if step.n_at_most >= math.ceil(rank))
    value = lower.value + float(rank % 1) * (upper.value - lower.value)
    return Quantile(value, upper.n_at_most if value >= upper.value else lower.n_at_most)
