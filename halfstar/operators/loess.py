"""Local quadratic regression with tricube weights (Cleveland 1979), for a series of any length.

Each local fit uses three quarters of all points by default, but no pairwise join is needed. Spark range-partitions the
series and compresses each range to a few locally centred moments (see ``local_fits``). The x axis is then split into
*zones*. A zone's task receives raw points only for the ranges that contain its targets or their window boundaries; all
other ranges are represented by their moments.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from halfstar.frames import with_columns, select_columns, create_small_df
from halfstar.functions.numeric import double
from halfstar.operators.local_fits import (
    compress_weighted_points,
    fit_local_regressions,
)
from halfstar.sources.workspace import (
    MaterializedResult,
    checkpoint_reliably,
    checkpointed_with,
)

CURVE_SCHEMA = "grid_no int, x double, fit double, low double, high double"
GRID_POINTS = 80
BAND_SIGMAS = 1.96

SPAN = 0.75
MIN_POINTS = 8
POINTS_PER_RANGE = 2**16

_RANGE_SCHEMA = "first double, last double, n bigint, moments binary, points binary"
_FIT_SCHEMA = (
    "grid_no int, x double, y double, fit double, variance double, leverage double"
)


class _TargetZone(NamedTuple):
    """The targets in ``[start, stop)``. Their windows start at one of ``ranks`` and need raw points from ``ranges``."""

    start: float
    stop: float
    ranks: range
    ranges: list[int]


def loess_curve(points: DataFrame, span: float = SPAN) -> DataFrame:
    """Return the LOESS fit of ``y`` on distinct ``x`` over an evenly spaced grid, with a 95% confidence band."""
    series = _checkpoint_with_stats(points.select("x", "y"))
    if series.figures["n"] < MIN_POINTS:
        return create_small_df(points.sparkSession, [], CURVE_SCHEMA)
    fits, residual_stats = checkpointed_with(
        _smooth(series, span, GRID_POINTS),
        squares="sum(IF(grid_no < 0, pow(y - fit, 2), 0))",
        freedom="sum(IF(grid_no < 0, 1 - 2 * leverage + variance, 0))",
    )
    margin = f"{double(BAND_SIGMAS)} * sqrt(variance * {double(residual_stats['squares'] / residual_stats['freedom'])})"
    return select_columns(
        fits.filter("grid_no >= 0"),
        "grid_no",
        "x",
        "fit",
        low=f"fit - {margin}",
        high=f"fit + {margin}",
    )


def loess_at_points(points: DataFrame, span: float = SPAN) -> DataFrame:
    """Add ``fit``, the smoothed value at each point's ``x``, or null if there are too few points."""
    series = _checkpoint_with_stats(points)
    if series.figures["n"] < MIN_POINTS:
        return with_columns(series.rows, fit=double(None))
    fits = select_columns(_smooth(series, span, n_places=0), "fit", _place="x")
    return series.rows.join(fits, expr("double(x) = _place")).drop("_place")


def _checkpoint_with_stats(points: DataFrame) -> MaterializedResult:
    point = "struct(double(x) AS x, y)"
    return checkpointed_with(
        points, n="count(*)", first=f"min({point})", last=f"max({point})"
    )


def _smooth(series: MaterializedResult, span: float, n_places: int) -> DataFrame:
    """Fit at ``n_places`` grid points, and at every input point with ``grid_no`` -1. Collects one row per range.

    LOESS reproduces a linear trend exactly, so the line through the first and last points is subtracted before
    smoothing and added back afterwards. This keeps rounding error from the series' overall level out of fits that
    extrapolate far beyond their points.
    """
    spark, (n, first, last) = series.rows.sparkSession, map(
        series.figures.get, ("n", "first", "last")
    )
    trend = f"({double(first.y)} + (x - {double(first.x)}) * {double((last.y - first.y) / (last.x - first.x))})"
    detrended = select_columns(series.rows, x="double(x)", y=f"y - {trend}")
    ordered = detrended.repartitionByRange(
        math.ceil(n / POINTS_PER_RANGE), "x"
    ).sortWithinPartitions("x")
    packed = checkpoint_reliably(ordered.mapInArrow(_pack_range, _RANGE_SCHEMA))
    directory = packed.drop("points").toArrow().sort_by("first")
    k = math.floor(span * n)
    zones = list(_plan_zones(directory, k))
    grid = np.linspace(first.x, last.x, n_places)
    broadcast_plan = spark.sparkContext.broadcast((directory, list(map(tuple, zones))))

    def fit_zone(zone_ranges: pa.Table) -> pa.Table:
        zone = _TargetZone(*broadcast_plan.value[1][zone_ranges["zone"][0].as_py()])
        return _fit_zone(
            zone, zone_ranges.sort_by("first"), broadcast_plan.value[0], k, grid
        )

    assignments = [
        (zone_id, directory["first"][i].as_py())
        for zone_id, zone in enumerate(zones)
        for i in zone.ranges
    ]
    ranges_by_zone = packed.join(
        broadcast(create_small_df(spark, assignments, "zone int, first double")),
        "first",
    )
    fits = (
        ranges_by_zone.repartition(len(zones), "zone")
        .groupBy("zone")
        .applyInArrow(fit_zone, _FIT_SCHEMA)
    )
    return with_columns(fits, y=f"y + {trend}", fit=f"fit + {trend}")


def _pack_range(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if parts := [
        np.column_stack([batch["x"], np.ones(len(batch)), batch["y"]])
        for batch in filter(len, batches)
    ]:
        points = np.vstack(parts)
        row = (
            points[0, 0],
            points[-1, 0],
            len(points),
            compress_weighted_points(points).tobytes(),
            points.tobytes(),
        )
        yield pa.record_batch(
            [[value] for value in row], ["first", "last", "n", "moments", "points"]
        )


def _plan_zones(directory: pa.Table, k: int) -> Iterator[_TargetZone]:
    """Split the x axis into zones, using the per-range metadata in ``directory``.

    A window of ``k`` points advances by one whenever its target passes the midpoint of two points ``k`` ranks apart.
    Between consecutive ``breakpoints`` both points stay in the same ranges, so the range bounds also bound the midpoints.
    """
    first = directory["first"].to_numpy()
    last = directory["last"].to_numpy()
    offsets = np.cumsum(np.append(0, directory["n"]))

    def find_range(ranks: np.ndarray | list[int]) -> np.ndarray:
        return np.searchsorted(offsets, ranks, "right") - 1

    breakpoints = np.unique(np.append(offsets, offsets - k).clip(0, offsets[-1] - k))
    low = find_range(breakpoints[:-1])
    high = find_range(breakpoints[:-1] + k)
    min_midpoints = (first[low] + first[high]) / 2
    max_midpoints = (last[low] + last[high]) / 2
    boundaries = np.unique(np.append(first, min_midpoints))
    for start, stop in zip(boundaries, np.append(boundaries[1:], np.inf)):
        min_rank, max_rank = (
            breakpoints[np.searchsorted(max_midpoints, start)],
            breakpoints[np.searchsorted(min_midpoints, stop)],
        )
        edge_ranges = (
            find_range([min_rank + shift, max_rank + shift]) for shift in (0, k - 1)
        )
        required = {
            i for lowest, highest in edge_ranges for i in range(lowest, highest + 1)
        }
        yield _TargetZone(
            start,
            stop,
            range(min_rank, max_rank + 1),
            sorted({*required, np.searchsorted(first, start, "right") - 1}),
        )


def _fit_zone(
    zone: _TargetZone,
    zone_ranges: pa.Table,
    directory: pa.Table,
    k: int,
    grid: np.ndarray,
) -> pa.Table:
    def deserialize(buffers: list[bytes]) -> np.ndarray:
        return np.frombuffer(b"".join(buffers)).reshape(-1, 3)

    raw_points = dict(zip(zone.ranges, zone_ranges["points"].to_pylist()))
    points = deserialize(
        [
            raw_points.get(i, moments)
            for i, moments in enumerate(directory["moments"].to_pylist())
        ]
    )
    x, _, y = deserialize(list(raw_points.values())).T
    offsets = np.cumsum(np.append(0, directory["n"]))
    ranks = np.concatenate([np.arange(offsets[i], offsets[i + 1]) for i in zone.ranges])
    lows, highs = (
        x[np.searchsorted(ranks, np.add(zone.ranks, shift))] for shift in (0, k - 1)
    )

    all_x = np.append(x, grid)
    grid_numbers = np.append(np.full(len(x), -1), np.arange(len(grid))).astype(np.int32)
    indices = np.flatnonzero((zone.start <= all_x) & (all_x < zone.stop))
    indices = indices[np.argsort(all_x[indices])]
    targets = all_x[indices]
    windows = np.searchsorted((lows[:-1] + highs[1:]) / 2, all_x[indices])
    bandwidths = np.maximum(targets - lows[windows], highs[windows] - targets)
    fits = (
        fit_local_regressions(targets, bandwidths, points)
        if len(indices)
        else np.zeros((3, 0))
    )
    columns = [
        grid_numbers[indices],
        targets,
        np.append(y, np.zeros(len(grid)))[indices],
        *fits,
    ]
    return pa.table(columns, ["grid_no", "x", "y", "fit", "variance", "leverage"])
