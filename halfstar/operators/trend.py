"""Long-term linear trend of ratings and detection of anomalous weeks."""

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame

from halfstar.frames import (
    with_columns,
    measure,
    select_columns,
    create_small_df,
    aggregate_by,
)
from halfstar.functions.numeric import double
from halfstar.operators.quantiles import median
from halfstar.sources.workspace import checkpointed_with

# Scales a median absolute deviation to the standard deviation of a normal distribution.
MAD_TO_SIGMA = 1.4826
MIN_SPREAD = 1e-9
ANOMALY_THRESHOLD = 3.0


@dataclass(frozen=True)
class Trend:
    """A least-squares regression of individual ratings on calendar week, with the weekly aggregates used to fit it."""

    weeks: DataFrame
    n_ratings: int
    mean_week: float | None
    mean_rating: float | None
    slope: float | None = None
    slope_se: float | None = None

    @classmethod
    def fit(cls, ratings: DataFrame) -> "Trend":
        """Fit the trend in one pass over the ratings, using weekly count, mean and variance as sufficient statistics."""
        weekly_stats, global_stats = checkpointed_with(
            aggregate_by(
                ratings,
                "week_ts",
                n_ratings="count(*)",
                mean_rating="avg(rating)",
                spread="var_pop(rating)",
            ),
            n_weeks="count(*)",
            n="coalesce(sum(n_ratings), 0)",
            x="sum(n_ratings * double(week_ts)) / sum(n_ratings)",
            y="sum(n_ratings * mean_rating) / sum(n_ratings)",
        )
        n, slope, slope_se = global_stats["n"], None, None
        if global_stats["n_weeks"] >= 2:
            dx = f"(week_ts - {double(global_stats['x'])})"
            dy = f"(mean_rating - {double(global_stats['y'])})"
            sums = measure(
                weekly_stats,
                xx=f"sum(n_ratings * {dx} * {dx})",
                xy=f"sum(n_ratings * {dx} * {dy})",
                yy=f"sum(n_ratings * ({dy} * {dy} + spread))",
            )
            slope = sums.xy / sums.xx
            if n >= 3:
                slope_se = math.sqrt(
                    max(sums.yy - slope * sums.xy, 0) / (n - 2) / sums.xx
                )
        return cls(
            weekly_stats.drop("spread"),
            n,
            global_stats["x"],
            global_stats["y"],
            slope,
            slope_se,
        )

    def coefficients(self) -> DataFrame:
        """Return one row with the rating count, slope (stars per second), intercept at the epoch and slope standard error."""
        intercept = (
            None
            if self.slope is None
            else self.mean_rating - self.slope * self.mean_week
        )
        return create_small_df(
            self.weeks.sparkSession,
            [(self.n_ratings, self.slope, intercept, self.slope_se)],
            "n_ratings bigint, slope double, intercept double, slope_se double",
        )

    def by_week(self) -> DataFrame:
        """Return each week's rating count and mean, with the fitted value in ``trend``."""
        trend_expr = f"{double(self.mean_rating)} + {double(self.slope)} * (week_ts - {double(self.mean_week)})"
        return with_columns(self.weeks, trend=trend_expr)

    def anomalies(self, threshold: float = ANOMALY_THRESHOLD) -> DataFrame:
        """Flag anomalous weeks by scoring each residual (``gap``) with the median and MAD, which are robust to outliers."""
        residuals_df = select_columns(
            self.by_week(), *self.weeks.columns, gap="mean_rating - trend"
        )
        deviation_expr = f"(gap - {double(median(residuals_df, 'gap'))})"
        mad = median(residuals_df, f"abs{deviation_expr}") or 0
        sigma = MAD_TO_SIGMA * mad if mad >= MIN_SPREAD else None
        scored_df = with_columns(
            residuals_df, score=f"{deviation_expr} / {double(sigma)}"
        )
        return with_columns(
            scored_df, is_anomalous=f"coalesce(abs(score) > {double(threshold)}, false)"
        )
