"""Prediction intervals using split conformal prediction (Vovk, Gammerman and Shafer 2005).

Errors are larger for users with few ratings, so margins are calibrated per *band*: the user's training rating count
rounded down to a power of two, or 0 for unseen users.
"""

import math
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from halfstar.frames import with_columns, select_columns, aggregate_by
from halfstar.functions.numeric import double, map_literal, floor_power_of_two
from halfstar.models.additive import AdditiveModel
from halfstar.models.effects import USER
from halfstar.operators.ranking import with_global_row_number
from halfstar.sources import files
from halfstar.sources.workspace import materialize

TARGET_COVERAGE = Fraction(9, 10)
# Sentinel for all bands combined.
POOLED_BAND = -1

_SUPPORT_BAND = f"coalesce({floor_power_of_two(USER.support)}, 0L)"


class IntervalMargin(NamedTuple):
    """Calibration sample count and interval half-width. ``size`` is None if ``n`` is too small for the coverage."""

    n: int
    size: float | None


@dataclass(frozen=True)
class IntervalModel:
    """An additive model with an interval margin for each band, plus a pooled margin under ``POOLED_BAND``."""

    model: AdditiveModel
    margins: dict[int, IntervalMargin]

    @classmethod
    def calibrate(
        cls,
        model: AdditiveModel,
        holdout_df: DataFrame,
        coverage: Fraction = TARGET_COVERAGE,
    ) -> "IntervalModel":
        """Set each band's margin to the value at rank ``ceil(coverage * (n + 1))`` among its n absolute errors.

        Ranking is range-partitioned, so it scales to bands of any size. Only counts and margins are collected.
        """
        if not 0 < coverage < 1:
            raise ValueError(f"The coverage must lie between 0 and 1, not {coverage}")
        scored = model.predict_with_fallback(holdout_df)
        bands = f"explode(array({POOLED_BAND}L, {_SUPPORT_BAND}))"
        errors = materialize(
            select_columns(
                scored, "rating_id", band=bands, error="abs(prediction - rating)"
            )
        )
        counts = {POOLED_BAND: 0} | dict(
            sorted(aggregate_by(errors, "band", n="count(*)").collect())
        )
        ranks = ((math.ceil(coverage * (n + 1)), n) for n in counts.values())
        row_numbers = [
            offset + rank
            for offset, (rank, n) in zip(accumulate(counts.values(), initial=0), ranks)
            if rank <= n
        ]
        ranked = with_global_row_number(errors, ["band", "error", "rating_id"], "place")
        half_widths = dict(
            ranked.filter(ranked.place.isin(row_numbers))
            .select("band", "error")
            .collect()
        )
        return cls(
            model,
            {
                band: IntervalMargin(n, half_widths.get(band))
                for band, n in counts.items()
            },
        )

    def predict(self, df: DataFrame) -> DataFrame:
        """Add ``band, n_calibration, prediction, low, high``. Bands without a margin use the pooled one, if any."""
        counts = map_literal(
            {f"{band}L": f"{margin.n}L" for band, margin in self.margins.items()}
        )
        half_widths = map_literal(
            {f"{band}L": double(margin.size) for band, margin in self.margins.items()}
        )
        margin = (
            f"coalesce({half_widths}[band], {double(self.margins[POOLED_BAND].size)})"
        )
        return select_columns(
            with_columns(self.model.predict_with_fallback(df), band=_SUPPORT_BAND),
            *df.columns,
            "band",
            n_calibration=f"coalesce({counts}[band], 0)",
            prediction="prediction",
            low=f"prediction - {margin}",
            high=f"prediction + {margin}",
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model and its margins to a new directory, which can also be loaded as an ``AdditiveModel``."""
        self.model.save(spark, path)
        files.write_json(
            spark,
            f"{path}/margins.json",
            {band: margin._asdict() for band, margin in self.margins.items()},
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "IntervalModel":
        """Load a saved model."""
        margins = files.read_json(spark, f"{path}/margins.json")
        return cls(
            AdditiveModel.load(spark, path),
            {int(band): IntervalMargin(**fields) for band, fields in margins.items()},
        )
