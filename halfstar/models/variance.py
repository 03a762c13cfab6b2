"""One-way analysis of variance (ANOVA) per effect, estimating how much its levels differ beyond noise."""

from typing import NamedTuple

from pyspark.sql import DataFrame

from halfstar.frames import create_small_df, aggregate_by
from halfstar.functions.numeric import array_literal, double
from halfstar.models.additive import AdditiveModel
from halfstar.models.effects import Effect

# A variance below this is treated as rounding error and never used as a divisor.
EPSILON = 1e-9

_SCHEMA = (
    "effect string, n_ratings bigint, n_levels bigint, "
    "noise_variance double, f_ratio double, effect_variance double, implied_lambda double"
)


class SumsOfSquares(NamedTuple):
    """One effect's sums of squares within and between its levels, and the sum of its squared level sizes."""

    n_ratings: int = 0
    n_levels: int = 0
    within: float = 0.0
    between: float = 0.0
    squared_sizes: float = 0.0

    def components(self) -> tuple[float | None, ...]:
        """Estimate the noise variance, F ratio, effect variance and implied lambda by the method of moments."""
        n, k = self.n_ratings, self.n_levels
        if not 1 < k < n:
            return None, None, None, None
        noise_variance = self.within / (n - k)
        mean_square_between = max(self.between, 0.0) / (k - 1)
        effect_variance = max(
            (mean_square_between - noise_variance)
            * (k - 1)
            / (n - self.squared_sizes / n),
            0.0,
        )
        return (
            noise_variance,
            _safe_divide(mean_square_between, noise_variance),
            effect_variance,
            _safe_divide(noise_variance, effect_variance),
        )


def analyse_variance(ratings: DataFrame, model: AdditiveModel) -> DataFrame:
    """Return one ANOVA row per effect of a model fitted on ``ratings``, using the residuals of the preceding effects.

    All effects are computed in a single pass, with partial aggregation to one row per level before the shuffle.
    """
    structs_sql = array_literal(
        _residual_struct_sql(model, effect) for effect in model.tables
    )
    residuals = model.with_terms(ratings).selectExpr(f"inline({structs_sql})")
    level_stats = aggregate_by(
        residuals, "effect", "level", n="count(*)", mean="avg(y)", spread="var_pop(y)"
    )
    totals = aggregate_by(
        level_stats,
        "effect",
        n_ratings="sum(n)",
        n_levels="count(*)",
        within="sum(n * spread)",
        between="sum(n * mean * mean) - pow(sum(n * mean), 2) / sum(n)",
        squared_sizes="sum(pow(n, 2))",
    )
    sums_by_effect = {effect.name: SumsOfSquares() for effect in model.tables}
    sums_by_effect |= {name: SumsOfSquares(*sums) for name, *sums in totals.collect()}
    rows = [
        (name, sums.n_ratings, sums.n_levels, *sums.components())
        for name, sums in sums_by_effect.items()
    ]
    return create_small_df(ratings.sparkSession, rows, _SCHEMA)


def _residual_struct_sql(model: AdditiveModel, effect: Effect) -> str:
    preceding_terms = (other.term for other in model.shrinkage.before(effect).effects)
    residual_sql = " - ".join(["rating", double(model.mu), *preceding_terms])
    return f"struct('{effect.name}' AS effect, string({effect.key}) AS level, {residual_sql} AS y)"


def _safe_divide(dividend: float, divisor: float) -> float | None:
    return dividend / divisor if divisor >= EPSILON else None
