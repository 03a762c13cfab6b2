"""Model diagnostics: bootstrap confidence intervals, calibration, error breakdowns, backtests and ranking metrics."""

import math
from itertools import accumulate

from pyspark.sql import DataFrame

from halfstar.frames import (
    with_columns,
    select_columns,
    create_small_df,
    stack,
    aggregate_by,
)
from halfstar.functions import calendar
from halfstar.functions.genres import single_genres
from halfstar.functions.numeric import (
    array_literal,
    truncate_score,
    double,
    map_literal,
    floor_power_of_two,
    rmse,
)
from halfstar.functions.validity import clip_rating
from halfstar.models.effects import FULL_MODEL, MOVIE, UNSHRUNK, USER, Shrinkage
from halfstar.models.fitting import ALL_ROWS, EffectFits, TrainingSplits
from halfstar.operators.blocks import Blocks
from halfstar.operators.charts import LIST_LENGTH
from halfstar.operators.sampling import SEED
from halfstar.sources.workspace import checkpoint_reliably, stored_with

N_RESAMPLES = 200
MIN_ROWS_TO_RESAMPLE = 100
# Test years batched into one fit to share its passes. Bad timestamps can produce arbitrarily many distinct years.
YEARS_PER_FIT = 32

_BACKTEST_SCHEMA = "test_year int, n_train bigint, n_test bigint, n_cold bigint, naive_rmse double, rmse double"


def bootstrap_error(
    predictions: DataFrame, n_resamples: int = N_RESAMPLES, seed: int = SEED
) -> DataFrame:
    """Return one row with the RMSE, its standard error and its 95% confidence interval.

    Uses the Poisson bootstrap. Each row gets a Poisson(1) weight per resample, derived from a hash of its id, so
    a resample reduces to two running sums and no input rows are shuffled. Resample 0 is the original data.
    """
    scored = predictions.filter("prediction IS NOT NULL")
    squared_errors = select_columns(
        scored, "rating_id", square="pow(prediction - rating, 2)"
    )
    exploded = with_columns(
        squared_errors, resample=f"explode(sequence(0, {n_resamples}))"
    )
    hashed = with_columns(exploded, draw=f"xxhash64({seed}, resample, rating_id)")
    weighted = with_columns(
        hashed, times=f"IF(resample = 0, 1, {_poisson_sql('draw')})"
    )
    resamples = aggregate_by(
        weighted,
        "resample",
        n="sum(times)",
        error="sqrt(try_divide(sum(times * square), sum(times)))",
    )
    n_scored = "coalesce(max(n) FILTER (WHERE resample = 0), 0)"

    def aggregate_resamples(statistic: str) -> str:
        return f"IF({n_scored} >= {MIN_ROWS_TO_RESAMPLE}, {statistic} FILTER (WHERE resample > 0), NULL)"

    return select_columns(
        resamples,
        n_scored=n_scored,
        rmse="max(error) FILTER (WHERE resample = 0)",
        se=aggregate_resamples("stddev_samp(error)"),
        low=aggregate_resamples("percentile(error, 0.025)"),
        high=aggregate_resamples("percentile(error, 0.975)"),
    )


def compute_calibration(predictions: DataFrame) -> DataFrame:
    """Bin predictions to the nearest half star and compare each bin with the actual ratings."""
    scored = with_columns(
        predictions.filter("prediction IS NOT NULL"),
        stars=f"round(2 * {truncate_score('prediction')}) / 2",
    )
    return aggregate_by(
        scored,
        "stars",
        n_scored="count(*)",
        mean_prediction="avg(prediction)",
        mean_rating="avg(rating)",
        rmse=rmse("prediction"),
        clipped_rmse=rmse(clip_rating("prediction")),
    )


def errors_by_single_genre(predictions: DataFrame) -> DataFrame:
    """Compute prediction bias and RMSE for each individual genre."""
    exploded = with_columns(
        predictions.filter("prediction IS NOT NULL"),
        genre=f"explode({single_genres('genres')})",
    )
    return aggregate_by(
        exploded,
        "genre",
        n_scored="count(*)",
        bias="avg(prediction - rating)",
        rmse=rmse("prediction"),
    )


def errors_by_support(
    train: DataFrame, validation: DataFrame, shrunk: Shrinkage = FULL_MODEL
) -> DataFrame:
    """Compute validation RMSE with and without shrinkage, by power-of-two band of movie or user training count."""
    fits = EffectFits(train, [UNSHRUNK, shrunk])
    predictions = with_columns(
        fits.with_sums(with_columns(validation, split=str(ALL_ROWS))),
        plain=fits.prediction(UNSHRUNK),
        shrunk=fits.prediction(shrunk),
    )
    bands = ", ".join(
        f"'{effect.name}', {floor_power_of_two(fits.support(effect))}"
        for effect in (MOVIE, USER)
    )
    banded = predictions.filter("plain IS NOT NULL").selectExpr(
        "*", f"stack(2, {bands}) AS (dimension, band)"
    )
    return aggregate_by(
        banded,
        "dimension",
        "band",
        n_scored="count(*)",
        plain_rmse=rmse("plain"),
        shrunk_rmse=rmse("shrunk"),
    )


def backtest_by_year(ratings: DataFrame, variant: Shrinkage = FULL_MODEL) -> DataFrame:
    """Run an expanding-window backtest on every year after the first. Unseen levels contribute zero."""
    rows, stats = stored_with(
        with_columns(ratings, year=calendar.year("ts")), first="coalesce(min(year), 0)"
    )
    years, last_year = rows.select("year").distinct().orderBy("year"), stats["first"]
    results = [create_small_df(ratings.sparkSession, [], _BACKTEST_SCHEMA)]
    while test_years := [
        row.year for row in years.filter(f"year > {last_year}").take(YEARS_PER_FIT)
    ]:
        last_year = test_years[-1]
        results.append(
            _backtest(rows.filter(f"year <= {last_year}"), test_years, variant)
        )
    return stack(results)


def _backtest(rows: DataFrame, test_years: list[int], variant: Shrinkage) -> DataFrame:
    keys = dict.fromkeys(effect.key for effect in (MOVIE, USER, *variant.effects))
    blocks = Blocks.of(rows, *keys, "rating", "year")
    fits = EffectFits(blocks, [variant], TrainingSplits(test_years, "year < split"))
    test_df = fits.with_sums(
        with_columns(fits.ratings.filter(f"year >= {test_years[0]}"), split="year")
    )
    yearly_metrics = aggregate_by(
        test_df,
        "split",
        n_train=f"bigint({map_literal(fits.sizes)}[split])",
        n_test="count(*)",
        n_cold=f"count_if({fits.support(MOVIE)} IS NULL OR {fits.support(USER)} IS NULL)",
        naive_rmse=rmse(fits.mu),
        rmse=rmse(fits.prediction_with_fallback(variant)),
    )
    with fits.in_place():
        return checkpoint_reliably(
            yearly_metrics.withColumnRenamed("split", "test_year")
        )


def compute_ranking_metrics(
    recommendations: DataFrame, relevant_items: DataFrame, k: int = LIST_LENGTH
) -> DataFrame:
    """Return one row of mean precision, recall and NDCG at ``k`` over users in the deduplicated ``relevant_items``."""
    discounts = [1 / math.log2(position + 1) for position in range(1, k + 1)]
    ideal_dcg = f"{array_literal(map(double, accumulate(discounts)))}[int(least(n_liked, {k})) - 1]"
    user_stats = aggregate_by(
        relevant_items.join(recommendations, ["user_id", "movie_id"], "left"),
        "user_id",
        n_liked="count(*)",
        n_hits="count(position)",
        gain="coalesce(sum(1 / log2(position + 1)), 0)",
    )
    metrics = {
        "precision": f"avg(n_hits / {k})",
        "recall": "avg(n_hits / n_liked)",
        "ndcg": f"avg(gain / {ideal_dcg})",
    }
    return select_columns(
        user_stats,
        n_users="count(*)",
        **{f"{name}_at_{k}": expr for name, expr in metrics.items()},
    )


def _poisson_sql(uniform_bigint: str) -> str:
    """Return SQL for a Poisson(1) sample, capped at 15. Larger counts have a probability below 1e-12."""
    cdf = accumulate(math.exp(-1) / math.factorial(count) for count in range(15))
    branches = (
        f"WHEN {uniform_bigint} < {int((p - 0.5) * 2**64)} THEN {count}"
        for count, p in enumerate(cdf)
    )
    return f"CASE {' '.join(branches)} ELSE 15 END"
