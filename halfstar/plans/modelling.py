"""Jobs that fit the additive model, its components and its extensions on all valid ratings."""

from fractions import Fraction
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from halfstar.frames import with_columns, measure, select_columns
from halfstar.functions.numeric import double
from halfstar.models import joint, refinements
from halfstar.models.additive import AdditiveModel, read_model_table
from halfstar.models.effects import (
    BASELINE,
    DEFAULT_LAMBDA,
    FULL_MODEL,
    GENRE,
    MOVIE,
    TIME,
    UNSHRUNK,
    USER,
    WEEK,
    Effect,
    Shrinkage,
)
from halfstar.models.fitting import EffectFits, fit_additive
from halfstar.models.intervals import TARGET_COVERAGE, IntervalModel
from halfstar.models.point_in_time import with_point_in_time_effects
from halfstar.models.variance import analyse_variance
from halfstar.operators.features import with_calendar
from halfstar.operators.loess import loess_at_points
from halfstar.operators.lookup import attach
from halfstar.operators.sampling import Sampling
from halfstar.plans.inputs import InputTables, publish_model
from halfstar.sources.outputs import Output
from halfstar.sources.tables import read_table, read_valid_ratings


def fit_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    lam: float = DEFAULT_LAMBDA,
) -> DataFrame:
    """Fit the global mean and the movie, user, week-of-year, calendar-week and genre effects sequentially.

    Publishes ``model`` for downstream jobs and reports the valid and invalid row counts in ``row_counts``.
    """
    out = Output.for_job(spark, "fit_model", out_dir)
    model = fit_additive(
        InputTables(spark, data_dir).model_rows(), Shrinkage.shared(lam)
    )
    n_total = read_table(spark, data_dir, "ratings").count()
    out.report("row_counts", usable=model.n_ratings, unusable=n_total - model.n_ratings)
    return read_model_table(spark, out.publish("model", partial(model.save, spark)))


def predict_requests(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Score every request, including each model term in the output. Unseen levels yield a null prediction.

    Loads the model from ``model_dir`` if given; otherwise fits one and publishes it as ``model``. Publishes
    ``predictions`` and reports the number of null predictions in ``row_counts``.
    """
    out = Output.for_job(spark, "predict_requests", out_dir)
    inputs = InputTables(spark, data_dir)
    if model_dir:
        model = AdditiveModel.load(spark, model_dir)
    else:
        model = publish_model(out, fit_additive(inputs.model_rows()))
    predictions = model.predict(
        inputs.with_features(read_table(spark, data_dir, "score_requests"))
    )
    terms = [effect.term for effect in model.tables]
    written = out.write(
        "predictions",
        predictions.select("request_id", TIME.key, WEEK.key, *terms, "prediction"),
    )
    counts = measure(
        written, requests="count(*)", unpredicted="count_if(prediction IS NULL)"
    )
    out.report("row_counts", **counts.asDict())
    return written


def prediction_intervals(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    sampling: Sampling = Sampling(),
    coverage: Fraction = TARGET_COVERAGE,
    model_dir: str | None = None,
) -> DataFrame:
    """Compute a prediction interval (90% by default) per request, calibrated on users with similar rating counts.

    The model is fitted on the training rows and its margins are calibrated on a stratified holdout; unseen levels
    contribute zero. The calibrated model is published as ``model``, unless ``model_dir`` points to an existing one.
    Publishes the intervals as ``ranges``.
    """
    out = Output.for_job(spark, "prediction_intervals", out_dir)
    inputs = InputTables(spark, data_dir)
    if not model_dir:
        sampled = sampling.draw_validation(inputs.model_rows())
        base_model = fit_additive(sampled.filter("size(held_out) = 0"))
        interval_model = IntervalModel.calibrate(
            base_model, sampled.filter("size(held_out) > 0"), coverage
        )
        model_dir = out.publish("model", partial(interval_model.save, spark))
    requests = inputs.with_features(read_table(spark, data_dir, "score_requests"))
    intervals = IntervalModel.load(spark, model_dir).predict(requests)
    return out.write(
        "ranges",
        intervals.select(
            "request_id", "band", "n_calibration", "prediction", "low", "high"
        ),
    )


def point_in_time_features(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    lam: float = DEFAULT_LAMBDA,
) -> DataFrame:
    """Compute the mean and effects for each rating from earlier ratings only, to avoid data leakage in training.

    Ratings with the same timestamp are excluded from each other's history. Publishes ``features``.
    """
    with_effects = with_point_in_time_effects(read_valid_ratings(spark, data_dir), lam)
    features = with_effects.select(
        "rating_id", "rating", "n_past", "n_movie", "n_user", "mu", "b_i", "b_u"
    )
    return Output.for_job(spark, "point_in_time_features", out_dir).write(
        "features", features
    )


def variance_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the variance components and implied lambda of the movie, user, week and genre effects.

    ``implied_lambda`` is the ratio of within-level to between-level variance. The estimates are null for an
    effect with a single level, or with a single rating in every level.
    """
    ratings = InputTables(spark, data_dir).model_rows()
    return analyse_variance(ratings, fit_additive(ratings))


def movie_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each movie's deviation from the global mean rating, with and without shrinkage."""
    return _fit_plain_and_shrunk(read_valid_ratings(spark, data_dir), MOVIE)


def user_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's rating bias after controlling for movie effects, with and without shrinkage."""
    return _fit_plain_and_shrunk(read_valid_ratings(spark, data_dir), USER)


def genre_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each compound genre's effect after the other four effects, with and without shrinkage."""
    return _fit_plain_and_shrunk(InputTables(spark, data_dir).model_rows(), GENRE)


def calendar_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the seasonal ('week') and calendar-week ('time') effects after unshrunk movie and user effects."""
    model = fit_additive(
        with_calendar(read_valid_ratings(spark, data_dir)), UNSHRUNK.through(TIME)
    )
    levels = model.as_table(spark).filter(f"effect IN ('{WEEK.name}', '{TIME.name}')")
    return select_columns(
        levels,
        "effect",
        level="try_cast(level AS bigint)",
        n_ratings="n",
        value="value",
    )


def smooth_time_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each calendar week's raw effect and a LOESS-smoothed estimate that can replace it."""
    variant = FULL_MODEL.through(TIME)
    fits = EffectFits(with_calendar(read_valid_ratings(spark, data_dir)), [variant])
    weekly_effects = fits.levels(TIME, raw_effect=variant)
    smoothed = loess_at_points(with_columns(weekly_effects, x=TIME.key, y="raw_effect"))
    return select_columns(smoothed, *weekly_effects.columns, smooth_effect="fit")


def single_genre_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a shrunk effect per individual genre instead of per compound genre."""
    ratings = InputTables(spark, data_dir).model_rows()
    return refinements.fit_single_genre_effects(
        fit_additive(ratings, FULL_MODEL.through(TIME)).residuals(ratings)
    )


def user_genre_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an interaction effect per user and individual genre, controlling for movie and user effects."""
    inputs = InputTables(spark, data_dir)
    residuals = fit_additive(inputs.ratings, BASELINE).residuals(
        attach(inputs.ratings, inputs.genres)
    )
    return refinements.fit_user_genre_effects(residuals)


def movie_year_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each movie's shrunk deviation from its overall effect for each rating year."""
    return refinements.fit_movie_year_effects(
        _compute_baseline_residuals(spark, data_dir)
    )


def movie_age_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the effect of a movie's age at rating time, controlling for movie and user effects.

    The release year is parsed from the end of the title.
    """
    return refinements.fit_movie_age_effects(
        _compute_baseline_residuals(spark, data_dir),
        read_table(spark, data_dir, "movies"),
    )


def user_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the linear drift of each user's rating bias, in stars per year."""
    return refinements.fit_user_drift(_compute_baseline_residuals(spark, data_dir))


def joint_effects(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit movie and user effects jointly until convergence, so the result does not depend on fitting order.

    Reports ``convergence``.
    """
    fit = joint.fit_movies_and_users(read_valid_ratings(spark, data_dir))
    _report_convergence(Output.for_job(spark, "joint_effects", out_dir), fit)
    return select_columns(
        fit.model.as_table(spark).filter("effect != 'mu'"),
        "effect",
        level="try_cast(level AS bigint)",
        n_ratings="n",
        value="value",
        adjusted_mean=f"{double(fit.model.mu)} + value",
    )


def full_linear_model(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit a ridge regression of ratings on all five factors jointly, with one coefficient per level.

    Publishes ``model`` and reports solver statistics in ``convergence``.
    """
    out = Output.for_job(spark, "full_linear_model", out_dir)
    inputs = InputTables(spark, data_dir)
    fit = joint.fit_all_effects(inputs.model_blocks())
    _report_convergence(out, fit)
    return read_model_table(spark, out.publish("model", partial(fit.model.save, spark)))


def _fit_plain_and_shrunk(ratings: DataFrame, effect: Effect) -> DataFrame:
    plain = UNSHRUNK.through(effect)
    shrunk = FULL_MODEL.through(effect)
    return EffectFits(ratings, [plain, shrunk]).levels(
        effect, plain=plain, shrunk=shrunk
    )


def _compute_baseline_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    ratings = read_valid_ratings(spark, data_dir)
    return fit_additive(ratings, BASELINE).residuals(ratings)


def _report_convergence(out: Output, fit: joint.JointFit) -> None:
    out.report("convergence", converged=fit.converged, **fit.progress._asdict())
