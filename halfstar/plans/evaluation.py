"""Jobs that tune the additive model and evaluate it on held-out ratings."""

from collections.abc import Mapping, Sequence
from fractions import Fraction
from functools import partial
from itertools import product
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from halfstar.frames import count_rows, with_columns, create_small_df
from halfstar.models import diagnostics
from halfstar.models.additive import AdditiveModel
from halfstar.models.effects import EFFECTS, FULL_MODEL, MOVIE, USER
from halfstar.models.fitting import EffectFits, TrainingSplits, fit_additive
from halfstar.models.tuning import (
    LADDER,
    SWEEP_LAMBDAS,
    HoldoutTrial,
    Score,
    best_choice,
    score_predictions,
    score_splits,
)
from halfstar.operators.blocks import Blocks
from halfstar.operators.features import MODEL_COLUMNS, with_model_features
from halfstar.operators.sampling import Sampling, assign_folds
from halfstar.operators.splitting import mark_validated, split_ratings
from halfstar.plans.inputs import InputTables, Subsets
from halfstar.session import run_concurrently, map_concurrently
from halfstar.sources import files
from halfstar.sources.outputs import Output
from halfstar.sources.workspace import materialize

REPORT_LAMBDAS = (4.0, 4.5, 5.0, 5.5, 6.0, 6.5, 7.0)
SEPARATE_LAMBDAS = (3.5, 5.5, 7.5)

_SCORE = "rmse double, n_scored bigint, n_dropped bigint"
_PREDICTION_COLUMNS = ("rating_id", "user_id", "movie_id", "rating", "prediction")


class StudyConfig(NamedTuple):
    """Configuration for one end-to-end run of the study."""

    seed: int
    holdout_percent: int
    n_holdouts: int

    @property
    def sampling(self) -> Sampling:
        """The holdout sampling configuration for this run."""
        return Sampling(self.seed, Fraction(self.holdout_percent, 100), self.n_holdouts)

    @property
    def name(self) -> str:
        """The name of this run's output directory."""
        return f"seed-{self.seed}-percent-{self.holdout_percent}-holdouts-{self.n_holdouts}"


STUDY_RUNS = (StudyConfig(1, 10, 5), StudyConfig(2, 10, 5), StudyConfig(3, 20, 3))
RUNS_AT_ONCE = 3


def effect_ladder(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    sampling: Sampling = Sampling(),
) -> DataFrame:
    """Compute the holdout RMSE of the global mean baseline, then after adding each unregularised effect in turn.

    Writes ``scores``.
    """
    scores = _build_holdout_trial(spark, data_dir, sampling).compare(LADDER)
    steps = [
        (step, method, *score) for step, (method, score) in enumerate(scores.items(), 1)
    ]
    scores_df = create_small_df(spark, steps, f"step int, method string, {_SCORE}")
    return Output.for_job(spark, "effect_ladder", out_dir).write("scores", scores_df)


def lambda_sweep(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    lambdas: Sequence[float] = SWEEP_LAMBDAS,
    sampling: Sampling = Sampling(),
) -> DataFrame:
    """Compute the full model's holdout RMSE for each lambda in a grid and flag the best one.

    Writes ``lambdas``.
    """
    scores = _build_holdout_trial(spark, data_dir, sampling).sweep(lambdas)
    return _write_sweep(Output.for_job(spark, "lambda_sweep", out_dir), scores)


def lambda_search(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    sampling: Sampling = Sampling(),
) -> DataFrame:
    """Find the best lambda between 0 and 50, to within 0.1, using a coarse-to-fine grid search.

    Writes every evaluated lambda to ``lambdas``.
    """
    scores = _build_holdout_trial(spark, data_dir, sampling).search()
    _write_sweep(Output.for_job(spark, "lambda_search", out_dir), scores)
    best_score = scores[best_lam := best_choice(scores)]
    result = (
        best_lam if best_score.n_scored else None,
        best_score.rmse,
        best_score.n_scored,
    )
    return create_small_df(spark, [result], "lam double, rmse double, n_scored bigint")


def separate_lambda_sweep(
    spark: SparkSession,
    data_dir: str,
    lambdas: Sequence[float] = SEPARATE_LAMBDAS,
    sampling: Sampling = Sampling(),
) -> DataFrame:
    """Compute the holdout RMSE for every combination of separate movie, user and genre lambdas."""
    variants = {
        (movie_lam, user_lam, genre_lam): FULL_MODEL._replace(
            movie=movie_lam, user=user_lam, genre=genre_lam
        )
        for movie_lam, user_lam, genre_lam in product(lambdas, repeat=3)
    }
    scores = _build_holdout_trial(spark, data_dir, sampling).compare(variants)
    best_params = best_choice(scores)
    return create_small_df(
        spark,
        [
            (*params, score.rmse, params == best_params)
            for params, score in scores.items()
        ],
        "lam_movie double, lam_user double, lam_genre double, rmse double, is_best boolean",
    )


def effect_ablation(
    spark: SparkSession, data_dir: str, sampling: Sampling = Sampling()
) -> DataFrame:
    """Measure each effect's contribution by refitting without it and comparing holdout RMSE on the same rows."""
    variants = {
        "none": FULL_MODEL,
        **{effect.name: FULL_MODEL.without(effect) for effect in EFFECTS},
    }
    scores = _build_holdout_trial(spark, data_dir, sampling).compare(
        variants, same_rows=True
    )
    results = [
        (ablated_effect, score.n_scored, score.rmse)
        for ablated_effect, score in scores.items()
    ]
    return create_small_df(
        spark, results, "left_out string, n_scored bigint, rmse double"
    )


def final_validation(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    sampling: Sampling = Sampling(),
) -> DataFrame:
    """Fit on all training rows with the tuned lambda, and evaluate once on the validation set.

    Publishes the ``model``, its ``predictions`` and the ``score``. ``strict_rmse`` is null unless every
    validation row has a prediction.
    """
    out = Output.for_job(spark, "final_validation", out_dir)
    train, validation = InputTables(spark, data_dir, sampling).subsets_in_blocks()
    tuned = HoldoutTrial(train, sampling).tune(SWEEP_LAMBDAS)
    score = _evaluate_on_validation(out, tuned.model, validation)
    result = (tuned.lam, tuned.model.mu, tuned.model.n_ratings, *score)
    score_df = create_small_df(
        spark, [result], f"lam double, mu double, n_train bigint, {_SCORE}"
    ).selectExpr(
        "lam",
        "mu",
        "n_train",
        "n_scored",
        "n_dropped",
        "rmse",
        "IF(n_dropped = 0, rmse, NULL) AS strict_rmse",
    )
    return out.write("score", score_df)


def replicate_study(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    runs: Sequence[tuple[int, int, int]] = STUDY_RUNS,
) -> DataFrame:
    """Compare the tuned lambda and final RMSE across different seeds, holdout fractions and holdout counts.

    Each distinct run splits, prunes, tunes, refits and validates independently, then publishes its ``lambdas`` and
    its ``model`` (including the run's settings) under ``runs/<name>``. Writes ``comparison``.
    """
    out = Output.for_job(spark, "replicate_study", out_dir)
    unique_runs = list(dict.fromkeys(StudyConfig(*run) for run in runs))
    results = []
    for start in range(0, len(unique_runs), RUNS_AT_ONCE):
        results += map_concurrently(
            spark,
            partial(_run_study, out, data_dir),
            unique_runs[start : start + RUNS_AT_ONCE],
        )
    schema = (
        "seed int, holdout_percent int, n_holdouts int, lam double, holdout_rmse double, "
        "n_train bigint, n_scored bigint, n_dropped bigint, rmse double"
    )
    return out.write("comparison", create_small_df(spark, results, schema))


def model_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    sampling: Sampling = Sampling(),
) -> DataFrame:
    """Return an eight-row summary of the incremental baselines, the tuned model and its final validation RMSE."""
    out = Output.for_job(spark, "model_report", out_dir)
    return compare_models(
        InputTables(spark, data_dir, sampling).subsets_in_blocks(),
        out,
        REPORT_LAMBDAS,
        sampling,
    )


def validation_predictions(
    spark: SparkSession, data_dir: str, sampling: Sampling = Sampling()
) -> DataFrame:
    """Return every validation rating with its prediction, which is null if a level was unseen in training."""
    return _predict_validation_set(spark, data_dir, sampling).select(
        *_PREDICTION_COLUMNS
    )


def prediction_calibration(
    spark: SparkSession, data_dir: str, sampling: Sampling = Sampling()
) -> DataFrame:
    """Measure calibration by grouping validation ratings into half-star bins of predicted rating.

    ``clipped_rmse`` shows the improvement at the ends of the rating scale from clipping predictions to it.
    """
    return diagnostics.compute_calibration(
        _predict_validation_set(spark, data_dir, sampling)
    )


def error_by_genre(
    spark: SparkSession, data_dir: str, sampling: Sampling = Sampling()
) -> DataFrame:
    """Compute prediction bias and error on the validation set for each single genre."""
    return diagnostics.errors_by_single_genre(
        _predict_validation_set(spark, data_dir, sampling)
    )


def bootstrap_rmse(
    spark: SparkSession, data_dir: str, sampling: Sampling = Sampling()
) -> DataFrame:
    """Compute the validation RMSE with a standard error and 95% interval from 200 reproducible bootstrap resamples."""
    return diagnostics.bootstrap_error(
        _predict_validation_set(spark, data_dir, sampling)
    )


def error_by_support(
    spark: SparkSession, data_dir: str, sampling: Sampling = Sampling()
) -> DataFrame:
    """Break down validation error by the movie's or user's training rating count, to show where shrinkage helps."""
    return diagnostics.errors_by_support(
        *InputTables(spark, data_dir, sampling).subsets()
    )


def split_rmse(
    spark: SparkSession, data_dir: str, sampling: Sampling = Sampling()
) -> DataFrame:
    """Measure how the full model's RMSE varies across repeated holdouts (five by default) of all ratings."""
    trial = HoldoutTrial(InputTables(spark, data_dir).model_blocks(), sampling)
    fits = trial.fit([FULL_MODEL])
    scores = trial.score_each(fits)[FULL_MODEL]
    return create_small_df(
        spark,
        [
            (rep, fits.sizes[rep], fits.means[rep], s.n_scored, s.n_dropped, s.rmse)
            for rep, s in scores.items()
        ],
        "rep int, n_train bigint, mu double, n_scored bigint, n_dropped bigint, rmse double",
    )


def kfold_rmse(
    spark: SparkSession,
    data_dir: str,
    n_folds: int = 5,
    sampling: Sampling = Sampling(),
) -> DataFrame:
    """Run stratified k-fold cross-validation of the full model, holding out every rating exactly once."""
    inputs = InputTables(spark, data_dir)
    folds_df = inputs.with_features(
        assign_folds(inputs.ratings, n_folds, sampling.seed)
    )
    model_input_df = materialize(folds_df.select("rating_id", "fold", *MODEL_COLUMNS))
    fits = EffectFits(
        model_input_df,
        [FULL_MODEL],
        TrainingSplits(range(1, n_folds + 1), "fold != split"),
    )
    scores = score_splits(fits, with_columns(fits.ratings, split="fold"))[FULL_MODEL]
    return create_small_df(
        spark,
        [
            (fold, fits.sizes[fold], s.n_scored, s.n_dropped, s.rmse)
            for fold, s in scores.items()
        ],
        "fold int, n_train bigint, n_scored bigint, n_dropped bigint, rmse double",
    )


def yearly_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the model by predicting each year's ratings from earlier years, including cold starts."""
    inputs = InputTables(spark, data_dir)
    return diagnostics.backtest_by_year(inputs.with_features(inputs.ratings))


def prune_impact(
    spark: SparkSession, data_dir: str, sampling: Sampling = Sampling()
) -> DataFrame:
    """Compare training set size and validation RMSE with and without pruning."""
    inputs = InputTables(spark, data_dir)
    split_df = split_ratings(inputs.ratings, sampling)
    features_df = with_model_features(
        mark_validated(split_df), inputs.genres.skewed_like(split_df)
    )
    train, validation = Subsets.of(
        materialize(
            features_df.select("rating_id", "subset", "validated", *MODEL_COLUMNS)
        )
    )
    variant_names = {0: "full", 1: "pruned"}
    fits = EffectFits(
        train,
        [FULL_MODEL],
        TrainingSplits(list(variant_names), "split = 0 OR validated"),
    )
    scores = score_splits(fits, with_columns(validation, split="explode(array(0, 1))"))[
        FULL_MODEL
    ]

    def build_summary_row(split_id: int) -> tuple:
        counts = count_rows(
            users=fits.levels(USER, split_id), movies=fits.levels(MOVIE, split_id)
        )
        sizes = (fits.sizes[split_id], counts["users"], counts["movies"])
        score = scores[split_id]
        return (
            variant_names[split_id],
            *sizes,
            fits.means[split_id],
            score.n_scored,
            score.n_dropped,
            score.rmse,
        )

    return create_small_df(
        spark,
        map_concurrently(spark, build_summary_row, variant_names),
        "variant string, n_train bigint, n_users bigint, n_movies bigint, mu double, "
        "n_scored bigint, n_dropped bigint, rmse double",
    )


def compare_models(
    subsets: Subsets | tuple[Blocks, DataFrame],
    out: Output,
    lambdas: Sequence[float],
    sampling: Sampling = Sampling(),
) -> DataFrame:
    """Evaluate the ``LADDER`` baselines and each lambda on holdouts, then the best model on the validation set.

    All fits share the same passes over the training rows. Publishes ``lambdas``, the final ``model``, its
    ``predictions`` and the eight ``scores``, and returns the scores.
    """
    train, validation = subsets
    tuned = HoldoutTrial(train, sampling).tune(lambdas, LADDER)
    final_score, _ = run_concurrently(
        out.spark,
        partial(_evaluate_on_validation, out, tuned.model, validation),
        partial(_write_sweep, out, tuned.sweep),
    )
    steps = [(method, None, *score) for method, score in tuned.others.items()]
    steps += [
        ("regularised", tuned.lam, *tuned.sweep[tuned.lam]),
        ("final", tuned.lam, *final_score),
    ]
    rows = [(step_number, *step) for step_number, step in enumerate(steps, 1)]
    return out.write(
        "scores",
        create_small_df(
            out.spark, rows, f"step int, method string, lam double, {_SCORE}"
        ),
    )


def _predict_validation_set(
    spark: SparkSession, data_dir: str, sampling: Sampling
) -> DataFrame:
    train, validation = InputTables(spark, data_dir, sampling).subsets()
    return fit_additive(train).predict(validation)


def _run_study(study: Output, data_dir: str, run: StudyConfig) -> tuple:
    spark = study.spark
    out = Output(study.spark, study.path(f"runs/{run.name}"))
    train, validation = InputTables(spark, data_dir, run.sampling).subsets_in_blocks()
    lam, model, sweep, _ = HoldoutTrial(train, run.sampling).tune(SWEEP_LAMBDAS)
    _write_sweep(out, sweep)
    with out.versions("model").new() as version:
        model.save(spark, version.path)
        files.write_json(
            spark, f"{version.path}/settings.json", {**run._asdict(), "lam": lam}
        )
    score = score_predictions(model.predict(validation))
    return (
        *run,
        lam,
        sweep[lam].rmse,
        model.n_ratings,
        score.n_scored,
        score.n_dropped,
        score.rmse,
    )


def _build_holdout_trial(
    spark: SparkSession, data_dir: str, sampling: Sampling
) -> HoldoutTrial:
    train, _ = InputTables(spark, data_dir, sampling).subsets_in_blocks()
    return HoldoutTrial(train, sampling)


def _write_sweep(out: Output, scores: Mapping[float, Score]) -> DataFrame:
    best_lam = best_choice(scores)
    rows = [(lam, *scores[lam], lam == best_lam) for lam in sorted(scores)]
    return out.write(
        "lambdas",
        create_small_df(out.spark, rows, f"lam double, {_SCORE}, is_best boolean"),
    )


def _evaluate_on_validation(
    out: Output, model: AdditiveModel, validation: DataFrame
) -> Score:
    predictions, _ = run_concurrently(
        out.spark,
        lambda: out.write(
            "predictions", model.predict(validation).select(*_PREDICTION_COLUMNS)
        ),
        lambda: out.publish("model", partial(model.save, out.spark)),
    )
    return score_predictions(predictions)
