"""Champion/challenger evaluation that decides whether a saved candidate model replaces the live model.

Each trial's predictions, scores and verdict are committed as one version of ``trials``. The verdict points to the
winner's directory, and readers use the latest verdict. A promotion and its audit record are therefore committed
atomically, and no model files are moved.
"""

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame

from halfstar.frames import measure, select_columns, create_small_df
from halfstar.functions.numeric import rmse
from halfstar.functions.validity import IS_VALID
from halfstar.models.additive import AdditiveModel
from halfstar.operators.features import (
    MODEL_COLUMNS,
    build_genre_lookup,
    with_model_features,
)
from halfstar.sources import files
from halfstar.sources.outputs import Output, Version
from halfstar.sources.workspace import materialize

# A candidate is promoted if its gain exceeds both rounding error and this many standard errors.
MIN_GAIN = 1e-9
MIN_GAIN_Z_SCORE = 2

_SCORES_SCHEMA = "model string, n_train bigint, n_test bigint, rmse double, gain double, gain_se double, is_live boolean"


class TrialResult(NamedTuple):
    """Evaluation metrics for one model. ``gain`` is the other model's mean squared error minus this model's."""

    model: str
    n_train: int
    n_test: int
    rmse: float | None
    gain: float | None
    gain_se: float | None
    is_live: bool


class StaleTrialError(ValueError):
    """Raised when the model passed as current is not the live one, since its win would revert a promotion."""


@dataclass(frozen=True)
class PromotionRegistry:
    """Records promotion trials in one output directory and tracks which model is live."""

    out: Output

    def judge(
        self, current_dir: str, candidate_dir: str, events: DataFrame, movies: DataFrame
    ) -> DataFrame:
        """Evaluate two saved models on held-out feed events and make the winner the live model.

        No model is fitted. Invalid events are dropped and the rest are deduplicated. The call is idempotent per pair of
        directories: repeating it returns the recorded scores and changes nothing, even if the events differ.
        """
        spark = self.out.spark
        trials = self.out.versions("trials")
        model_dirs = {
            "current": str(current_dir).rstrip("/"),
            "candidate": str(candidate_dir).rstrip("/"),
        }
        committed_trials = trials.committed()
        for trial in committed_trials:
            if self._verdict(trial)["models"] == model_dirs:
                return spark.read.parquet(f"{trial.path}/scores")
        if (
            committed_trials
            and (live_dir := self.live_folder()) != model_dirs["current"]
        ):
            raise StaleTrialError(f"The live model is {live_dir}, not {current_dir}")

        current, candidate = (
            AdditiveModel.load(spark, model_dir) for model_dir in model_dirs.values()
        )
        with trials.new() as trial:
            _predict_with_both(current, candidate, events, movies).write.parquet(
                f"{trial.path}/predictions"
            )
            results = _compare_models(
                current, candidate, spark.read.parquet(f"{trial.path}/predictions")
            )
            create_small_df(spark, results, _SCORES_SCHEMA).write.parquet(
                f"{trial.path}/scores"
            )
            winner = next(result.model for result in results if result.is_live)
            verdict = {
                "models": model_dirs,
                "winner": winner,
                "scores": [result._asdict() for result in results],
            }
            files.write_json(spark, f"{trial.path}/verdict.json", verdict)
        return spark.read.parquet(f"{trial.path}/scores")

    def live_folder(self) -> str:
        """Return the directory of the model that won the latest committed trial."""
        verdict = self._verdict(self.out.versions("trials").latest())
        return verdict["models"][verdict["winner"]]

    def live_model(self) -> AdditiveModel:
        """Load the live model."""
        return AdditiveModel.load(self.out.spark, self.live_folder())

    def _verdict(self, trial: Version) -> dict:
        return files.read_json(self.out.spark, f"{trial.path}/verdict.json")


def _predict_with_both(
    current: AdditiveModel,
    candidate: AdditiveModel,
    events: DataFrame,
    movies: DataFrame,
) -> DataFrame:
    """Return both models' predictions on the same row, so that their errors can be paired without a join."""
    valid_events = (
        events.filter(IS_VALID)
        .select("event_id", "user_id", "movie_id", "rating", "ts")
        .distinct()
    )
    test_df = materialize(
        with_model_features(valid_events, build_genre_lookup(movies)).select(
            "event_id", *MODEL_COLUMNS
        )
    )
    current_predictions = materialize(
        select_columns(
            current.predict_with_fallback(test_df),
            *test_df.columns,
            current="prediction",
        )
    )
    return select_columns(
        candidate.predict_with_fallback(current_predictions),
        "event_id",
        "rating",
        "current",
        candidate="prediction",
    )


def _compare_models(
    current: AdditiveModel, candidate: AdditiveModel, predictions: DataFrame
) -> list[TrialResult]:
    gain_sql = "pow(current - rating, 2) - pow(candidate - rating, 2)"
    n_test, current_rmse, candidate_rmse, gain, gain_se = measure(
        predictions,
        n_test="count(*)",
        current_rmse=rmse("current"),
        candidate_rmse=rmse("candidate"),
        gain=f"avg({gain_sql})",
        error=f"try_divide(stddev_samp({gain_sql}), sqrt(count(*)))",
    )
    should_promote = gain_se is not None and gain > max(
        MIN_GAIN, MIN_GAIN_Z_SCORE * gain_se
    )
    return [
        TrialResult(
            "current",
            current.n_ratings,
            n_test,
            current_rmse,
            gain and -gain,
            gain_se,
            not should_promote,
        ),
        TrialResult(
            "candidate",
            candidate.n_ratings,
            n_test,
            candidate_rmse,
            gain,
            gain_se,
            should_promote,
        ),
    ]
