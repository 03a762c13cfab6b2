"""Streaming inference with a frozen model, and monitoring of its error on live ratings."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from halfstar.frames import with_columns, select_columns, stack, aggregate_by
from halfstar.functions.calendar import utc_date
from halfstar.functions.numeric import double
from halfstar.models.additive import AdditiveModel
from halfstar.operators.features import build_genre_lookup, with_model_features
from halfstar.sources.batched import AppendTable, UpsertTable
from halfstar.sources.outputs import Output
from halfstar.streaming.job import (
    AVAILABLE_NOW_TRIGGER,
    StreamJob,
    Trigger,
    computed_once,
    deduplicate_valid_events,
)


class RequestScoring(StreamJob):
    """Appends a prediction for each request to ``answers``, using whichever effects are available in the model."""

    def __init__(
        self,
        out: Output,
        model: AdditiveModel,
        movies: DataFrame,
        trigger: Trigger = AVAILABLE_NOW_TRIGGER,
    ) -> None:
        super().__init__(out, trigger)
        self._model = model
        self._genres = build_genre_lookup(movies)
        self.answers = AppendTable(
            out, "answers", "request_id bigint, n_missing int, prediction double"
        )

    def start(self, requests_df: DataFrame) -> list[StreamingQuery]:
        """Start consuming the scoring requests."""
        return [self._for_each_batch("requests", requests_df, self._answer)]

    def read(self) -> DataFrame:
        """Return one prediction per request."""
        return self.answers.read()

    def _answer(self, requests_df: DataFrame, batch_id: int) -> None:
        predictions_df = self._model.predict_with_fallback(
            with_model_features(requests_df, self._genres)
        )
        self.answers.append(
            predictions_df.select("request_id", "n_missing", "prediction"), batch_id
        )


class ErrorMonitor(StreamJob):
    """Tracks the model's prediction error on live ratings by UTC arrival date."""

    def __init__(
        self,
        out: Output,
        model: AdditiveModel,
        movies: DataFrame,
        trigger: Trigger = AVAILABLE_NOW_TRIGGER,
    ) -> None:
        super().__init__(out, trigger)
        self._model = model
        self._genres = build_genre_lookup(movies)
        self.days = UpsertTable(
            out,
            "days",
            "received_day date, n_ratings bigint, n_cold bigint, errors double, squares double, "
            "naive_squares double",
            key=["received_day"],
        )

    def start(self, feed_df: DataFrame) -> list[StreamingQuery]:
        """Start consuming the rating feed."""
        return [
            self._for_each_batch("events", deduplicate_valid_events(feed_df), self._add)
        ]

    def read(self) -> DataFrame:
        """Return the daily bias and RMSE, along with the RMSE of a global-mean baseline."""
        return select_columns(
            self.days.read(),
            "received_day",
            "n_ratings",
            "n_cold",
            bias="errors / n_ratings",
            rmse="sqrt(squares / n_ratings)",
            naive_rmse="sqrt(naive_squares / n_ratings)",
        )

    def _add(self, batch_df: DataFrame, batch_id: int) -> None:
        """Add a batch to the daily totals. This is not idempotent, so already committed batches are skipped."""
        aggregations = {
            "n_ratings": "count(*)",
            "n_cold": "count_if(b_i IS NULL OR b_u IS NULL)",
            "errors": "sum(prediction - rating)",
            "squares": "sum(pow(prediction - rating, 2))",
            "naive_squares": f"sum(pow({double(self._model.mu)} - rating, 2))",
        }
        with computed_once(batch_df) as events_df:
            if self.days.has_batch(batch_id):
                return
            dated_df = with_columns(events_df, received_day=utc_date("received_at"))
            predictions_df = self._model.predict_with_fallback(
                with_model_features(dated_df, self._genres)
            )
            combined_df = stack(
                [
                    aggregate_by(
                        predictions_df, "received_day", **aggregations, changed="true"
                    ),
                    self.days.read(),
                ]
            )
            daily_df = aggregate_by(
                combined_df,
                "received_day",
                **{name: f"sum({name})" for name in aggregations},
                changed="any(changed)",
            )
            self.days.upsert(daily_df.filter("changed").drop("changed"), batch_id)
