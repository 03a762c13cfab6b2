"""Streaming ingestion of raw files and live events into validated tables."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from halfstar.frames import with_columns, stack, aggregate_by
from halfstar.functions.validity import IS_VALID
from halfstar.operators.audit import find_invalid_rows
from halfstar.operators.features import (
    MODEL_COLUMNS,
    build_genre_lookup,
    with_model_features,
)
from halfstar.operators.ingest import IS_OK, parse_rating_lines
from halfstar.session import run_concurrently
from halfstar.sources.batched import AppendTable
from halfstar.sources.outputs import Output
from halfstar.sources.tables import SCHEMAS
from halfstar.streaming.job import (
    AVAILABLE_NOW_TRIGGER,
    StreamJob,
    Trigger,
    computed_once,
    deduplicate_events,
)


class RatingFileIngestion(StreamJob):
    """Parses incoming rating files into the ``ratings`` and ``quarantine`` tables."""

    def __init__(self, out: Output, trigger: Trigger = AVAILABLE_NOW_TRIGGER) -> None:
        super().__init__(out, trigger)
        ratings_schema = "file_name string, user_id bigint, movie_id bigint, rating double, ts bigint"
        self.ratings = AppendTable(out, "ratings", ratings_schema)
        self.quarantine = AppendTable(
            out, "quarantine", "file_name string, line string, status string"
        )

    def start(self, lines_df: DataFrame) -> list[StreamingQuery]:
        """Start consuming a stream with ``line`` and ``file_name`` columns."""
        return [self._for_each_batch("lines", lines_df, self._store)]

    def read(self) -> DataFrame:
        """Return line counts and timestamp ranges by file and status."""
        lines_df = stack(
            [with_columns(self.ratings.read(), status="'ok'"), self.quarantine.read()]
        )
        return aggregate_by(
            lines_df,
            "file_name",
            "status",
            n_lines="count(*)",
            first_ts="min(ts)",
            last_ts="max(ts)",
        )

    def _store(self, lines_df: DataFrame, batch_id: int) -> None:
        parsed_df = parse_rating_lines(lines_df)
        valid_df = parsed_df.filter(IS_OK).drop("line", "status")
        invalid_df = parsed_df.filter(f"NOT {IS_OK}").select(
            "file_name", "line", "status"
        )
        run_concurrently(
            lines_df.sparkSession,
            lambda: self.ratings.append(valid_df, batch_id),
            lambda: self.quarantine.append(invalid_df, batch_id),
        )


class FeedPreparation(StreamJob):
    """Deduplicates live events, appending valid ones to ``prepared`` with model features and the rest to ``quarantine``."""

    def __init__(
        self, out: Output, movies: DataFrame, trigger: Trigger = AVAILABLE_NOW_TRIGGER
    ) -> None:
        super().__init__(out, trigger)
        self._genres = build_genre_lookup(movies)
        self.prepared = AppendTable(
            out,
            "prepared",
            "event_id bigint, user_id bigint, movie_id bigint, rating double, "
            "genres string, week_ts bigint, week_of_year int",
        )
        self.quarantine = AppendTable(
            out, "quarantine", f"{SCHEMAS['rating_feed']}, faults array<string>"
        )

    def start(self, feed_df: DataFrame) -> list[StreamingQuery]:
        """Start consuming the rating feed."""
        return [
            self._for_each_batch("events", deduplicate_events(feed_df), self._store)
        ]

    def read(self) -> DataFrame:
        """Return the valid events with their model features."""
        return self.prepared.read()

    def _store(self, batch_df: DataFrame, batch_id: int) -> None:
        with computed_once(batch_df) as events_df:
            prepared_df = with_model_features(events_df.filter(IS_VALID), self._genres)
            run_concurrently(
                events_df.sparkSession,
                lambda: self.prepared.append(
                    prepared_df.select("event_id", *MODEL_COLUMNS), batch_id
                ),
                lambda: self.quarantine.append(find_invalid_rows(events_df), batch_id),
            )
