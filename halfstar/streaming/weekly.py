"""Weekly aggregates updated incrementally from the rating feed."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from halfstar.frames import stack, aggregate_by
from halfstar.functions.calendar import SECONDS_PER_DAY, SECONDS_PER_WEEK
from halfstar.functions.validity import IS_VALID
from halfstar.operators.charts import LIST_LENGTH
from halfstar.operators.features import with_calendar
from halfstar.operators.ranking import top_k
from halfstar.sources.batched import UpsertTable
from halfstar.sources.outputs import Output
from halfstar.sources.tables import SCHEMAS
from halfstar.streaming.job import (
    AVAILABLE_NOW_TRIGGER,
    StreamJob,
    Trigger,
    computed_once,
    deduplicate_valid_events,
)

LATENESS_THRESHOLD = SECONDS_PER_DAY
MAX_DELAY = SECONDS_PER_WEEK
MAX_CLOCK_SKEW = SECONDS_PER_DAY

_ARRIVAL_TS_SQL = "unix_seconds(received_at)"
_IS_ON_TIME_SQL = f"(ts BETWEEN {_ARRIVAL_TS_SQL} - {MAX_DELAY} AND {_ARRIVAL_TS_SQL} + {MAX_CLOCK_SKEW})"


class WeeklyMeans(StreamJob):
    """Maintains the mean rating per calendar week. Weeks are never finalized, so late ratings update their own week."""

    def __init__(self, out: Output, trigger: Trigger = AVAILABLE_NOW_TRIGGER) -> None:
        super().__init__(out, trigger)
        schema = "week_ts bigint, n_ratings bigint, n_late bigint, mean_rating double"
        self.weeks = UpsertTable(out, "weeks", schema, ["week_ts"])

    def start(self, feed_df: DataFrame) -> list[StreamingQuery]:
        """Start consuming the rating feed."""
        weekly_df = aggregate_by(
            with_calendar(deduplicate_valid_events(feed_df)),
            "week_ts",
            n_ratings="count(*)",
            n_late=f"count_if(ts < {_ARRIVAL_TS_SQL} - {LATENESS_THRESHOLD})",
            mean_rating="avg(rating)",
        )
        return [
            self._for_each_batch("weeks", weekly_df, self.weeks.upsert, mode="update")
        ]

    def read(self) -> DataFrame:
        """Return one row per week."""
        return self.weeks.read()


class WeeklyTopMovies(StreamJob):
    """Maintains each week's most-rated movies, counting only events whose event time is close to their arrival time.

    Late and future-dated events go to the ``untimely`` table, so a week excludes anything arriving over a week after
    it ends. This is a row-level filter rather than a watermark, so on-time events are kept regardless of batch order.
    """

    def __init__(self, out: Output, trigger: Trigger = AVAILABLE_NOW_TRIGGER) -> None:
        super().__init__(out, trigger)
        schema = "week_ts bigint, position int, movie_id bigint, n_ratings bigint, mean_rating double"
        self.charts = UpsertTable(out, "charts", schema, ["week_ts", "position"])
        self.untimely = UpsertTable(
            out, "untimely", SCHEMAS["rating_feed"], ["event_id"]
        )

    def start(self, feed_df: DataFrame) -> list[StreamingQuery]:
        """Start consuming the rating feed."""
        on_time_df = with_calendar(
            deduplicate_valid_events(feed_df.filter(_IS_ON_TIME_SQL))
        )
        counts_df = aggregate_by(
            on_time_df,
            "week_ts",
            "movie_id",
            n_ratings="count(*)",
            mean_rating="avg(rating)",
        )
        late_or_future_df = feed_df.filter(f"{IS_VALID} AND NOT {_IS_ON_TIME_SQL}")
        return [
            self._for_each_batch(
                "counts", counts_df, self._update_charts, mode="update"
            ),
            self._for_each_batch("untimely", late_or_future_df, self.untimely.upsert),
        ]

    def read(self) -> DataFrame:
        """Return the rankings for both finalized and open weeks."""
        return self.charts.read()

    def _update_charts(self, batch_df: DataFrame, batch_id: int) -> None:
        """Re-rank the affected weeks. Counts only increase, so only already ranked or updated movies are candidates."""
        with computed_once(batch_df) as updates_df:
            current_top_df = self.charts.read(
                only=lambda df: df.join(
                    updates_df[["week_ts"]].distinct(), "week_ts", "semi"
                )
            )
            candidates_df = aggregate_by(
                stack([current_top_df, updates_df]),
                "week_ts",
                "movie_id",
                n_ratings="max(n_ratings)",
                mean_rating="max_by(mean_rating, n_ratings)",
            )
            self.charts.upsert(
                top_k(
                    candidates_df, "week_ts", "n_ratings DESC, movie_id", LIST_LENGTH
                ),
                batch_id,
            )
