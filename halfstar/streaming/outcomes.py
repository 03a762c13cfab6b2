"""Recommendation feedback: joins scoring requests to the ratings that followed them."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from halfstar.frames import with_columns, measure, select_columns, stack, aggregate_by
from halfstar.functions.calendar import SECONDS_PER_DAY
from halfstar.functions.validity import IS_VALID
from halfstar.operators.grid_join import grid_join
from halfstar.operators.lookup import Lookup, attach
from halfstar.sources.batched import AppendTable, UpsertTable
from halfstar.sources.landing import Relay
from halfstar.sources.outputs import Output
from halfstar.sources.workspace import checkpoint_reliably
from halfstar.streaming.job import (
    AVAILABLE_NOW_TRIGGER,
    StreamJob,
    Trigger,
    computed_once,
)

MATCH_WINDOW = SECONDS_PER_DAY
# A (user, movie, day) key with more requests, or more ratings, than this in one batch is hot. Does not affect results.
HOT_KEY_ROW_THRESHOLD = 32

_PERIOD_SQL = f"(ts div {MATCH_WINDOW} - int(ts % {MATCH_WINDOW} < 0))"
_JOIN_KEYS = ["user_id", "movie_id", "period"]
_ARRIVAL_SCHEMA = (
    "user_id bigint, movie_id bigint, period bigint, is_request boolean, arrival_id bigint, ts bigint, rating double, "
    "flood string"
)
# The columns each side contributes to the join output. A placeholder row populates only ``flood``, its hot key ID.
_REQUEST_COLUMNS = {
    "request_flood": "flood",
    "request_id": "arrival_id",
    "asked_ts": "ts",
}
_EVENT_COLUMNS = {
    "event_flood": "flood",
    "event_id": "arrival_id",
    "rated_ts": "ts",
    "rating": "rating",
}


class RequestOutcomes(StreamJob):
    """Joins each request to the ratings for the same user and movie within the following 24 hours.

    Either side can arrive at any time and timestamps are unreliable, so the stream-stream join has no watermark.
    That rules out an outer join, which requires one. Instead, each request is immediately written as unmatched, and its
    first match retracts that row. The day is part of the join key, so requests are compared only with nearby ratings.

    To handle skew, a first query counts rows per key in each batch, diverts hot key rows to ``floods`` and sends the
    join one placeholder row per hot key. A key therefore adds at most ``HOT_KEY_ROW_THRESHOLD`` rows per side and batch
    to the join state, and hot keys add no cost for other keys. Matched placeholders are expanded back into their rows
    by a ``grid_join``, which distributes them across all tasks.
    """

    def __init__(self, out: Output, trigger: Trigger = AVAILABLE_NOW_TRIGGER) -> None:
        super().__init__(out, trigger)
        self._screened = Relay(out.spark, out.path("screened"), _ARRIVAL_SCHEMA)
        self.floods = AppendTable(out, "floods", _ARRIVAL_SCHEMA)
        self.outcomes = UpsertTable(
            out,
            "outcomes",
            "request_id bigint, outcome string, event_id bigint, rating double, delay_seconds bigint, "
            "withdrawn boolean",
            key=["request_id", "outcome"],
            precedence=["withdrawn"],
        )

    def start(self, requests_df: DataFrame, feed_df: DataFrame) -> list[StreamingQuery]:
        """Start consuming requests and ratings. Without a ``processingTime`` trigger, screening finishes before the join."""
        valid_requests_df = select_columns(
            requests_df.dropna(), "user_id", "movie_id", "ts", arrival_id="request_id"
        )
        valid_ratings_df = select_columns(
            feed_df.filter(IS_VALID),
            "user_id",
            "movie_id",
            "ts",
            "rating",
            arrival_id="event_id",
        )
        arrivals_df = with_columns(
            stack([valid_requests_df, valid_ratings_df]),
            is_request="rating IS NULL",
            period=_PERIOD_SQL,
        )
        screening_query = self._for_each_batch("screening", arrivals_df, self._screen)
        if "processingTime" not in self.trigger:
            screening_query.awaitTermination()
        return [
            screening_query,
            self._for_each_batch(
                "matching",
                _match_requests_to_ratings(self._screened.stream()),
                self._store,
            ),
        ]

    def read(self) -> DataFrame:
        """Return one row per match, plus a null-padded row for each request that is still unmatched."""
        return self.outcomes.read().filter("NOT withdrawn").drop("outcome", "withdrawn")

    def _screen(self, batch_df: DataFrame, batch_id: int) -> None:
        """Replace hot key rows with placeholders, committing the rows before their placeholders.

        A duplicate in a later batch is harmless because it only reproduces the same matches.
        """
        hot_key_id_sql = (
            f"concat_ws(':', {batch_id}, is_request, {', '.join(_JOIN_KEYS)})"
        )
        with computed_once(
            with_columns(batch_df.distinct(), flood=hot_key_id_sql)
        ) as arrivals_df:
            hot_keys_df = aggregate_by(
                arrivals_df, *_JOIN_KEYS, "is_request", n="count(*)"
            ).filter(f"n > {HOT_KEY_ROW_THRESHOLD}")
            placeholders = Lookup.of_query(
                with_columns(hot_keys_df, flood=hot_key_id_sql), "flood"
            )
            flagged_df = attach(arrivals_df, placeholders.giving(n="n"))
            if not placeholders.is_empty:
                self.floods.append(
                    flagged_df.filter("n IS NOT NULL").drop("n"), batch_id
                )
            self._screened.deliver(
                stack(
                    [flagged_df.filter("n IS NULL").drop("flood"), placeholders.rows]
                ).drop("n"),
                batch_id,
            )

    def _store(self, batch_df: DataFrame, batch_id: int) -> None:
        with computed_once(batch_df) as matches_df:
            expanded_df = self._unfolded(
                self._unfolded(matches_df, "request_flood", _REQUEST_COLUMNS),
                "event_flood",
                _EVENT_COLUMNS,
            )
            delays_df = select_columns(
                expanded_df,
                "request_id",
                "event_id",
                "rating",
                delay_seconds="rated_ts - asked_ts",
            )
            filtered_df = delays_df.filter(
                f"event_id IS NULL OR delay_seconds BETWEEN 0 AND {MATCH_WINDOW}"
            )
            keyed_df = with_columns(
                filtered_df,
                outcome="explode(array_compact(array('none', string(event_id))))",
            )
            self.outcomes.upsert(
                with_columns(
                    keyed_df, withdrawn="outcome = 'none' AND event_id IS NOT NULL"
                ),
                batch_id,
            )

    def _unfolded(
        self, matches_df: DataFrame, hot_key_col: str, side_columns: dict[str, str]
    ) -> DataFrame:
        """Expand one join side's placeholders into their original rows, reading only the batches that contain them."""
        if not (
            batch_ids := measure(
                matches_df,
                ids=f"collect_set(bigint(split_part({hot_key_col}, ':', 1)))",
            ).ids
        ):
            return matches_df
        placeholders_df = matches_df.filter(f"{hot_key_col} IS NOT NULL").drop(
            *side_columns.keys() - {hot_key_col}
        )
        hot_rows_df = select_columns(self.floods.read(batch_ids), **side_columns)
        return stack(
            [
                matches_df.filter(f"{hot_key_col} IS NULL"),
                checkpoint_reliably(
                    grid_join(placeholders_df, hot_rows_df, hot_key_col)
                ),
            ]
        )


def _match_requests_to_ratings(arrivals_df: DataFrame) -> DataFrame:
    """Emit each request once unmatched, and once per rating of the same user and movie on that day or the next."""
    requests_df = select_columns(
        arrivals_df.filter("is_request"), *_JOIN_KEYS, **_REQUEST_COLUMNS
    )
    ratings_df = select_columns(
        arrivals_df.filter("NOT is_request"), *_JOIN_KEYS, **_EVENT_COLUMNS
    )
    joined_df = with_columns(
        requests_df, period="explode(array(period, period + 1))"
    ).join(ratings_df, _JOIN_KEYS)
    return stack([joined_df, requests_df]).drop(*_JOIN_KEYS)
