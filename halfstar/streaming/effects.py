"""Movie and user effects updated incrementally from the rating feed."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from halfstar.frames import measure, select_columns, stack, aggregate_by
from halfstar.functions.numeric import double
from halfstar.functions.validity import IS_VALID
from halfstar.models.additive import AdditiveModel
from halfstar.models.effects import DEFAULT_LAMBDA, MOVIE, USER
from halfstar.operators.lookup import attach
from halfstar.operators.revisions import (
    RATING_KEY,
    VERSION_COLUMNS,
    CURRENT_RATINGS_SCHEMA,
    get_latest_ratings,
    get_rating_revisions,
)
from halfstar.sources.batched import BucketedTable, UpsertTable
from halfstar.sources.outputs import Output
from halfstar.sources.workspace import materialize
from halfstar.streaming.job import (
    AVAILABLE_NOW_TRIGGER,
    StreamJob,
    Trigger,
    deduplicate_valid_events,
)


class StreamingMovieEffects(StreamJob):
    """Maintains each movie's regularized effect over the historical and live ratings combined.

    Every event shifts the global mean and therefore every effect. Only counts and sums are stored, so a batch
    upserts just the movies it affects, and the effects are computed at read time.
    """

    def __init__(
        self,
        out: Output,
        historical_df: DataFrame,
        trigger: Trigger = AVAILABLE_NOW_TRIGGER,
    ) -> None:
        """Aggregate the valid ratings in ``historical_df``, unless an earlier run in ``out`` already did."""
        super().__init__(out, trigger)
        if not out.versions("logged").committed():
            out.write(
                "logged",
                aggregate_by(
                    historical_df, "movie_id", n="count(*)", total="sum(rating)"
                ),
            )
        self.live = UpsertTable(
            out, "live", "movie_id bigint, n bigint, total double", ["movie_id"]
        )

    def start(self, feed_df: DataFrame) -> list[StreamingQuery]:
        """Start consuming the rating feed."""
        totals_df = aggregate_by(
            deduplicate_valid_events(feed_df),
            "movie_id",
            n="count(*)",
            total="sum(rating)",
        )
        return [
            self._for_each_batch("movies", totals_df, self.live.upsert, mode="update")
        ]

    def read(self, lam: float = DEFAULT_LAMBDA) -> DataFrame:
        """Return one row per movie, with its effect ``b_i`` relative to the current global mean."""
        totals_df = stack(
            [self.out.read("logged"), select_columns(self.live.read(), "*", n_live="n")]
        )
        mu = measure(totals_df, mu="sum(total) / sum(n)").mu
        return aggregate_by(
            totals_df,
            "movie_id",
            n_ratings="sum(n)",
            n_live="coalesce(sum(n_live), 0)",
            mean_rating="sum(total) / sum(n)",
            b_i=f"(sum(total) - sum(n) * {double(mu)}) / (sum(n) + {double(lam)})",
        )


class StreamingUserEffects(StreamJob):
    """Maintains user effects from live ratings only, using the frozen global mean and movie effects of ``model``.

    A user's latest rating of a movie supersedes earlier ones, regardless of arrival order. The current ratings
    (``standing``) and per-user totals (``users``) are bucketed tables, so a batch reads only the buckets for its keys
    and writes only its changes. The streaming query itself is stateless.
    """

    def __init__(
        self,
        out: Output,
        model: AdditiveModel,
        trigger: Trigger = AVAILABLE_NOW_TRIGGER,
    ) -> None:
        super().__init__(out, trigger)
        self._model = model.through(USER)
        schema = "user_id bigint, n_movies bigint, b_u double, is_new boolean, residuals double"
        self.users = BucketedTable(out, "users", schema, ["user_id"])
        self.standing = BucketedTable(
            out, "standing", CURRENT_RATINGS_SCHEMA, RATING_KEY, VERSION_COLUMNS
        )

    def start(self, feed_df: DataFrame) -> list[StreamingQuery]:
        """Start consuming the rating feed. No deduplication is needed because an event cannot supersede itself."""
        return [self._for_each_batch("ratings", feed_df.filter(IS_VALID), self._update)]

    def read(self) -> DataFrame:
        """Return one row per user with a live rating; ``is_new`` flags users unknown to the model."""
        return self.users.read().drop("residuals")

    def _update(self, events_df: DataFrame, batch_id: int) -> None:
        """Apply a batch. Current ratings are committed last, so a retry finds either the same revisions or none."""
        if self.standing.has_batch(batch_id):
            return
        latest_df = materialize(get_latest_ratings(events_df))
        revisions_df = materialize(
            get_rating_revisions(latest_df, self.standing.read_matching(latest_df))
        )
        if not self.users.has_batch(batch_id):
            self.users.upsert(materialize(self._revised_users(revisions_df)), batch_id)
        self.standing.upsert(revisions_df.select(latest_df.columns), batch_id)

    def _revised_users(self, revisions_df: DataFrame) -> DataFrame:
        residuals_sql = f"sum(change - IF(is_first, {double(self._model.mu)} + coalesce(b_i, 0), 0))"
        enriched_df = attach(revisions_df, self._model.tables[MOVIE])
        deltas_df = materialize(
            aggregate_by(
                enriched_df,
                "user_id",
                n_movies="count_if(is_first)",
                residuals=residuals_sql,
            )
        )
        combined_df = stack([deltas_df, self.users.read_matching(deltas_df)])
        totals_df = aggregate_by(
            combined_df, "user_id", n_movies="sum(n_movies)", residuals="sum(residuals)"
        )
        flagged_df = attach(totals_df, self._model.tables[USER].giving(is_known="true"))
        b_u_sql = f"residuals / (n_movies + {double(self._model.shrinkage.user)})"
        return select_columns(
            flagged_df,
            "user_id",
            "n_movies",
            b_u=b_u_sql,
            is_new="is_known IS NULL",
            residuals="residuals",
        )
