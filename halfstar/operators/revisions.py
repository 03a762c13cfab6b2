"""Convert a batch of rating events into changes to the current rating for each user and movie."""

from pyspark.sql import DataFrame

from halfstar.frames import select_columns, aggregate_by

RATING_KEY = ["user_id", "movie_id"]
VERSION_COLUMNS = ["ts", "event_id"]
CURRENT_RATINGS_SCHEMA = (
    "user_id bigint, movie_id bigint, ts bigint, event_id bigint, rating double"
)

_EVENT_STRUCT = "struct(ts, event_id, rating)"


def get_latest_ratings(events: DataFrame) -> DataFrame:
    """Return the latest event for each user and movie, ordered by ``VERSION_COLUMNS``.

    Partial aggregation reduces a hot key's events before the shuffle.
    """
    return aggregate_by(events, *RATING_KEY, latest=f"max({_EVENT_STRUCT})").select(
        *RATING_KEY, "latest.*"
    )


def get_rating_revisions(latest: DataFrame, current: DataFrame) -> DataFrame:
    """Return the ``latest`` ratings that are new or supersede the ``current`` one, dropping duplicate and stale events.

    ``change`` is the new rating minus the one it replaces, or the rating itself when ``is_first`` is true.
    """
    joined = latest.join(
        select_columns(current, *RATING_KEY, replaced=_EVENT_STRUCT), RATING_KEY, "left"
    )
    newer = joined.filter(f"replaced IS NULL OR {_EVENT_STRUCT} > replaced")
    return select_columns(
        newer,
        *latest.columns,
        is_first="replaced IS NULL",
        change="rating - coalesce(replaced.rating, 0)",
    )
