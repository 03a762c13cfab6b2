"""Data quality checks for problems in a rating log that would break or bias a fit."""

from pyspark.sql import DataFrame

from halfstar.frames import with_columns, select_columns, stack, aggregate_by
from halfstar.functions.validity import VALIDATION_CHECKS, IS_VALID, failed_check_names


def find_invalid_rows(ratings: DataFrame) -> DataFrame:
    """Return the logged ratings or live events that fail validation, with the failed checks in a ``faults`` array."""
    return with_columns(ratings.filter(f"NOT {IS_VALID}"), faults=failed_check_names())


def count_findings(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Return one row per data quality ``finding``, with the number of affected rows in ``n_rows``.

    Duplicates are counted by rolling identical rows up to user-movie pairs, and pairs up to movies, so even a
    heavily duplicated row is partially aggregated before the shuffle.
    """
    failure_aggregates = {
        name: f"count_if({condition})" for name, condition in VALIDATION_CHECKS.items()
    }
    all_row_counts = select_columns(
        ratings, total="count(*)", **failure_aggregates, usable=f"count_if({IS_VALID})"
    )

    distinct_rows = aggregate_by(
        ratings.filter(IS_VALID), "user_id", "movie_id", "rating", "ts", n="count(*)"
    )
    pair_counts = aggregate_by(
        distinct_rows, "user_id", "movie_id", n="sum(n)", n_variants="count(*)"
    )
    movie_counts = aggregate_by(
        pair_counts,
        "movie_id",
        n="sum(n)",
        n_variants="sum(n_variants)",
        n_pairs="count(*)",
    )
    valid_row_counts = select_columns(
        movie_counts.join(
            select_columns(movies, "movie_id", listed="true"), "movie_id", "left"
        ),
        uncatalogued="coalesce(sum(n) FILTER (WHERE listed IS NULL), 0)",
        repeated_pair="coalesce(sum(n - n_pairs), 0)",
        repeated_row="coalesce(sum(n - n_variants), 0)",
    )
    return stack(
        counts.unpivot([], None, "finding", "n_rows")
        for counts in (all_row_counts, valid_row_counts)
    )
