"""Train/validation splitting, with pruning and checks for user and movie coverage."""

from pyspark.sql import DataFrame

from halfstar.frames import with_columns, measure, select_columns, stack, aggregate_by
from halfstar.operators.blocks import Blocks
from halfstar.operators.lookup import Lookup, attach
from halfstar.operators.sampling import Sampling
from halfstar.session import map_concurrently
from halfstar.sources.workspace import materialize

IS_TRAIN = "subset = 'train'"
IS_VALIDATION = "subset = 'validation'"

_FLAG_COLUMN_BY_KEY = {"movie_id": "_movie_flag", "user_id": "_user_flag"}
_NEITHER_FLAGGED = "(_movie_flag IS NULL AND _user_flag IS NULL)"
_BOTH_FLAGGED = "(_movie_flag IS NOT NULL AND _user_flag IS NOT NULL)"


class CoverageError(ValueError):
    """Raised when a validation user or movie has no training row."""


def split_ratings(ratings: DataFrame, sampling: Sampling = Sampling()) -> DataFrame:
    """Add a ``subset`` column: 'validation' for a stratified sample (10% by default) and 'train' for the rest.

    A sampled rating whose user or movie would have no training rows is reassigned to training, with ``returned``
    set to true. Only the sampled ratings are joined, and only once: the result is read from materialised tables.
    """
    sampled_df = select_columns(
        sampling.draw_validation(ratings), *ratings.columns, _drawn="size(held_out) > 0"
    )
    flagged_df = attach(
        sampled_df.filter("_drawn"),
        *_build_flag_lookups(sampled_df, "bool_and(_drawn)"),
    )
    subset_expr = f"IF({_NEITHER_FLAGGED}, 'validation', 'train')"
    assigned_df = materialize(
        select_columns(
            flagged_df,
            *ratings.columns,
            subset=subset_expr,
            returned=f"NOT {_NEITHER_FLAGGED}",
        )
    )
    return stack(
        [
            select_columns(
                sampled_df.filter("NOT _drawn"),
                *ratings.columns,
                subset="'train'",
                returned="false",
            ),
            assigned_df,
        ]
    )


def mark_validated(split_df: DataFrame) -> DataFrame:
    """Add a ``validated`` column that is true when the row's user and movie both appear in the validation set."""
    validation_df = split_df.filter(IS_VALIDATION)
    flagged_df = attach(
        split_df.filter(IS_TRAIN), *_build_flag_lookups(validation_df, "count(*) > 0")
    )
    train_df = with_columns(flagged_df, validated=_BOTH_FLAGGED).drop(
        *_FLAG_COLUMN_BY_KEY.values()
    )
    return stack([train_df, with_columns(validation_df, validated="true")])


def prune_training(split_df: DataFrame) -> DataFrame:
    """Drop training rows whose user or movie is missing from the validation set, in a single pass.

    This can remove the last training row of a validation user or movie; see ``prune_to_mutual_coverage``.
    """
    return mark_validated(split_df).filter("validated").drop("validated")


def prune_training_in_blocks(split_blocks: Blocks) -> DataFrame:
    """Apply the same filter as ``prune_training`` while preserving the block layout of the rows."""
    flagged_df = split_blocks.attach(
        split_blocks.rows,
        *_build_flag_lookups(split_blocks.rows.filter(IS_VALIDATION), "count(*) > 0"),
    )
    return flagged_df.filter(f"{IS_VALIDATION} OR {_BOTH_FLAGGED}").select(
        split_blocks.rows.columns
    )


def prune_to_mutual_coverage(split_df: DataFrame) -> DataFrame:
    """Return the largest part of a split in which both subsets have exactly the same users and movies.

    The first pass does nearly all of the pruning, and its result is materialised. Later passes rewrite no rows:
    they only extend the small lookups of excluded users and movies, until those reach a fixed point.
    """
    pruned_df = materialize(prune_training(split_df))
    exclusion_condition = (
        f"NOT (bool_or(_stays AND {IS_TRAIN}) AND bool_or(_stays AND {IS_VALIDATION}))"
    )
    marked_df = with_columns(pruned_df, _stays="true")
    previous_bytes = 0
    while True:
        exclusion_lookups = _build_flag_lookups(marked_df, exclusion_condition)
        current_bytes = sum(lookup.n_bytes for lookup in exclusion_lookups)
        if current_bytes == previous_bytes:
            return marked_df.filter("_stays").select(split_df.columns)
        marked_df = with_columns(
            attach(pruned_df, *exclusion_lookups), _stays=_NEITHER_FLAGGED
        )
        previous_bytes = current_bytes


def check_coverage(split_df: DataFrame) -> None:
    """Raise ``CoverageError`` unless every validation user and movie appears in the training set."""

    def count_validation_only_keys(key: str) -> int:
        keys_df = aggregate_by(split_df, key, untrained=f"bool_and({IS_VALIDATION})")
        return measure(keys_df, n="count_if(untrained)").n

    n_movies, n_users = map_concurrently(
        split_df.sparkSession, count_validation_only_keys, _FLAG_COLUMN_BY_KEY
    )
    if n_movies or n_users:
        raise CoverageError(
            f"{n_users} validation users and {n_movies} movies have no training row"
        )


def _build_flag_lookups(df: DataFrame, condition: str) -> list[Lookup]:
    """Build lookups of the movies and users whose rows meet an aggregate condition, each with its flag column."""

    def build_lookup(key: str) -> Lookup:
        return Lookup.of_query(
            aggregate_by(df, key, **{_FLAG_COLUMN_BY_KEY[key]: condition}).filter(
                _FLAG_COLUMN_BY_KEY[key]
            ),
            key,
        )

    return map_concurrently(df.sparkSession, build_lookup, _FLAG_COLUMN_BY_KEY)
