"""Jobs that inspect, enrich and split the typed rating log."""

from pyspark.sql import DataFrame, SparkSession

from halfstar.frames import (
    count_rows,
    with_columns,
    select_columns,
    create_small_df,
    stack,
)
from halfstar.functions.genres import genre_pieces
from halfstar.operators.audit import count_findings, find_invalid_rows
from halfstar.operators.features import with_calendar
from halfstar.operators.lookup import Lookup, attach
from halfstar.operators.sampling import Sampling, Strata
from halfstar.operators.splitting import (
    check_coverage,
    prune_to_mutual_coverage,
    split_ratings,
)
from halfstar.plans.inputs import InputTables, Subsets
from halfstar.sources.outputs import Output
from halfstar.sources.tables import read_table, read_valid_ratings


def preview_ratings(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, n_rows: int = 3
) -> DataFrame:
    """Return the first ``n_rows`` ratings by ID, including invalid ones, with their movie's title and genres.

    Reports the schema as ``columns``.
    """
    first_rows = (
        read_table(spark, data_dir, "ratings").orderBy("rating_id").limit(n_rows)
    )
    movies = read_table(spark, data_dir, "movies").join(
        first_rows.select("movie_id"), "movie_id", "left_semi"
    )
    preview = first_rows.join(movies, "movie_id", "left").select(
        *first_rows.columns, "title", "genres"
    )
    Output.for_job(spark, "preview_ratings", out_dir).report(
        "columns", **dict(preview.dtypes)
    )
    return preview


def audit_ratings(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count null fields, invalid ratings, uncatalogued movies and duplicates in the rating log.

    Writes invalid rows to ``quarantine`` with their validation errors.
    """
    ratings = read_table(spark, data_dir, "ratings")
    Output.for_job(spark, "audit_ratings", out_dir).write(
        "quarantine", find_invalid_rows(ratings)
    )
    return count_findings(ratings, read_table(spark, data_dir, "movies"))


def enrich_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join every rating to its movie's title and genres; ``in_catalogue`` flags the rows that matched."""
    ratings = read_table(spark, data_dir, "ratings")
    catalogue = Lookup.of_table(
        with_columns(read_table(spark, data_dir, "movies"), listed="true"), "movie_id"
    )
    enriched = attach(ratings, catalogue)
    return select_columns(
        enriched, *ratings.columns, "title", "genres", in_catalogue="listed IS NOT NULL"
    )


def time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive every rating's calendar week (the nearest Sunday) and week of the year, in UTC."""
    return with_calendar(
        read_table(spark, data_dir, "ratings").select("rating_id", "ts")
    )


def explode_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each movie's genre string into one row per token, kept verbatim so the string can be rebuilt."""
    movies = read_table(spark, data_dir, "movies")
    exploded = movies.selectExpr(
        "movie_id", f"posexplode({genre_pieces('genres')}) AS (index, genre)"
    )
    return select_columns(exploded, "movie_id", position="index + 1", genre="genre")


def rating_strata(
    spark: SparkSession, data_dir: str, sampling: Sampling = Sampling()
) -> DataFrame:
    """Return the rating quartile strata used for stratified sampling, with their sizes and holdout quotas."""
    strata = Strata.of(read_valid_ratings(spark, data_dir))
    strata_stats = zip(
        strata.breaks,
        strata.breaks[1:] or strata.breaks,
        strata.sizes,
        strata.quotas(sampling.share),
    )
    return create_small_df(
        spark,
        [
            (stratum, *stats)
            for stratum, stats in enumerate(strata_stats)
            if strata.sizes[stratum]
        ],
        "stratum int, lower_break double, upper_break double, n_ratings bigint, quota bigint",
    )


def stratified_holdout(
    spark: SparkSession, data_dir: str, sampling: Sampling = Sampling()
) -> DataFrame:
    """Draw a reproducible sample of an exact fraction (10% by default) of each rating stratum, rounded up."""
    sampled = sampling.draw_validation(read_valid_ratings(spark, data_dir).drop("ts"))
    return sampled.filter("size(held_out) > 0").select(
        "rating_id", "stratum", "user_id", "movie_id", "rating"
    )


def repeated_holdouts(
    spark: SparkSession, data_dir: str, sampling: Sampling = Sampling()
) -> DataFrame:
    """Draw five independent stratified 10% holdouts, numbered by ``rep``. Unlike folds, they may overlap."""
    sampled = sampling.draw_for_tuning(
        read_valid_ratings(spark, data_dir).select("rating_id", "rating")
    )
    return sampled.selectExpr("explode(held_out) AS rep", "rating_id", "stratum")


def train_validation_split(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    sampling: Sampling = Sampling(),
) -> DataFrame:
    """Create a stratified 90/10 split of the valid ratings, with every validation user and movie present in training.

    Publishes both sets as ``subsets``, checks their coverage and reports ``row_counts``.
    """
    out = Output.for_job(spark, "train_validation_split", out_dir)
    split = split_ratings(read_valid_ratings(spark, data_dir), sampling)
    train, validation = Subsets.of(split).publish(out)
    written = stack([train, validation])
    check_coverage(written)
    invalid_rows = find_invalid_rows(read_table(spark, data_dir, "ratings"))
    out.report(
        "row_counts",
        **count_rows(unusable=invalid_rows, train=train, validation=validation),
    )
    return written.select(
        "rating_id", "subset", "returned", "user_id", "movie_id", "rating"
    )


def prepare_model_tables(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    sampling: Sampling = Sampling(),
) -> DataFrame:
    """Build the training and validation sets with genre and calendar features.

    The training set is restricted to users and movies present in the validation set. Publishes both sets as
    ``subsets`` and reports the number of pruned rows in ``row_counts``.
    """
    out = Output.for_job(spark, "prepare_model_tables", out_dir)
    inputs = InputTables(spark, data_dir, sampling)
    train, validation = Subsets.of(inputs.prepared()).publish(out)
    counts = count_rows(usable=inputs.ratings, train=train, validation=validation)
    out.report(
        "row_counts",
        **counts,
        pruned=counts["usable"] - counts["train"] - counts["validation"],
    )
    return stack([train, validation])


def mutual_coverage(
    spark: SparkSession, data_dir: str, sampling: Sampling = Sampling()
) -> DataFrame:
    """Iteratively prune the split until the training and validation sets have the same users and movies."""
    split = split_ratings(read_valid_ratings(spark, data_dir), sampling)
    return prune_to_mutual_coverage(
        split.select("rating_id", "subset", "user_id", "movie_id")
    )
