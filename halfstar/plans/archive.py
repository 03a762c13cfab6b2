"""Jobs that read raw text files, from ingestion to the end-to-end analysis.

Functions that take ``TextFiles`` work on any archive. Jobs that take ``data_dir`` first unpack the archive
stored in the ``rating_lines`` and ``movie_lines`` tables.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from halfstar.frames import count_rows, with_columns, stack
from halfstar.models.tuning import SWEEP_LAMBDAS
from halfstar.operators.features import build_genre_lookup
from halfstar.operators.ingest import (
    RATING_FIELD_PARSERS,
    ValidationResult,
    validate_movie_lines,
    validate_rating_lines,
)
from halfstar.operators.sampling import Sampling
from halfstar.operators.splitting import check_coverage, split_ratings
from halfstar.plans.evaluation import compare_models
from halfstar.plans.exploration import explore
from halfstar.plans.inputs import Subsets, prepare_split
from halfstar.session import run_concurrently
from halfstar.sources.archive import TextFiles, unpack
from halfstar.sources.files import list_file_metadata
from halfstar.sources.outputs import Output
from halfstar.sources.tables import get_table_path

_ARCHIVE_TABLES = ("rating_lines", "movie_lines")


def ingest_rating_log(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse the raw rating files, returning every line with its status. See ``load_ratings``."""
    out = Output.for_job(spark, "ingest_rating_log", out_dir)
    result = load_ratings(*unpack(spark, data_dir, "rating_lines"), out)
    return _union_accepted_and_rejected(result).select(
        "rating_id", "status", *RATING_FIELD_PARSERS
    )


def ingest_catalogue(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse the raw catalogue file, returning every line with its status. See ``load_movies``."""
    out = Output.for_job(spark, "ingest_catalogue", out_dir)
    result = load_movies(*unpack(spark, data_dir, "movie_lines"), out)
    return _union_accepted_and_rejected(result).select(
        "line", "status", "movie_id", "title", "genres"
    )


def archive_to_model_tables(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build model-ready training and validation rows from the raw archive. See ``build_model_tables``."""
    out = Output.for_job(spark, "archive_to_model_tables", out_dir)
    return stack(build_model_tables(*unpack(spark, data_dir, *_ARCHIVE_TABLES), out))


def archive_to_scores(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build exploration tables, a tuned model and its scores from the raw archive. See ``analyse_archive``."""
    out = Output.for_job(spark, "archive_to_scores", out_dir)
    source_paths = [get_table_path(data_dir, table) for table in _ARCHIVE_TABLES]
    return analyse_archive(
        *unpack(spark, data_dir, *_ARCHIVE_TABLES), out, origins=source_paths
    )


def load_ratings(rating_files: TextFiles, out: Output) -> ValidationResult:
    """Publish ``ratings``, with valid lines in ``accepted`` and invalid lines in ``rejected`` with a reason."""
    return ValidationResult(
        *out.write_together(
            "ratings", **validate_rating_lines(rating_files.read(out.spark))._asdict()
        )
    )


def load_movies(movie_files: TextFiles, out: Output) -> ValidationResult:
    """Publish ``movies``, with deduplicated movies in ``accepted`` and all other lines in ``rejected`` with a reason."""
    return ValidationResult(
        *out.write_together(
            "movies", **validate_movie_lines(movie_files.read(out.spark))._asdict()
        )
    )


def build_model_tables(
    rating_files: TextFiles,
    movie_files: TextFiles,
    out: Output,
    prune: bool = True,
    sampling: Sampling = Sampling(),
) -> Subsets:
    """Load, split, check coverage, prune and add features, then publish ``subsets`` and ``row_counts``."""
    ratings, movies = run_concurrently(
        out.spark,
        lambda: load_ratings(rating_files, out),
        lambda: load_movies(movie_files, out),
    )
    split_df = split_ratings(ratings.accepted, sampling)
    check_coverage(split_df)
    subsets = Subsets.of(
        prepare_split(split_df, build_genre_lookup(movies.accepted), prune)
    ).publish(out)
    counts = count_rows(
        ratings=ratings.accepted,
        rejected_ratings=ratings.rejected,
        movies=movies.accepted,
        rejected_movies=movies.rejected,
        **subsets._asdict(),
    )
    out.report(
        "row_counts",
        **counts,
        train_before_pruning=counts["ratings"] - counts["validation"],
    )
    return subsets


def analyse_archive(
    rating_files: TextFiles,
    movie_files: TextFiles,
    out: Output,
    lambdas: Sequence[float] = SWEEP_LAMBDAS,
    prune: bool = True,
    sampling: Sampling = Sampling(),
    origins: Sequence[str] = (),
) -> DataFrame:
    """Run the full analysis in three stages (tables, exploration, model) and return the eight scores.

    A rerun with the same ``out`` skips completed stages unless the input files or settings have changed. If the
    text files are fresh copies, pass their source paths as ``origins`` to use those for change detection instead.
    """
    source_paths = origins or [rating_files.path, movie_files.path]
    inputs = [
        prune,
        sampling.seed,
        str(sampling.share),
        *(list_file_metadata(out.spark, path) for path in source_paths),
    ]
    out.run_stage(
        "tables",
        inputs,
        lambda: build_model_tables(rating_files, movie_files, out, prune, sampling),
    )
    subsets = Subsets.read(out)
    model_inputs = [*inputs, sampling.n_holdouts, *lambdas]
    run_concurrently(
        out.spark,
        lambda: out.run_stage(
            "exploration", inputs, lambda: explore(subsets.train, out)
        ),
        lambda: out.run_stage(
            "model",
            model_inputs,
            lambda: compare_models(subsets, out, lambdas, sampling),
        ),
    )
    return out.read("scores")


def _union_accepted_and_rejected(result: ValidationResult) -> DataFrame:
    return stack([with_columns(result.accepted, status="'ok'"), result.rejected])
