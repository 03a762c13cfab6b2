"""Schemas and readers for the rating service's input tables, each stored as ``<data_dir>/<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from halfstar.functions.validity import IS_VALID

SCHEMAS = {
    "ratings": "rating_id bigint, user_id bigint, movie_id bigint, rating double, ts bigint",
    "movies": "movie_id bigint, title string, genres string",
    "rating_lines": "line string, file_name string",
    "movie_lines": "line string",
    "rating_feed": (
        "event_id bigint, user_id bigint, movie_id bigint, rating double, ts bigint, received_at timestamp"
    ),
    "score_requests": "request_id bigint, user_id bigint, movie_id bigint, ts bigint",
    "movie_updates": (
        "update_id bigint, movie_id bigint, title string, genres string, removed boolean, "
        "changed_at timestamp"
    ),
}


def get_table_path(data_dir: str, name: str) -> str:
    """Return the path of an input table, which may be a single Parquet file or a directory of them."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(get_table_path(data_dir, name))


def read_valid_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the historical ratings that have no null fields and a finite rating. Duplicates are not removed."""
    return read_table(spark, data_dir, "ratings").filter(IS_VALID)
