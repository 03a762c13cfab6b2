"""Synthetic test data, including intentionally malformed rows."""

import math
from datetime import UTC, datetime
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq

from halfstar.plans import inputs_sql
from halfstar.sources.tables import SCHEMAS
from tests.compare import run_sql

LARGE_ID = 2**62 + 1
NOON_TS = 1_725_451_200  # Wednesday 4 September 2024, 12:00 UTC: the boundary between two calendar weeks
DAY = 86_400

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def to_utc_datetime(ts: float) -> datetime:
    return datetime.fromtimestamp(ts, UTC)


EDGE_CASE_ROWS = {
    "ratings": [
        (-1, None, -1, 3.0, NOON_TS),
        (-2, -1, None, 3.0, NOON_TS),
        (-3, -1, -1, None, None),
        (-4, -1, -1, math.nan, NOON_TS),
        (-5, -1, -1, -math.inf, NOON_TS),
        (-6, -1, -1, 10.0, NOON_TS),
        (-7, -1, -1, 10.0, NOON_TS),
        (-8, -1, -2, -1.0, NOON_TS - 1),
        (-9, LARGE_ID, -2, 3.3, -43_201),
        (-10, LARGE_ID + 1, -3, 3.3, 2**31),
        (-11, LARGE_ID + 1, -3, 3.3, 0),
        (-12, LARGE_ID, LARGE_ID, 0.0, NOON_TS),
        (-13, -4, -4, 4.0, NOON_TS),
        (-14, -5, -5, 4.5, NOON_TS),
    ],
    "movies": [
        (-1, None, None),
        (-2, "", ""),
        (-3, '"Quoted", The (1999) ', "|Heist||Heist| Heist|"),
        (-4, "Unreleased (2999)", "Féerie|Féerie|\U0001f3ac|Ａ"),
        (-6, "Never rated", "Lost"),
    ],
    "rating_lines": [
        (line, "odd name=50%:/.dat")
        for line in (
            "",
            "",
            "::::::",
            "1::2::3::4::",
            "1:::2::3::4",
            " -1 :: 007 :: -0.50 :: -43201 ",
            "1::2::3::4",
            "1::2::3::4",
            "1::2::3::4\r",
            "1::2::3::4 ",
            "1::2::3::\t4",
            "+1::2::3::4",
            "1::2::3.::4",
            "1::2::1e1::4",
            f"1::2::{'9' * 400}::4",
            f"{2**63}::2::3::4",
            f"{2**63 - 1}::{-(2**63)}::3::4",
        )
    ],
    "movie_lines": [
        (line,)
        for line in (
            "",
            "",
            "-9",
            "-8::A::B::C",
            " -08 ::A",
            "-8::A::B::C",
            "-7::\U0001f3ac",
            "-7::Ａ",
            "x:::",
        )
    ],
    "rating_feed": [
        (-1, -1, -1, 2.0, NOON_TS, to_utc_datetime(NOON_TS + DAY + 0.9)),
        (-1, -1, -1, 2.0, NOON_TS, to_utc_datetime(NOON_TS + DAY + 0.9)),
        (-2, -1, -1, 3.0, NOON_TS, to_utc_datetime(NOON_TS + 7 * DAY)),
        (-3, -1, -1, 4.0, NOON_TS + DAY, to_utc_datetime(NOON_TS + 8 * DAY + 1)),
        (-4, -9, -6, 4.0, NOON_TS + DAY + 1, to_utc_datetime(NOON_TS)),
        (-5, -9, -9, 1.0, -1, to_utc_datetime(NOON_TS)),
        (-6, None, -1, math.inf, None, to_utc_datetime(NOON_TS)),
        (-6, None, -1, math.inf, None, to_utc_datetime(NOON_TS)),
    ],
    "score_requests": [
        (-1, -1, -1, NOON_TS),
        (-2, -1, -1, NOON_TS - 1),
        (-3, -9, -9, -DAY - 1),
        (-4, None, None, None),
        (-5, LARGE_ID, -6, NOON_TS),
    ],
    "movie_updates": [
        (-1, -1, "Back again", None, False, to_utc_datetime(NOON_TS)),
        (-2, -1, None, None, True, to_utc_datetime(NOON_TS)),
        (-3, -2, None, None, True, to_utc_datetime(NOON_TS + 1)),
        (10**6, -2, "Too late", "Heist", False, to_utc_datetime(NOON_TS)),
        (-4, -20, None, None, True, to_utc_datetime(NOON_TS)),
        (-5, None, "No movie", "Heist", False, to_utc_datetime(NOON_TS)),
    ],
}


class SyntheticDataset(NamedTuple):
    """A data directory, its valid ratings with model features and ``subset``, and each movie's true latent factors."""

    folder: str
    ratings: pd.DataFrame
    traits: dict[int, np.ndarray]

    @property
    def train(self) -> pd.DataFrame:
        return self.ratings[self.ratings.subset == "train"]

    @property
    def validation(self) -> pd.DataFrame:
        return self.ratings[self.ratings.subset == "validation"]


def as_table(name: str, rows: list[tuple]) -> pa.Table:
    fields = [field.split() for field in SCHEMAS[name].split(", ")]
    schema = pa.schema([(column, _ARROW_TYPES[dtype]) for column, dtype in fields])
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def write_tables(output_dir: Path, **rows: list[tuple]) -> str:
    """Write every table as Parquet and return the directory. Tables with no rows given are written empty."""
    for name in SCHEMAS:
        pq.write_table(
            as_table(name, rows.get(name, [])), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def copy_with_edge_case_rows(source_dir: Path, output_dir: Path) -> str:
    for name, rows in EDGE_CASE_ROWS.items():
        edge_case_table = as_table(name, rows)
        source_table = pq.read_table(source_dir / f"{name}.parquet").cast(
            edge_case_table.schema
        )
        pq.write_table(
            pa.concat_tables([source_table, edge_case_table]),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def build_synthetic_dataset(
    output_dir: Path, n_users: int = 150, n_movies: int = 70, n_ratings: int = 4000
) -> SyntheticDataset:
    """Sample movies by popularity and user affinity, then generate ratings from biases, latent factors and noise."""
    rng = np.random.default_rng(7)
    user_factors = rng.normal(0, 0.7, (n_users, 2))
    movie_factors = rng.normal(0, 0.7, (n_movies, 2))
    user_bias = rng.normal(0, 0.4, n_users)
    movie_bias = rng.normal(0, 0.5, n_movies)
    activity = 1 / np.arange(1, n_users + 1) ** 0.6
    users = rng.choice(n_users, n_ratings, p=activity / activity.sum())
    logits = user_factors[users] @ movie_factors.T - 0.6 * np.log(
        np.arange(1, n_movies + 1)
    )
    movies = (logits + rng.gumbel(size=logits.shape)).argmax(axis=1)
    ratings = (
        3
        + user_bias[users]
        + movie_bias[movies]
        + (user_factors[users] * movie_factors[movies]).sum(axis=1)
    )
    ratings = np.clip(
        np.rint(2 * (ratings + rng.normal(0, 0.3, n_ratings))) / 2, 0.5, 5
    )
    timestamps = NOON_TS - rng.integers(0, 700 * DAY, n_ratings)
    genres = ["Heist", "Farce", "Heist|Farce", "Saga", "Saga|Heist", None]
    data_dir = write_tables(
        output_dir,
        ratings=[
            *zip(range(n_ratings), users * 2**33, movies * 2**33, ratings, timestamps),
            *EDGE_CASE_ROWS["ratings"],
        ],
        movies=[
            *((m * 2**33, f"Movie {m}", genres[m % 6]) for m in range(n_movies - 2)),
            *EDGE_CASE_ROWS["movies"],
        ],
    )
    sql = inputs_sql.build_query(
        inputs_sql.LABELLED_CTE,
        inputs_sql.features_cte("whole", "labelled"),
        "FROM whole",
    )
    return SyntheticDataset(
        data_dir,
        run_sql(data_dir, sql).to_pandas(),
        {m * 2**33: movie_factors[m] for m in range(n_movies)},
    )
