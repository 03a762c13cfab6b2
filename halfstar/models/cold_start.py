"""Predict a movie's mean rating from catalogue metadata alone, using ridge regression on hashed features.

The features are a movie's individual genres, title tokens and release decade. They are hashed into ``N_HASH_FEATURES``
buckets, so they do not depend on other movies and the normal equations have a fixed size regardless of catalogue size.
A single aggregation builds the equations per fold. All fits and validation errors for penalty selection reuse them.
"""

import json
from dataclasses import asdict, dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from halfstar.frames import with_columns, measure, select_columns, aggregate_by
from halfstar.functions.genres import single_genres
from halfstar.functions.numeric import double, map_literal, rmse
from halfstar.functions.parsing import release_year
from halfstar.functions.validity import HIGHEST_STARS, LOWEST_STARS, clip_rating
from halfstar.models.effects import DEFAULT_LAMBDA
from halfstar.sources import files

N_FOLDS = 5
N_HASH_FEATURES = 2048

# Minimum number of ratings for a movie's mean to be stable enough to evaluate against.
MIN_RATINGS_FOR_EVAL = 10

# Candidate L2 penalties. Each shrinks a coefficient as if that many extra movies showed the feature has no effect.
PENALTIES = (3.0, 10.0, 30.0, 100.0, 300.0)

# Indices of the extra columns after the hashed features in the normal equations. The target comes last.
_INTERCEPT, _SELDOM_RATED, _TARGET = range(N_HASH_FEATURES, N_HASH_FEATURES + 3)

_RATING_MIDPOINT = f"({LOWEST_STARS} + {HIGHEST_STARS}) / 2"
_GENRE_FEATURES = (
    f"transform({single_genres('lower(genres)')}, genre -> 'genre ' || trim(genre))"
)
_TITLE_FEATURES = r"regexp_extract_all(lower(title), r'[\p{L}\p{M}\p{N}]+', 0)"
_DECADE_FEATURE = (
    f"array('decade ' || coalesce(string({release_year('title')} DIV 10), 'unknown'))"
)
_RAW_FEATURES = f"concat(coalesce({_GENRE_FEATURES}, array()), coalesce({_TITLE_FEATURES}, array()), {_DECADE_FEATURE})"
_HASHED_FEATURES = f"array_union(transform({_RAW_FEATURES}, tag -> int(pmod(xxhash64(tag), {N_HASH_FEATURES}))), array({_INTERCEPT}))"


@dataclass(frozen=True)
class EntryModel:
    """Ridge coefficients, as offsets from the rating scale midpoint, and the L2 penalty used to fit them."""

    penalty: float
    coefficients: list[float]

    def predict(self, movies: DataFrame) -> DataFrame:
        """Add a ``prediction`` on the rating scale from ``title`` and ``genres``, which may be null or unseen."""
        coefficients = f"from_json('{json.dumps(self.coefficients)}', 'array<double>')"
        raw_prediction = f"aggregate({_HASHED_FEATURES}, {_RATING_MIDPOINT}, (total, slot) -> total + {coefficients}[slot])"
        return with_columns(movies, prediction=clip_rating(raw_prediction))

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new JSON file."""
        files.write_json(spark, path, asdict(self))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "EntryModel":
        """Load a saved model."""
        return cls(**files.read_json(spark, path))


def with_folds_and_means(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Add ``fold``, ``n_ratings`` and ``mean_rating`` to every movie. The mean is null for unrated movies."""
    rating_stats = aggregate_by(
        ratings, "movie_id", n_ratings="count(*)", mean_rating="avg(rating)"
    )
    joined = movies.join(rating_stats, "movie_id", "left")
    return with_columns(
        joined,
        fold=f"int(pmod(movie_id, {N_FOLDS}))",
        n_ratings="coalesce(n_ratings, 0)",
    )


def fit_out_of_fold_models(movies: DataFrame) -> list[EntryModel]:
    """For each fold, fit a model on the other folds, holding one of them out first to select the penalty.

    A model with no rated movies to train on predicts the midpoint of the rating scale.
    """
    gram_matrices = _build_normal_equations(movies)

    def fit_fold(fold: int) -> EntryModel:
        validation_gram, *train_grams = (
            gram_matrices[(fold + offset) % N_FOLDS] for offset in range(1, N_FOLDS)
        )
        train_gram = sum(train_grams)
        best_penalty = min(
            PENALTIES,
            key=lambda penalty: _squared_error(
                validation_gram, _solve(train_gram, penalty)
            ),
        )
        return EntryModel(
            best_penalty, _solve(train_gram + validation_gram, best_penalty).tolist()
        )

    return [fit_fold(fold) for fold in range(N_FOLDS)]


def evaluate_against_baseline(predictions: DataFrame) -> dict[str, float | None]:
    """Return model and baseline RMSE on movies with enough ratings. The baseline is their out-of-fold mean."""
    eval_df = predictions.filter(f"n_ratings >= {MIN_RATINGS_FOR_EVAL}")
    out_of_fold_means = {
        f"without_{fold}": f"avg(IF(fold != {fold}, mean_rating, NULL))"
        for fold in range(N_FOLDS)
    }
    baselines = map_literal(
        dict(enumerate(map(double, measure(eval_df, **out_of_fold_means))))
    )
    metrics = {
        "rmse": rmse("prediction", "mean_rating"),
        "baseline_rmse": rmse(f"{baselines}[fold]", "mean_rating"),
    }
    return measure(eval_df, n_judged="count(*)", **metrics).asDict()


def _build_normal_equations(movies: DataFrame) -> np.ndarray:
    """Return the weighted Gram matrix of the features and the target for each fold.

    Each movie is weighted by the reliability of its mean. Movies with few ratings get an indicator column, so they
    inform the feature coefficients without biasing the intercept.
    """
    extra_indices = f"IF(n_ratings < {MIN_RATINGS_FOR_EVAL}, array({_SELDOM_RATED}, {_TARGET}), array({_TARGET}))"
    examples = select_columns(
        movies.filter("n_ratings > 0"),
        "fold",
        filled=f"sort_array(concat({_HASHED_FEATURES}, {extra_indices}))",
        target=f"{clip_rating('mean_rating')} - {_RATING_MIDPOINT}",
        weight=f"n_ratings / (n_ratings + {double(DEFAULT_LAMBDA)})",
    )
    exploded = examples.selectExpr("*", "posexplode(filled) AS (place, i)")
    index_pairs = with_columns(exploded, j="explode(slice(filled, 1, place + 1))")
    product = f"weight * IF(i = {_TARGET}, target, 1) * IF(j = {_TARGET}, target, 1)"
    lower_triangles = aggregate_by(
        index_pairs, "fold", "i", "j", total=f"sum({product})"
    ).toArrow()
    fold, i, j, total = (column.to_numpy() for column in lower_triangles.columns)
    gram_matrices = np.zeros((N_FOLDS, _TARGET + 1, _TARGET + 1))
    gram_matrices[fold, i, j] = gram_matrices[fold, j, i] = total
    return gram_matrices


def _solve(gram: np.ndarray, penalty: float) -> np.ndarray:
    """Solve for the ridge coefficients. Unobserved features get zero, and the intercept is not penalised."""
    active_indices = np.flatnonzero(gram.diagonal()[:_TARGET])
    matrix = gram[np.ix_(active_indices, active_indices)] + np.diag(
        penalty * (active_indices != _INTERCEPT)
    )
    coefficients = np.zeros(_TARGET)
    coefficients[active_indices] = np.linalg.solve(
        matrix, gram[active_indices, _TARGET]
    )
    return coefficients


def _squared_error(gram: np.ndarray, coefficients: np.ndarray) -> float:
    augmented = np.append(coefficients, -1)
    return augmented @ gram @ augmented
