"""Input loading and preparation steps shared across jobs."""

from collections.abc import Callable
from functools import cached_property, partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from halfstar.models.additive import AdditiveModel
from halfstar.operators.blocks import BLOCK_COLUMN, Blocks, exceeds_broadcast_limit
from halfstar.operators.features import (
    MODEL_COLUMNS,
    build_genre_lookup,
    with_calendar,
    with_model_features,
)
from halfstar.operators.lookup import Lookup
from halfstar.operators.sampling import Sampling
from halfstar.operators.splitting import (
    IS_TRAIN,
    IS_VALIDATION,
    prune_training_in_blocks,
    prune_training,
    split_ratings,
)
from halfstar.sources.outputs import Output
from halfstar.sources.tables import read_table, read_valid_ratings
from halfstar.sources.workspace import RATINGS_CODEC, drop_scratch_table, materialize


class Subsets(NamedTuple):
    """The training and validation sets of a split."""

    train: DataFrame
    validation: DataFrame

    @classmethod
    def of(cls, split_df: DataFrame) -> "Subsets":
        """Separate rows into training and validation sets by the ``subset`` column."""
        return cls(split_df.filter(IS_TRAIN), split_df.filter(IS_VALIDATION))

    @classmethod
    def read(cls, out: Output) -> "Subsets":
        """Read the latest published training and validation sets."""
        return cls(*out.read_together("subsets", *cls._fields))

    def publish(self, out: Output) -> "Subsets":
        """Write ``train`` and ``validation`` as one version of ``subsets``, and return the written tables."""
        return Subsets(*out.write_together("subsets", **self._asdict()))


class InputTables:
    """The input tables of a data directory, with helpers to prepare them for modelling."""

    def __init__(
        self, spark: SparkSession, data_dir: str, sampling: Sampling = Sampling()
    ) -> None:
        self.sampling = sampling
        self.ratings = read_valid_ratings(spark, data_dir)
        self.movies = read_table(spark, data_dir, "movies")

    @cached_property
    def genres(self) -> Lookup:
        """The movie-to-genres lookup, cached so that its size is computed only once."""
        return build_genre_lookup(self.movies)

    @cached_property
    def n_ratings(self) -> int:
        """The number of valid ratings."""
        return self.ratings.count()

    def with_features(self, df: DataFrame) -> DataFrame:
        """Add genre and calendar features to ratings or prediction requests."""
        return with_model_features(df, self.genres)

    def model_rows(self) -> DataFrame:
        """Return all valid ratings with features, materialized only if each pass would otherwise repeat a shuffle."""
        features_df = self.with_features(self.ratings).select(
            "rating_id", *MODEL_COLUMNS
        )
        return features_df if self.genres.is_broadcast else materialize(features_df)

    def model_blocks(self) -> Blocks:
        """Return ``model_rows`` for a multi-pass fit. Large inputs are partitioned into blocks with one shuffle."""
        if not exceeds_broadcast_limit(self.ratings.sparkSession, self.n_ratings):
            return Blocks(self.model_rows())
        blocks = self._deal(self.ratings)
        return blocks.holding(self._store_with_genres(blocks, blocks.rows))

    def prepared(self, prune: bool = True) -> DataFrame:
        """Split the ratings and add features. Pruning limits training to users and movies in the validation set."""
        return prepare_split(
            split_ratings(self.ratings, self.sampling), self.genres, prune
        )

    def subsets(self, prune: bool = True) -> Subsets:
        """Materialize ``prepared`` and separate it into training and validation sets."""
        return Subsets.of(materialize(self.prepared(prune), RATINGS_CODEC))

    def subsets_in_blocks(self, prune: bool = True) -> tuple[Blocks, DataFrame]:
        """Return ``subsets`` for a multi-pass fit. Large inputs are partitioned, then pruned and joined per block."""
        if not exceeds_broadcast_limit(self.ratings.sparkSession, self.n_ratings):
            train, validation = self.subsets(prune)
            return Blocks(train), validation
        blocks = self._deal(split_ratings(self.ratings, self.sampling), "subset")
        train, validation = Subsets.of(
            self._store_with_genres(
                blocks, prune_training_in_blocks(blocks) if prune else blocks.rows
            )
        )
        return blocks.holding(train), validation.drop(BLOCK_COLUMN)

    def _deal(self, ratings: DataFrame, *extra_columns: str) -> Blocks:
        """Partition ratings into blocks, omitting ``genres`` because it would double the shuffle size."""
        columns = [
            name
            for name in ("rating_id", *extra_columns, *MODEL_COLUMNS)
            if name != "genres"
        ]
        return Blocks.of(with_calendar(ratings), *columns, n_rows=self.n_ratings)

    def _store_with_genres(self, blocks: Blocks, df: DataFrame) -> DataFrame:
        """Join genres to ``df`` (a subset of ``blocks``), materialize it, and drop the original scratch table."""
        features_df = blocks.store(blocks.attach(df, self.genres)).rows
        drop_scratch_table(blocks.rows)
        return features_df


def prepare_split(split_df: DataFrame, genres: Lookup, prune: bool) -> DataFrame:
    """Add model features to already split ratings, optionally pruning the training set."""
    features_df = with_model_features(
        prune_training(split_df) if prune else split_df, genres.skewed_like(split_df)
    )
    return features_df.select("rating_id", "subset", *MODEL_COLUMNS)


def load_or_fit_model(
    out: Output, model_dir: str | None, fit_model: Callable[[], AdditiveModel]
) -> AdditiveModel:
    """Load the model from ``model_dir`` if given, else the job's own, fitting and publishing it on the first run."""
    if model_dir or out.versions("model").committed():
        return AdditiveModel.load(out.spark, model_dir or out.current("model"))
    return publish_model(out, fit_model())


def publish_model(out: Output, model: AdditiveModel) -> AdditiveModel:
    """Publish a model as the job's current version, and return it reloaded from storage as other jobs would see it."""
    return AdditiveModel.load(
        out.spark, out.publish("model", partial(model.save, out.spark))
    )
