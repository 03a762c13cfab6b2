"""Prediction and persistence for a fitted additive model."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from halfstar.frames import with_columns, select_columns, stack, aggregate_by
from halfstar.functions.numeric import double
from halfstar.models.effects import Effect, Shrinkage
from halfstar.operators.lookup import Lookup, attach, total_bytes_sql
from halfstar.sources import files

MODEL_SCHEMA = "effect string, level string, n bigint, value double"


@dataclass(frozen=True)
class AdditiveModel:
    """The global mean ``mu`` and one distributed lookup table per effect, with key, support and term columns."""

    mu: float | None
    n_ratings: int
    shrinkage: Shrinkage
    tables: dict[Effect, Lookup]

    @property
    def prediction(self) -> str:
        """The SQL expression for the prediction. Requires the term columns added by ``with_terms``."""
        return " + ".join([double(self.mu), *(effect.term for effect in self.tables)])

    def with_terms(self, df: DataFrame) -> DataFrame:
        """Add each effect's term and support columns. Both are null for levels not seen during fitting."""
        return attach(df, *self.tables.values())

    def predict(self, df: DataFrame) -> DataFrame:
        """Add the terms and an unclipped ``prediction``, which is null if any level is unseen."""
        return with_columns(self.with_terms(df), prediction=self.prediction)

    def predict_with_fallback(self, df: DataFrame) -> DataFrame:
        """Like ``predict``, but unseen levels contribute zero and are counted in ``n_missing``."""
        terms = [effect.term for effect in self.tables]
        return with_columns(
            self.with_terms(df),
            prediction=" + ".join(
                [double(self.mu), *(f"coalesce({term}, 0)" for term in terms)]
            ),
            n_missing=" + ".join(["0", *(f"int({term} IS NULL)" for term in terms)]),
        )

    def residuals(self, ratings: DataFrame) -> DataFrame:
        """Like ``predict``, but also add the ``residual`` of each rating."""
        return with_columns(self.predict(ratings), residual="rating - prediction")

    def through(self, last_effect: Effect) -> "AdditiveModel":
        """Return the submodel up to and including ``last_effect``. Earlier effects do not depend on later ones."""
        shrinkage = self.shrinkage.through(last_effect)
        tables = {effect: self.tables[effect] for effect in shrinkage.effects}
        return AdditiveModel(self.mu, self.n_ratings, shrinkage, tables)

    def as_table(self, spark: SparkSession) -> DataFrame:
        """Return the model as a DataFrame with ``MODEL_SCHEMA``. The mean is effect 'mu' with an empty level."""
        mean_sql = f"SELECT 'mu' AS effect, '' AS level, {self.n_ratings}L AS n, {double(self.mu)} AS value"
        effect_dfs = (
            select_columns(
                table.rows,
                effect=f"'{e.name}'",
                level=f"string({e.key})",
                n=e.support,
                value=e.term,
            )
            for e, table in self.tables.items()
        )
        return stack([spark.sql(mean_sql), *effect_dfs])

    def save(self, spark: SparkSession, model_dir: str) -> None:
        """Write the model to a new directory: Parquet partitioned by effect, plus the mean and lambdas as JSON."""
        self.as_table(spark).write.partitionBy("effect").parquet(f"{model_dir}/effects")
        metadata = {
            "mu": self.mu,
            "n_ratings": self.n_ratings,
            "lambda": self.shrinkage._asdict(),
        }
        files.write_json(spark, f"{model_dir}/model.json", metadata)

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> "AdditiveModel":
        """Load a saved model. The effect tables stay distributed; only their sizes are collected to the driver."""
        metadata = files.read_json(spark, f"{model_dir}/model.json")
        shrinkage = Shrinkage(**metadata["lambda"])
        model_df = read_model_table(spark, model_dir)
        bytes_by_effect = dict(
            aggregate_by(
                model_df, "effect", n_bytes=total_bytes_sql(model_df)
            ).collect()
        )

        def build_lookup(effect: Effect) -> Lookup:
            effect_df = model_df.filter(f"effect = '{effect.name}'").selectExpr(
                f"CAST(level AS {effect.key_type}) AS {effect.key}",
                f"n AS {effect.support}",
                f"value AS {effect.term}",
            )
            return Lookup(
                effect_df,
                effect.key,
                bytes_by_effect.get(effect.name, 0),
                effect.has_null_level,
            )

        tables = {effect: build_lookup(effect) for effect in shrinkage.effects}
        return cls(metadata["mu"], metadata["n_ratings"], shrinkage, tables)


def read_model_table(spark: SparkSession, model_dir: str) -> DataFrame:
    """Read a saved model as a DataFrame with ``MODEL_SCHEMA``."""
    return (
        spark.read.schema(MODEL_SCHEMA)
        .parquet(f"{model_dir}/effects")
        .select("effect", "level", "n", "value")
    )
