"""Batch jobs that update stored tables and models."""

from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from halfstar.frames import select_columns, stack, aggregate_by
from halfstar.functions.validity import IS_VALID
from halfstar.models.additive import AdditiveModel, read_model_table
from halfstar.models.effects import FULL_MODEL
from halfstar.models.fitting import EffectFits, TrainingSplits
from halfstar.models.promotion import PromotionRegistry
from halfstar.operators.features import MODEL_COLUMNS
from halfstar.operators.merging import Catalogue, CurrentRatings
from halfstar.plans.inputs import InputTables
from halfstar.session import map_concurrently
from halfstar.sources.landing import deliveries
from halfstar.sources.outputs import Output
from halfstar.sources.tables import read_table
from halfstar.sources.workspace import new_scratch_path, materialize

TEST_FROM = datetime(2025, 1, 1, tzinfo=UTC)


def merge_rating_feed(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert the feed into the ratings log batch by batch, and return the latest rating per user and movie.

    Maintains ``current_ratings`` and writes invalid events to ``quarantine``.
    """
    current_ratings = CurrentRatings(
        Output.for_job(spark, "merge_rating_feed", out_dir)
    )
    current_ratings.start_from(read_table(spark, data_dir, "ratings"))
    for events in deliveries(spark, data_dir, "rating_feed"):
        current_ratings.apply(events)
    return current_ratings.read()


def merge_catalogue(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge inserts, updates and deletes into the catalogue batch by batch, and return the result.

    Maintains ``catalogue`` and writes updates with no movie ID to ``quarantine``.
    """
    catalogue = Catalogue(Output.for_job(spark, "merge_catalogue", out_dir))
    catalogue.start_from(read_table(spark, data_dir, "movies"))
    for updates in deliveries(spark, data_dir, "movie_updates"):
        catalogue.apply(updates)
    return catalogue.read()


def refresh_model(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Refit with the feed's ratings appended to the log, and return every effect before and after.

    Both models are fitted in the same passes over the data and published as successive versions of ``model``: the old
    version stays readable, and readers switch to the new one only once it is committed. If the output directory
    already has a model, only the new one is published, so a rerun never rolls readers back.
    """
    out = Output.for_job(spark, "refresh_model", out_dir)
    old_model, new_model = _fit_before_and_after_append(
        InputTables(spark, data_dir), read_table(spark, data_dir, "rating_feed")
    )

    def save_and_reload(model: AdditiveModel, prefix: str, publish: bool) -> DataFrame:
        save = partial(model.save, spark)
        model_dir = (
            out if publish else Output(spark, new_scratch_path(spark))
        ).publish("model", save)
        return read_model_table(spark, model_dir).toDF(
            "effect", "level", f"{prefix}_n", f"{prefix}_value"
        )

    is_first_run = not out.versions("model").committed()
    return aggregate_by(
        stack(
            [
                save_and_reload(old_model, "old", publish=is_first_run),
                save_and_reload(new_model, "new", publish=True),
            ]
        ),
        "effect",
        "level",
        old_n="coalesce(max(old_n), 0)",
        old_value="max(old_value)",
        new_n="max(new_n)",
        new_value="max(new_value)",
    )


def promote_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    test_from: datetime = TEST_FROM,
) -> DataFrame:
    """Promote a refitted model only if it significantly outperforms the current one on the latest feed ratings.

    The current model is fitted on the log, and the candidate also on the events received before ``test_from``; the
    remaining events are the test set for both. The two models are published as ``models`` on the first run in an
    output directory, and their predictions and the promotion decision as ``trials``. A rerun resumes that evaluation,
    or returns its result if it is complete. To compare previously saved models, use ``PromotionRegistry.judge``.
    """
    out = Output.for_job(spark, "promote_model", out_dir)
    inputs = InputTables(spark, data_dir)
    feed = read_table(spark, data_dir, "rating_feed")
    is_test = col("received_at") >= test_from
    if not out.versions("models").committed():
        models = dict(
            zip(
                ("current", "candidate"),
                _fit_before_and_after_append(inputs, feed.filter(~is_test)),
            )
        )
        with out.versions("models").new() as version:
            map_concurrently(
                spark,
                lambda name: models[name].save(spark, f"{version.path}/{name}"),
                models,
            )
    models_dir = out.current("models")
    return PromotionRegistry(out).judge(
        f"{models_dir}/current",
        f"{models_dir}/candidate",
        feed.filter(is_test),
        inputs.movies,
    )


def _fit_before_and_after_append(
    inputs: InputTables, feed: DataFrame
) -> tuple[AdditiveModel, AdditiveModel]:
    """Fit two models in the same passes: one on the log, and one on the log plus the valid, deduplicated events."""
    events = feed.filter(IS_VALID).drop("received_at").distinct()
    combined_df = stack(
        [
            select_columns(inputs.ratings, "*", live="false"),
            select_columns(events, "*", rating_id="event_id", live="true"),
        ]
    )
    features_df = materialize(
        inputs.with_features(combined_df).select("rating_id", "live", *MODEL_COLUMNS)
    )
    fits = EffectFits(
        features_df, [FULL_MODEL], TrainingSplits([0, 1], "split = 1 OR NOT live")
    )
    return fits.model(FULL_MODEL, 0), fits.model(FULL_MODEL, 1)
