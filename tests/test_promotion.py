"""Test that promotion requires a significant improvement and that decisions survive interruptions and reruns."""

import pytest

from halfstar import cli
from halfstar.models.additive import AdditiveModel
from halfstar.models.effects import Shrinkage
from halfstar.models.promotion import PromotionRegistry, StaleTrialError
from halfstar.plans import maintenance, maintenance_sql
from halfstar.sources import files
from halfstar.sources.tables import get_table_path
from tests.compare import assert_tables_equal, run_sql
from tests.made_up import NOON_TS, as_table, to_utc_datetime, write_tables


@pytest.fixture(scope="module")
def always(spark, tmp_path_factory):
    """Save constant-prediction models and return their directories, keyed by predicted rating."""
    model_dirs = {
        rating: str(tmp_path_factory.mktemp("model") / "saved") for rating in (2, 3, 4)
    }
    for rating, model_dir in model_dirs.items():
        AdditiveModel(float(rating), 100 * rating, Shrinkage(), {}).save(
            spark, model_dir
        )
    return model_dirs


def make_rating_events(*ratings):
    return [
        (event_id, 1, 1, float(rating), NOON_TS, to_utc_datetime(NOON_TS))
        for event_id, rating in enumerate(ratings)
    ]


def judge(out, current_dir, candidate_dir, events):
    feed, movies = (
        out.spark.createDataFrame(as_table(*table))
        for table in [("rating_feed", events), ("movies", [])]
    )
    return {
        row.model: row
        for row in PromotionRegistry(out)
        .judge(current_dir, candidate_dir, feed, movies)
        .collect()
    }


def stop(*_):
    raise InterruptedError


def test_significantly_better_candidate_is_promoted_and_recorded(spark, out, always):
    scores = judge(out, always[3], always[4], make_rating_events(4, 4, 5, 5, "nan") * 2)
    assert scores["candidate"][1:] == pytest.approx(
        (400, 4, 0.5**0.5, 2, 3**-0.5, True)
    )
    assert scores["current"][1:] == pytest.approx(
        (300, 4, 2.5**0.5, -2, 3**-0.5, False)
    )
    assert PromotionRegistry(out).live_model().mu == 4
    assert AdditiveModel.load(spark, always[3]).mu == 3
    [predictions] = out.read_together("trials", "predictions")
    assert sorted(predictions.collect()) == [
        (0, 4, 3, 4),
        (1, 4, 3, 4),
        (2, 5, 3, 4),
        (3, 5, 3, 4),
    ]
    decision = files.read_json(spark, f"{out.current('trials')}/verdict.json")
    assert decision["scores"] == [
        scores["current"].asDict(),
        scores["candidate"].asDict(),
    ]


@pytest.mark.parametrize("stars", [(), (5,), (3.5, 3.5), (5, 5, 2), (1, 2)])
def test_current_model_stays_live_without_significant_improvement(out, always, stars):
    scores = judge(out, always[3], always[4], make_rating_events(*stars))
    assert (scores["current"].is_live, scores["candidate"].is_live) == (True, False)
    assert PromotionRegistry(out).live_folder() == always[3]


def test_interruption_or_rerun_does_not_change_decision(out, always, monkeypatch):
    promoted_scores = judge(out, always[2], always[3], make_rating_events(3, 3))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(files, "write_json", stop)
        judge(out, always[3], always[4], make_rating_events(4, 4))
    assert PromotionRegistry(out).live_folder() == always[3]

    rejected_scores = judge(out, always[3], always[4], make_rating_events(3, 3))
    assert judge(out, always[3], always[4], make_rating_events(4, 4)) == rejected_scores
    assert judge(out, always[2], always[3], make_rating_events(2, 2)) == promoted_scores
    with pytest.raises(StaleTrialError):
        judge(out, always[2], always[4], make_rating_events(2, 2))
    assert PromotionRegistry(out).live_folder() == always[3]


def test_promote_command_compares_two_saved_models(out, always, tmp_path):
    data_dir = write_tables(tmp_path, rating_feed=make_rating_events(4, 4))
    table_args = [
        "--events",
        get_table_path(data_dir, "rating_feed"),
        "--movies",
        get_table_path(data_dir, "movies"),
    ]
    cli.main(
        [
            "promote",
            "--current",
            always[3],
            "--candidate",
            always[4],
            *table_args,
            "--out",
            out.folder,
        ]
    )
    assert PromotionRegistry(out).live_folder() == always[4]


def test_promotion_job_fits_models_once_without_broadcasts(
    spark, sample_dir, out, no_broadcasts, monkeypatch
):
    expected = run_sql(sample_dir, maintenance_sql.PROMOTE_MODEL)
    assert_tables_equal(
        maintenance.promote_model(spark, sample_dir, out.folder), expected
    )
    monkeypatch.setattr(maintenance, "EffectFits", stop)
    assert_tables_equal(
        maintenance.promote_model(spark, sample_dir, out.folder), expected
    )
    assert len(out.versions("trials").committed()) == 1
    for row in expected.to_pylist():
        assert (
            AdditiveModel.load(
                spark, f"{out.current('models')}/{row['model']}"
            ).n_ratings
            == row["n_train"]
        )
