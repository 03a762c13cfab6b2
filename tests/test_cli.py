"""Test the CLI, including resuming the end-to-end analysis of a raw archive."""

import pytest

from halfstar import cli
from halfstar.plans import archive, archive_sql
from tests.compare import assert_tables_equal, run_sql
from tests.made_up import write_tables


def test_run_writes_and_prints_result(spark, world, out, capsys):
    cli.main(["run", "global_mean", "--data", world.folder, "--out", out.folder])
    assert out.read("result").first().n_ratings == len(world.ratings)
    assert "n_skipped" in capsys.readouterr().out


def test_analysis_resumes_after_interruption_and_restarts_on_new_input(
    spark, world, out, tmp_path, monkeypatch
):
    # Synthetic archive that deliberately includes an empty line, a header and a duplicate ID.
    rating_lines = [
        "",
        *(
            f"{r.user_id}::{r.movie_id}::{r.rating}::{r.ts}"
            for r in world.ratings.itertuples()
        ),
    ]
    movie_lines = [
        "id::title::genres",
        "0::First (2001)::Heist",
        "0::Second (2002)::Farce",
    ]
    (tmp_path / "ratings.dat").write_text("\n".join(rating_lines))
    (tmp_path / "movies.dat").write_text("\n".join(movie_lines))
    command = [
        "analyse",
        f"--ratings={tmp_path}/ratings.dat",
        f"--movies={tmp_path}/movies.dat",
        "--out",
        out.folder,
    ]

    def raise_interrupted(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(archive, "compare_models", raise_interrupted)
        cli.main(command)
    monkeypatch.setattr(archive, "build_model_tables", raise_interrupted)
    monkeypatch.setattr(archive, "explore", raise_interrupted)
    cli.main(command)

    data_dir = write_tables(
        tmp_path,
        rating_lines=[(line, "") for line in rating_lines],
        movie_lines=[(line,) for line in movie_lines],
    )
    assert_tables_equal(
        out.read("scores"), run_sql(data_dir, archive_sql.ARCHIVE_TO_SCORES)
    )
    assert [
        out.read(name).count()
        for name in ("lambdas", "smooth_weekly", "smooth_user_activity")
    ] == [9, 80, 80]
    expected_counts = {
        "ratings": len(world.ratings),
        "rejected_ratings": 1,
        "movies": 1,
        "rejected_movies": 2,
    }
    assert out.read_report("row_counts").items() >= expected_counts.items()

    (tmp_path / "movies.dat").write_text(movie_lines[1])
    with pytest.raises(InterruptedError):
        cli.main(command)
