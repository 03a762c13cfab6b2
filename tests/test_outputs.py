"""Test that outputs are replaced atomically and that merges are order-independent and idempotent."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException

from halfstar.frames import with_columns, create_small_df
from halfstar.models.additive import AdditiveModel
from halfstar.plans import maintenance, preparation
from halfstar.sources import files
from halfstar.sources.tables import read_table
from halfstar.sources.workspace import release_scratch, get_shared_folder, materialize
from tests.compare import assert_tables_equal
from tests.made_up import EDGE_CASE_ROWS, write_tables

SCHEMA = "key bigint, value string"


def collect_sorted(df):
    return sorted(map(tuple, df.collect()))


def make_failing_df(spark):
    return with_columns(
        spark.range(4).toDF("key"), value="IF(key < 3, 'lost', raise_error('stopped'))"
    )


def test_table_is_replaced_only_by_successful_write(spark, out):
    with pytest.raises(FileNotFoundError):
        out.read("table")
    out.write("table", create_small_df(spark, [(1, "first")], SCHEMA))
    first_version_path = out.current("table")
    with pytest.raises(PySparkException):
        out.write("table", make_failing_df(spark))
    assert collect_sorted(out.read("table")) == [(1, "first")]
    out.write("table", create_small_df(spark, [(2, "second")], SCHEMA))
    assert collect_sorted(out.read("table")) == [(2, "second")]
    assert Path(first_version_path).is_dir()


def test_multi_table_write_is_atomic(spark, out):
    first_df, second_df = (
        create_small_df(spark, [(1, value)], SCHEMA) for value in ("first", "second")
    )
    out.write_together("pair", left=first_df, right=first_df)
    with pytest.raises(PySparkException):
        out.write_together("pair", left=second_df, right=make_failing_df(spark))
    assert [
        collect_sorted(df) for df in out.read_together("pair", "left", "right")
    ] == [[(1, "first")]] * 2


def test_refresh_keeps_old_model_readable_and_never_reverts_to_it(spark, out, tmp_path):
    data_dir = write_tables(tmp_path, **EDGE_CASE_ROWS)
    assert_tables_equal(
        *(maintenance.refresh_model(spark, data_dir, out.folder) for _ in range(2))
    )
    versions = out.versions("model").committed()
    assert [
        AdditiveModel.load(spark, version.path).n_ratings for version in versions
    ] == [9, 14, 14]


def test_audit_quarantines_invalid_rows_with_failure_reasons(spark, out, tmp_path):
    preparation.audit_ratings(
        spark, write_tables(tmp_path, **EDGE_CASE_ROWS), out.folder
    )
    assert {row.rating_id: row.faults for row in out.read("quarantine").collect()} == {
        -1: ["null_user"],
        -2: ["null_movie"],
        -3: ["null_ts", "bad_rating"],
        -4: ["bad_rating"],
        -5: ["bad_rating"],
    }


def test_release_scratch_preserves_published_tables(spark, out, monkeypatch):
    monkeypatch.setattr(files, "_temporary_folders", [])
    scratch_df = materialize(create_small_df(spark, [(1, "kept")], SCHEMA))
    out.write("table", scratch_df)
    release_scratch(spark)
    assert not any(
        Path(urlparse(file).path).exists() for file in scratch_df.inputFiles()
    )
    assert collect_sorted(out.read("table")) == [(1, "kept")]


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_multi_table_write_produces_smaller_files(spark, out):
    def get_size_bytes(name):
        return sum(
            n_bytes
            for _, n_bytes, _ in files.list_file_metadata(spark, out.current(name))
        )

    lines = spark.range(50_000, numPartitions=1).selectExpr(
        "concat(id div 9, '::', id * id % 977, '::3.5#1') AS line"
    )
    (written_df,) = out.write_together("ratings", accepted=lines)
    assert written_df.collect() == out.write("plain", lines).collect()
    assert get_size_bytes("ratings") < 0.75 * get_size_bytes("plain")
