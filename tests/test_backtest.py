"""Test that yearly backtest results do not depend on the number of years batched into each fit."""

from halfstar.models import diagnostics
from halfstar.plans import evaluation, evaluation_sql
from tests.compare import assert_tables_equal, run_sql


def test_batched_backtest_matches_reference_sql(spark, sample_dir, monkeypatch):
    monkeypatch.setattr(diagnostics, "YEARS_PER_FIT", 7)
    expected = run_sql(sample_dir, evaluation_sql.YEARLY_BACKTEST)
    assert len(expected) > 7
    assert_tables_equal(evaluation.yearly_backtest(spark, sample_dir), expected)
