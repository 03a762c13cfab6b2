"""Test that results and observed metrics are unchanged when tasks fail partway through and are retried."""

import pytest
from pyspark import TaskContext

from halfstar.models.effects import BASELINE
from halfstar.models.fitting import fit_additive
from halfstar.operators.splitting import split_ratings
from halfstar.sources.tables import read_valid_ratings
from halfstar.sources.workspace import checkpointed_with, stored_with
from tests.compare import assert_tables_equal


@pytest.fixture
def ratings(spark, world):
    return read_valid_ratings(spark, world.folder)


@pytest.fixture
def flaky(ratings):
    """Wrap the ratings so that every task reading them fails on its first attempt, after emitting some rows."""

    def fail_first_attempt(batches):
        for batch in batches:
            yield batch[:100]
            if TaskContext.get().attemptNumber() == 0:
                raise OSError("executor lost")
            yield batch[100:]

    return ratings.mapInArrow(fail_first_attempt, ratings.schema)


@pytest.mark.parametrize("materialise", [checkpointed_with, stored_with])
def test_failed_attempt_is_neither_stored_nor_counted(ratings, flaky, materialise):
    df, metrics = materialise(flaky, n="count(*)")
    assert metrics["n"] == ratings.count()
    assert_tables_equal(df, ratings)


def test_split_is_deterministic_under_retries(ratings, flaky):
    assert_tables_equal(split_ratings(flaky), split_ratings(ratings))


def test_fit_with_shuffle_joins_is_deterministic_under_retries(
    spark, ratings, flaky, no_broadcasts
):
    assert_tables_equal(
        *(fit_additive(df, BASELINE).as_table(spark) for df in (flaky, ratings))
    )
