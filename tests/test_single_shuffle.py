"""Test the block-partitioned path, which shuffles ratings only once when user and movie tables cannot be broadcast."""

import pytest
from halfstar.plans import evaluation
from halfstar.plans.inputs import InputTables
from tests.compare import assert_tables_equal


def test_block_partitioned_rows_match_model_rows(spark, world, no_broadcasts):
    inputs = InputTables(spark, world.folder)
    expected = inputs.model_rows()
    assert_tables_equal(inputs.model_blocks().rows.select(expected.columns), expected)


def test_block_partitioned_validation_matches_broadcast_result(spark, world, request):
    expected = evaluation.final_validation(spark, world.folder)
    request.getfixturevalue("no_broadcasts")
    assert_tables_equal(evaluation.final_validation(spark, world.folder), expected)
