"""Tests for source mixing against hand-computed targets and the guarantees of systematic sampling."""

from collections import Counter

import pytest

from halfstar.llm.mixing import MixConfig, mix_sources, plan_mix
from halfstar.llm.prefix_sums import add_prefix_sum
from tests.compare import get_physical_plan
from tests.llm.corpus import EDGE_CASE_TEXTS, to_multiset, has_own_columns, table

SCHEMA = "doc_id long, text string, source string"
RECIPE = MixConfig((3, 1, 2), scale=1.5, max_epochs=2)
# Sources are listed in code-point order, so their weights are 3, 1, 2, 3, 1. Each block of ten documents has 55 words.
BLOCKS_PER_SOURCE = {"B": 1, "a": 10, "empty": 0, "é": 6, None: 3}
ROWS = [
    (100 * block + size, "w " * size, source)
    for source, n_blocks in BLOCKS_PER_SOURCE.items()
    for block in range(n_blocks)
    for size in range(1, 11)
] + [(None, None, "empty"), (7, "", "a")]


def test_excess_from_capped_sources_is_redistributed(spark):
    plan = plan_mix(table(spark, ROWS, SCHEMA), RECIPE)
    assert not any(
        keyword in get_physical_plan(plan) for keyword in ("Python", "Pandas", "Arrow")
    )
    rows = plan.collect()
    # Of the 30-block budget, "B", "é" and the null source reach their caps; "a" gets the remaining ten blocks.
    targets = {"B": 2 * 55, "a": 10 * 55, "empty": 0, "é": 12 * 55, None: 6 * 55}
    assert {row.source: row.target for row in rows} == pytest.approx(targets)
    assert {row.source: row.source_size for row in rows} == {
        source: 55 * n for source, n in BLOCKS_PER_SOURCE.items()
    }
    assert len(rows) == len(ROWS) and max(row.copies for row in rows) == 2


def test_sampled_size_is_within_one_document_of_target(spark, no_broadcasts):
    config = MixConfig({"a": 7, "é": 5, None: 1}, scale=0.9)
    plan = plan_mix(table(spark, ROWS, SCHEMA), config).collect()
    for source, weight in {"a": 7, "é": 5, None: 1, "B": 0}.items():
        source_rows = [row for row in plan if row.source == source]
        assert (
            abs(
                sum(row.size * row.copies for row in source_rows)
                - 0.9 * 20 * 55 * weight / 13
            )
            < 10
        )
        assert (
            max(row.copies for row in source_rows)
            - min(row.copies for row in source_rows)
            <= 1
        )
    assert to_multiset(plan) == to_multiset(
        plan_mix(table(spark, ROWS[::-1], SCHEMA).repartition(5), config)
    )


@pytest.mark.parametrize("texts", [EDGE_CASE_TEXTS, []], ids=["odd rows", "no rows"])
def test_upsampling_duplicates_entire_rows(spark, texts):
    rows = [(*row, source) for row in texts for source in ("x", None)]
    mixed = mix_sources(table(spark, rows, SCHEMA), MixConfig([1], scale=2)).collect()
    assert to_multiset(row[:3] for row in mixed) == Counter(2 * rows)
    assert all(map(has_own_columns, mixed))


def test_prefix_sum_carries_across_range_partitions(spark, many_tasks):
    df = spark.range(300).selectExpr("id", "IF(id % 10 = 0, 'small', NULL) AS kind")
    totals = Counter()
    for row in sorted(add_prefix_sum(df, "kind", ["id"], "id", "before").collect()):
        assert row.before == totals[row.kind]
        totals[row.kind] += row.id
    assert totals.total() == sum(range(300))
