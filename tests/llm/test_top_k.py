"""Tests for tiled top-k search against a brute-force reference that uses exact integer arithmetic."""

import math
import random
from operator import mul

import pytest

from halfstar.llm.top_k import quantise, top_k_search
from tests.llm.corpus import to_multiset, table
from tests.task_loads import watched_tasks


def make_embeddings():
    rng = random.Random(1)
    rows = [
        (vec_id, [rng.randint(-3, 3) / 8 + 1 / 1024 for _ in range(3)])
        for vec_id in range(-20, 120)
    ]
    rows += [(vec_id, [0.5, 0.5, 0.5]) for vec_id in range(200, 260)]
    edge_cases = [
        None,
        [1.0, None, 1.0],
        [math.nan] * 3,
        [9.0, -math.inf, 0.0],
        [],
        [0.0] * 3,
        [-2.0],
        [0.0, 0.0, 0.0, 7.0],
    ]
    return [
        *rows,
        *zip(range(300, 400, 10), edge_cases),
        (None, [9.0] * 3),
        *[(500, [1.0, -1.0, 0.0])] * 7,
    ]


def brute_force_top_k(rows, k):
    vectors = [
        (vec_id, tuple(math.floor(256 * x) for x in vector))
        for vec_id, vector in rows
        if None not in (vec_id, vector)
        and all(x is not None and math.isfinite(x) for x in vector)
    ]
    for query_id, query in {row for row in vectors if row[0] % 10 == 0}:
        ranked = sorted(
            (-sum(map(mul, query, candidate)), vec_id)
            for vec_id, candidate in vectors
            if vec_id != query_id
        )
        yield from (
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(ranked[:k], 1)
        )


LARGE_MAGNITUDE_VECTORS = [
    (vec_id, [2.0**21 + vec_id, (vec_id % 3 + 1) / 256]) for vec_id in range(12)
]
# Enough rows to split each shard into many strips. Tied scores are common, and some queries are their own best match.
TIED_VECTORS = [
    (vec_id, [vec_id % 7 - 3.0, vec_id * vec_id % 1009 // 100 - 5.0])
    for vec_id in range(1, 16_000, 2)
]
TIED_VECTORS += [
    (10 * n, [n % 5 * 4.0 - 8, n % 3 * 6.0 - 6]) for n in range(0, 1600, 53)
]
CASES = {
    "many strips": (TIED_VECTORS, 2**19),
    "one tile": (make_embeddings(), 2**19),
    "many tiles and a deep tree": (make_embeddings(), 60),
    "scores beyond a double": (LARGE_MAGNITUDE_VECTORS, 2**19),
    "too few candidates": ([(0, [1.0]), (1, [-1.0])], 1),
    "no candidate": ([(0, [1.0])], 2**19),
    "no rows": ([], 2**19),
}


@pytest.mark.parametrize("case", CASES)
def test_search_matches_brute_force(spark, case):
    rows, block_components = CASES[case]
    vectors = quantise(
        table(spark, rows, "vec_id long, embedding array<float>"), 256
    ).selectExpr("*", "0 AS shard")
    actual = top_k_search(
        vectors.filter("vec_id % 10 = 0"), vectors, 5, block_components, fan_in=3
    )
    assert to_multiset(actual) == to_multiset(brute_force_top_k(rows, 5))


def test_additional_query_blocks_do_not_reshuffle_candidates(spark):
    vector_expr = (
        "transform(sequence(1, 15), place -> xxhash64(id, place) % 100) AS vector"
    )
    vectors = spark.range(5000).selectExpr("id AS vec_id", vector_expr)
    results = []
    shuffled_rows = []
    for block_components in (2**19, 16 * 5):
        with watched_tasks(spark) as task_metrics:
            results.append(
                to_multiset(
                    top_k_search(
                        vectors.filter("vec_id % 250 = 0"), vectors, 5, block_components
                    )
                )
            )
        shuffled_rows.append(task_metrics.shuffled_rows)
    assert results[0] == results[1] and len(results[0]) == 20 * 5
    assert shuffled_rows[0] == shuffled_rows[1] < 1.1 * 5000
