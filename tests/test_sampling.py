"""Test holdout sampling, fold assignment and train/validation coverage."""

import hashlib
import math
from collections import Counter
from fractions import Fraction

import pytest

from halfstar.frames import select_columns, create_small_df
from halfstar.operators import sampling, splitting
from halfstar.operators.sampling import Strata, assign_folds, sample_holdouts


def make_ratings(spark, values):
    return create_small_df(
        spark, enumerate(map(float, values)), "rating_id bigint, rating double"
    )


def pairs(spark, train, validation):
    rows = [("train", *pair) for pair in train] + [
        ("validation", *pair) for pair in validation
    ]
    return create_small_df(
        spark, rows, "subset string, user_id bigint, movie_id bigint"
    )


def collect_subset_pairs(split_df, subset):
    return sorted(
        (row.user_id, row.movie_id)
        for row in split_df.collect()
        if row.subset == subset
    )


@pytest.mark.parametrize(
    ("stars", "breaks", "sizes"),
    [
        ([1, 2, 3, 4, 5] * 5, (1, 2, 3, 4, 5), (10, 5, 5, 5)),
        ([3] * 4, (3,), (4,)),
        ([1, 5], (1, 2, 3, 4, 5), (1, 0, 0, 1)),
        ([1, 5, 5, 5, 5], (1, 5), (5,)),
        ([], (), (0,)),
    ],
)
def test_strata_breaks_and_sizes(spark, stars, breaks, sizes):
    assert Strata.of(make_ratings(spark, stars)) == Strata(breaks, sizes)


@pytest.mark.parametrize(
    "margin", [sampling.SEARCH_MARGIN, 0.1], ids=["usual band", "band that misses"]
)
def test_holdout_selects_lowest_hashes_per_stratum(spark, monkeypatch, margin):
    monkeypatch.setattr(sampling, "SEARCH_MARGIN", margin)
    ratings = select_columns(
        spark.range(20_000).repartition(5),
        rating_id="id",
        rating="double(id * id % 11)",
    )
    rows = sample_holdouts(ratings, [2, 7], Fraction(1, 7), seed=9).collect()
    assert len(rows) == 20_000
    for stratum in {row.stratum for row in rows}:
        stratum_rows = [row for row in rows if row.stratum == stratum]
        for holdout_id in (2, 7):
            stratum_rows.sort(
                key=lambda row: hashlib.md5(
                    f"9:{holdout_id}:{row.rating_id}".encode()
                ).hexdigest()
            )
            assert [
                row for row in stratum_rows if holdout_id in row.held_out
            ] == stratum_rows[: math.ceil(len(stratum_rows) / 7)]


def test_rejects_zero_holdout_fraction(spark):
    with pytest.raises(ValueError, match="share"):
        sample_holdouts(make_ratings(spark, [1]), [0], Fraction(0))


def test_folds_are_balanced_within_each_stratum(spark):
    rows = assign_folds(make_ratings(spark, [1, 2, 3, 4, 5] * 7), n_folds=3).collect()
    sizes = Counter((max(row.rating, 2), row.fold) for row in rows)
    assert [[sizes[rating, fold] for fold in (1, 2, 3)] for rating in (2, 3, 4, 5)] == [
        [5, 5, 4]
    ] + [[3, 2, 2]] * 3


def test_cold_start_holdout_ratings_are_moved_back_to_train(spark):
    one_rating_per_user = select_columns(
        spark.range(30), rating_id="id", user_id="id", movie_id="1L", rating="3D"
    )
    rows = splitting.split_ratings(one_rating_per_user).collect()
    assert Counter((row.subset, row.returned) for row in rows) == {
        ("train", False): 27,
        ("train", True): 3,
    }


def test_single_pruning_pass_can_break_coverage(spark):
    split_df = pairs(
        spark,
        [(1, 10), (1, 30), (2, 20), (4, 50), (3, 10), (1, 40)],
        [(1, 20), (2, 10), (2, 50)],
    )
    splitting.check_coverage(split_df)
    pruned_df = splitting.prune_training(split_df)
    assert collect_subset_pairs(pruned_df, "train") == [(1, 10), (2, 20)]
    with pytest.raises(
        splitting.CoverageError, match="0 validation users and 1 movies"
    ):
        splitting.check_coverage(pruned_df)


def test_mutual_pruning_removes_chain_and_keeps_cycle(spark):
    chain_train = [(n, n) for n in range(100, 104)]
    chain_validation = [(n, n + 1) for n in range(100, 104)]
    split_df = pairs(
        spark,
        [(1, 10), (1, 10), (2, 20), *chain_train],
        [(1, 20), (2, 10), *chain_validation],
    )
    pruned_df = splitting.prune_to_mutual_coverage(split_df)
    assert collect_subset_pairs(pruned_df, "train") == [(1, 10), (1, 10), (2, 20)]
    assert collect_subset_pairs(pruned_df, "validation") == [(1, 20), (2, 10)]
