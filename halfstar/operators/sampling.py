"""Reproducible, stratified holdouts and folds.

Each rating gets a sampling hash (``ticket`` in column names): the MD5 of the seed, the draw number and its
``rating_id``. A holdout consists of the ratings with the lowest hashes in each stratum, so it meets its quota
exactly and does not depend on row order or partitioning.

A stratum can hold most of the rows, so it is never fully sorted to sample a holdout. Hashes are uniformly
distributed, so the cutoff falls in a narrow band. Hashes below the band are selected and those above it are not;
only the ``O(sqrt(n))`` inside it are shuffled and sorted. If the cutoff is outside the band, sampling is retried
with a wider one.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import DataFrame

from halfstar.frames import with_columns, select_columns, aggregate_by
from halfstar.functions.numeric import array_literal, double, map_literal
from halfstar.operators.blocks import Blocks
from halfstar.operators.quantiles import exact_quantiles
from halfstar.operators.ranking import with_global_row_number
from halfstar.session import get_shuffle_partitions
from halfstar.sources.workspace import RATINGS_CODEC, materialize

SEED = 1
HOLDOUT_SHARE = Fraction(1, 10)
VALIDATION_DRAW = 0
TUNING_DRAWS = (1, 2, 3, 4, 5)
QUARTILES = (0, 0.25, 0.5, 0.75, 1)

# Half-width of the search band around the expected cutoff, in standard deviations.
SEARCH_MARGIN = 6.0
MAX_ATTEMPTS = 9  # enough for the band to cover all hashes, for up to 10^14 rows

# Sentinel that replaces every hash below the band. It sorts before any real hash.
_BELOW = "-"


@dataclass(frozen=True)
class Sampling:
    """Holdout settings: the hash seed, the fraction held out per draw, and the number of tuning draws."""

    seed: int = SEED
    share: Fraction = HOLDOUT_SHARE
    n_holdouts: int = len(TUNING_DRAWS)

    @property
    def tuning_draws(self) -> list[int]:
        """The draw numbers used to compare models."""
        return list(range(1, self.n_holdouts + 1))

    def draw_validation(self, ratings: DataFrame) -> DataFrame:
        """Run ``sample_holdouts`` for the validation draw."""
        return sample_holdouts(ratings, [VALIDATION_DRAW], self.share, self.seed)

    def draw_for_tuning(self, ratings: DataFrame | Blocks) -> DataFrame:
        """Run ``sample_holdouts`` for the tuning draws."""
        return sample_holdouts(ratings, self.tuning_draws, self.share, self.seed)


@dataclass(frozen=True)
class Strata:
    """Up to four right-closed rating bins, split at the distinct quartiles."""

    breaks: tuple[float, ...]
    sizes: tuple[int, ...]

    @classmethod
    def of(cls, ratings: DataFrame) -> "Strata":
        """Compute the bin edges and the size of each stratum. A stratum between two edges may be empty."""
        quartiles = sorted(set(exact_quantiles(ratings, "rating", QUARTILES)))
        cumulative_counts = [
            quartile.n_at_most for quartile in quartiles[1:] or quartiles
        ] or [0]
        sizes = (
            end - start
            for start, end in zip([0, *cumulative_counts], cumulative_counts)
        )
        return cls(tuple(quartile.value for quartile in quartiles), tuple(sizes))

    @property
    def number(self) -> str:
        """The SQL expression for a row's 0-based stratum index."""
        return (
            " + ".join(f"int(rating > {double(value)})" for value in self.breaks[1:-1])
            or "0"
        )

    def quotas(self, share: Fraction = HOLDOUT_SHARE) -> list[int]:
        """Return the number of rows to hold out from each stratum."""
        return [math.ceil(size * share) for size in self.sizes]


def sample_holdouts(
    ratings: DataFrame | Blocks,
    draws: Sequence[int],
    share: Fraction = HOLDOUT_SHARE,
    seed: int = SEED,
) -> DataFrame:
    """Materialize the ratings and add ``stratum`` and ``held_out``, the array of draws in which each is held out.

    Each number in ``draws`` gives an independent holdout. ``rating_id`` must be unique. A ``Blocks`` input keeps its
    partitioning.
    """
    if not 0 < share <= 1:
        raise ValueError(
            f"A holdout's share must be above 0 and at most 1, not {share}"
        )
    blocks = ratings if isinstance(ratings, Blocks) else Blocks(ratings)
    ratings = blocks.rows
    strata = Strata.of(blocks.rows)
    stratum_ids = range(len(strata.sizes))
    hash_columns = {draw: f"_ticket_{draw}" for draw in draws}
    for attempt in range(MAX_ATTEMPTS):
        lower, upper = _cutoff_bounds_sql(strata, share, SEARCH_MARGIN * 8**attempt)
        hash_exprs = {name: _ticket(seed, draw) for draw, name in hash_columns.items()}
        band_exprs = {
            name: f"IF({name} < {lower}, '{_BELOW}', IF({name} < {upper}, {name}, NULL))"
            for name in hash_exprs
        }
        rows = with_columns(
            with_columns(ratings, stratum=strata.number, **hash_exprs), **band_exprs
        )
        rows = (
            blocks.store(rows).rows
            if blocks.n_blocks
            else materialize(rows, RATINGS_CODEC)
        )
        cutoffs = _find_cutoffs(rows, hash_columns, strata.quotas(share))
        if len(cutoffs) == len(draws) * sum(size > 0 for size in strata.sizes):
            break
    else:
        raise ValueError(
            "The quotas cannot be met: every row needs a rating_id and a finite rating"
        )

    def holdout_sql(draw: int) -> str:
        cutoff = _stratum_lookup_sql(
            [cutoffs.get((draw, stratum), _BELOW) for stratum in stratum_ids]
        )
        return f"IF({hash_columns[draw]} <= {cutoff}, {draw}, -1)"

    return select_columns(
        rows,
        *ratings.columns,
        "stratum",
        held_out=f"array_remove({array_literal(map(holdout_sql, draws))}, -1)",
    )


def assign_folds(ratings: DataFrame, n_folds: int, seed: int = SEED) -> DataFrame:
    """Add a 1-based ``fold``, assigned round-robin in hash order within each stratum."""
    strata = Strata.of(ratings)
    hashed = with_columns(
        ratings, _stratum=strata.number, _ticket=_ticket(seed, VALIDATION_DRAW)
    )
    n_ranges = get_shuffle_partitions(ratings.sparkSession)
    range_expr = f"_stratum * {n_ranges} + int(bigint(conv(left(_ticket, 8), 16, 10)) * {n_ranges} div {16**8})"
    numbered = with_global_row_number(
        hashed, ["_stratum", "_ticket"], "_place", range_expr
    )
    stratum_starts = array_literal(
        sum(strata.sizes[:stratum]) + 1 for stratum in range(len(strata.sizes))
    )
    with_fold = with_columns(
        numbered, fold=f"1 + int((_place - {stratum_starts}[_stratum]) % {n_folds})"
    )
    return with_fold.drop("_stratum", "_ticket", "_place")


def _ticket(seed: int, draw: int) -> str:
    return f"md5(concat('{seed}:{draw}:', rating_id))"


def _cutoff_bounds_sql(
    strata: Strata, share: Fraction, margin: float
) -> tuple[str, str]:
    """Return SQL for the lower and upper bounds of the band expected to contain the cutoff of the row's stratum."""
    half_widths = [
        margin * math.sqrt((share * (1 - share) + 0.01) / max(size, 1))
        for size in strata.sizes
    ]
    lows, highs = (
        [_hash_threshold(share + sign * half_width) for half_width in half_widths]
        for sign in (-1, 1)
    )
    return _stratum_lookup_sql(lows), _stratum_lookup_sql(highs)


def _find_cutoffs(
    rows: DataFrame, hash_columns: dict[int, str], quotas: list[int]
) -> dict[tuple[int, int], str]:
    """Return the hash whose rank equals the quota for each draw and stratum, omitting any outside the band."""
    hashes = rows.selectExpr(
        "stratum", f"explode({map_literal(hash_columns)}) AS (draw, ticket)"
    )
    counts = aggregate_by(
        hashes.filter("ticket IS NOT NULL"), "draw", "stratum", "ticket", n="count(*)"
    )
    ranked = with_columns(
        counts, place="sum(n) OVER (PARTITION BY draw, stratum ORDER BY ticket)"
    )
    quota = f"{array_literal(quotas)}[stratum]"
    cutoffs = ranked.filter(
        f"place >= {quota} AND place - n < {quota} AND ticket != '{_BELOW}'"
    )
    return {(row.draw, row.stratum): row.ticket for row in cutoffs.collect()}


def _hash_threshold(fraction: float) -> str:
    """Return a string that sorts after the given fraction of all possible hashes."""
    return "g" if fraction >= 1 else f"{int(max(fraction, 0) * 16**13):013x}"


def _stratum_lookup_sql(values: Sequence[str]) -> str:
    return array_literal(f"'{value}'" for value in values) + "[stratum]"
