"""Joint fit of all effects: ridge regression with one coefficient per level.

There are as many coefficients as users and movies, so they are kept in a distributed table. The solver is
preconditioned conjugate gradients, with one pass over the ratings per iteration. Large inputs are bucketed with
``Blocks``, and each user's coefficient is co-located with their ratings, so an iteration shuffles only partial sums.

Without preconditioning, convergence is slow because the effects are collinear: a genre is the sum of its movies,
a week of the year is nearly the sum of its calendar weeks, and a constant can be moved from any effect to any other.
The preconditioner resolves each of these dependencies exactly, which cuts the iterations to about ten.

The stopping criteria use proven error bounds. With g the gradient, the cost is within ``|g|^2 / lambda`` of its
minimum. With only movies and users the system is diagonally dominant by lambda, so every value is also within
``max |g| / lambda`` of the minimiser's (Varah 1975).
"""

import logging
from collections.abc import Callable, Sequence
from dataclasses import replace
from itertools import starmap
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from halfstar.frames import with_columns, measure, select_columns, stack, aggregate_by
from halfstar.functions.numeric import array_literal, double
from halfstar.models.additive import AdditiveModel
from halfstar.models.effects import (
    DEFAULT_LAMBDA,
    EFFECTS,
    GENRE,
    MOVIE,
    TIME,
    USER,
    WEEK,
    Effect,
    Shrinkage,
)
from halfstar.operators.blocks import Blocks
from halfstar.operators.lookup import Lookup, attach, total_bytes_sql
from halfstar.session import run_concurrently
from halfstar.sources.workspace import (
    checkpoint_reliably,
    drop_scratch_table,
    materialize,
)

logger = logging.getLogger("halfstar")

MAX_ITERATIONS = 200
WEEK_SLOTS = 54  # weeks of the year are numbered 1 to 53


class SolverProgress(NamedTuple):
    """Iteration count and current cost, with upper bounds on the remaining error."""

    iterations: int
    cost: float
    max_excess_cost: float
    max_value_error: float


class JointFit(NamedTuple):
    """The fitted model, whether it converged, and the final solver progress."""

    model: AdditiveModel
    converged: bool
    progress: SolverProgress


def fit_movies_and_users(
    ratings: DataFrame,
    lam: float = DEFAULT_LAMBDA,
    tolerance: float = 1e-3,
    max_iterations: int = MAX_ITERATIONS,
) -> JointFit:
    """Fit movie and user effects until every coefficient is within ``tolerance`` of its optimal value."""
    solver = _ConjugateGradientSolver(ratings, (MOVIE, USER), lam)
    return solver.solve(
        lambda progress: progress.max_value_error <= tolerance, max_iterations
    )


def fit_all_effects(
    ratings: DataFrame | Blocks,
    lam: float = DEFAULT_LAMBDA,
    tolerance: float = 1e-4,
    max_iterations: int = MAX_ITERATIONS,
) -> JointFit:
    """Fit all five effects until the cost is at most ``1 + tolerance`` times its minimum."""

    def has_converged(progress: SolverProgress) -> bool:
        return progress.max_excess_cost <= tolerance * (
            progress.cost - progress.max_excess_cost
        )

    return _ConjugateGradientSolver(ratings, EFFECTS, lam).solve(
        has_converged, max_iterations
    )


def _effect_predicate(effect: Effect) -> str:
    return f"effect = {EFFECTS.index(effect)}"


def _coefficient_sql(value: float) -> str:
    """Return a SQL expression for a scalar that changes with every iteration.

    Spark inlines a scalar literal into its generated code, but passes an array in as data. Reading the value
    from an array lets all iterations reuse the same compiled code.
    """
    return f"array_repeat({double(value)}, {len(EFFECTS)})[effect]"


class _ConjugateGradientSolver:
    """Conjugate gradient solver over a table of levels, keyed by the effect index and a bigint ``level``.

    The table holds the count ``n`` and the standard CG vectors: solution ``x``, residual ``r``, preconditioned
    residual ``z``, search direction ``p`` and matrix-vector product ``q``.
    """

    def __init__(
        self, ratings: DataFrame | Blocks, effects: Sequence[Effect], lam: float
    ) -> None:
        if lam <= 0:
            raise ValueError(
                "A joint fit needs a positive lambda; without one it has no unique solution"
            )
        self._effects, self._lam = effects, lam
        self._keys = {
            effect: "genre_id" if effect == GENRE else effect.key for effect in effects
        }
        sum_squares_sql = "coalesce(var_pop(rating) * count(*), 0)"
        is_blocks = isinstance(ratings, Blocks)
        columns = ["rating", *(effect.key for effect in effects)]
        self._overall = measure(
            ratings.rows if is_blocks else ratings,
            n="count(*)",
            mu="avg(rating)",
            squares=sum_squares_sql,
        )
        if is_blocks:
            blocks = ratings.holding(ratings.rows.select(*columns, *ratings.columns))
        else:
            blocks = Blocks.of(ratings, *columns, n_rows=self._overall["n"])
        self._genre_ids, df = None, blocks.rows
        if GENRE in effects:
            genre_ids = Lookup.of_query(
                aggregate_by(df, GENRE.key, genre_id="min(movie_id)"), GENRE.key
            )
            self._genre_ids = replace(genre_ids, match_null=True)
            df = blocks.attach(df, self._genre_ids).drop(GENRE.key)
        if not blocks.n_blocks:
            df = materialize(df.hint("rebalance", "user_id"))
        elif self._genre_ids:
            df = blocks.store(df).rows
        self._blocks = blocks.holding(df)
        self._ratings, self._level = self._blocks.rows, [
            "level",
            "effect",
            *self._blocks.columns,
        ]
        initial_sums = self._sum_by_level(
            self._ratings, f"rating - {double(self._overall['mu'])}", n="count(*)"
        )
        self._start = self._keep(
            select_columns(initial_sums, *self._level, "n", x="0D", r="total", p="0D")
        )
        n_bytes_sql = total_bytes_sql(initial_sums.drop(*self._blocks.columns))
        sizes = aggregate_by(
            self._start, "effect", n="count(*)", n_bytes=n_bytes_sql
        ).collect()
        self._n_levels = np.array([row.n for row in sorted(sizes)])
        self._n_bytes = {EFFECTS[row.effect]: row.n_bytes for row in sizes}

    def solve(
        self, has_converged: Callable[[SolverProgress], bool], max_iterations: int
    ) -> JointFit:
        levels = self._start
        progress = SolverProgress(0, self._overall["squares"], 0.0, 0.0)
        if not progress.cost:
            return JointFit(self._model(levels), True, progress)
        preconditioner = (
            _BlockPreconditioner(self._ratings, self._lam)
            if self._genre_ids
            else _DiagonalPreconditioner(self._lam)
        )
        if self._genre_ids:
            levels = self._keep(preconditioner.annotate(levels))
        cost = progress.cost
        previous_rz = np.inf
        previous_levels = None
        for iteration in range(max_iterations + 1):
            levels, rz, progress = self._balance(
                preconditioner.apply(levels), iteration, cost
            )
            logger.info("joint fit: %s", progress)
            if has_converged(progress) or iteration == max_iterations:
                break
            levels = with_columns(
                levels, p=f"z + {_coefficient_sql(rz / previous_rz)} * p"
            ).drop("z")
            levels, metrics = self._blocks.store(
                self._with_image(levels), pq="sum(p * q)"
            )
            if previous_levels is not None:
                drop_scratch_table(previous_levels)
            previous_levels = levels
            step = rz / metrics["pq"]
            levels = with_columns(
                levels,
                x=f"x + {_coefficient_sql(step)} * p",
                r=f"r - {_coefficient_sql(step)} * q",
            ).drop("q")
            cost, previous_rz = cost - step * rz, rz
        return JointFit(self._model(levels), has_converged(progress), progress)

    def _keep(self, levels: DataFrame) -> DataFrame:
        if not self._blocks.n_blocks:
            return checkpoint_reliably(levels)
        return self._blocks.store(self._blocks.deal(levels, "level")).rows

    def _balance(
        self, levels: DataFrame, iteration: int, cost: float
    ) -> tuple[DataFrame, float, SolverProgress]:
        """Shift each effect's ``z`` by a constant to minimise the penalty without changing the predictions."""
        metrics = measure(
            levels,
            rz="sum(r * z)",
            rr="sum(r * r)",
            largest="max(abs(r))",
            totals=array_literal(
                f"sum(IF({_effect_predicate(effect)}, z, 0))"
                for effect in self._effects
            ),
        )
        means = np.array(metrics["totals"]) / self._n_levels
        shifts = means.sum() / (1 / self._n_levels).sum() / self._n_levels - means
        gradient_norm = (
            metrics["largest"] if len(self._effects) == 2 else metrics["rr"] ** 0.5
        )
        progress = SolverProgress(
            iteration, cost, metrics["rr"] / self._lam, gradient_norm / self._lam
        )
        return (
            with_columns(levels, z=f"z + {array_literal(map(double, shifts))}[effect]"),
            metrics["rz"],
            progress,
        )

    def _with_image(self, levels: DataFrame) -> DataFrame:
        """Add ``q = (X'X + lambda) p``, where X is the one-hot design matrix of ratings by levels."""

        def build_direction_lookup(effect: Effect, key: str) -> Lookup:
            effect_levels = (
                levels.filter(_effect_predicate(effect))
                .select(*self._level, "p")
                .withColumnRenamed("level", key)
            )
            return Lookup(
                select_columns(
                    effect_levels, *self._blocks.grouping(key), **{effect.term: "p"}
                ),
                key,
                self._n_bytes[effect],
            )

        terms_sql = " + ".join(effect.term for effect in self._effects)
        sums = self._sum_by_level(
            self._blocks.attach(
                self._ratings, *starmap(build_direction_lookup, self._keys.items())
            ),
            terms_sql,
        )
        return with_columns(
            levels.join(sums, self._level), q=f"total + {double(self._lam)} * p"
        ).drop("total")

    def _sum_by_level(
        self, ratings: DataFrame, value_sql: str, **extra_aggregates: str
    ) -> DataFrame:
        """Sum ``value_sql`` per level. If bucketed, each level is assigned to a block as if it were a user id."""
        keys_sql = array_literal(f"bigint({key})" for key in self._keys.values())
        exploded = select_columns(
            ratings,
            *self._blocks.columns,
            f"posexplode({keys_sql}) AS (effect, level)",
            value=value_sql,
        )
        sums = aggregate_by(
            exploded, *self._level, total="sum(value)", **extra_aggregates
        )
        if not self._blocks.n_blocks:
            return sums
        final_aggregates = {
            name: f"sum({name})" for name in ("total", *extra_aggregates)
        }
        return aggregate_by(
            self._blocks.deal(sums, "level"), *self._level, **final_aggregates
        )

    def _model(self, levels: DataFrame) -> AdditiveModel:
        tables = {}
        for effect, key in self._keys.items():
            df = select_columns(
                levels.filter(_effect_predicate(effect)),
                **{key: "level", effect.support: "n", effect.term: "x"},
            )
            n_bytes = self._n_bytes.get(effect, 0)
            if effect == GENRE:
                df = self._genre_ids.rows.join(df, key).drop(key)
                n_bytes = n_bytes + self._genre_ids.n_bytes
            tables[effect] = Lookup(df, effect.key, n_bytes, effect.has_null_level)
        shrinkage = Shrinkage(*[self._lam] * len(self._effects))
        return AdditiveModel(self._overall["mu"], self._overall["n"], shrinkage, tables)


class _DiagonalPreconditioner:
    """Jacobi preconditioner that scales each level independently."""

    def __init__(self, lam: float) -> None:
        self._lam = double(lam)
        self._weight = f"(n + {double(lam)})"

    def apply(self, levels: DataFrame) -> DataFrame:
        """Add the preconditioned residual ``z``."""
        return with_columns(levels, z=f"r / {self._weight}")


class _BlockPreconditioner(_DiagonalPreconditioner):
    """Preconditioner that solves the movie/genre and calendar week/week-of-year subsystems exactly.

    In both pairs the finer effect is eliminated (Schur complement). That leaves one equation per genre, and a system
    of 53 for the weeks of the year, which are coupled because a calendar week straddles two of them.
    """

    def __init__(self, ratings: DataFrame, lam: float) -> None:
        super().__init__(lam)
        pair_counts = aggregate_by(ratings, TIME.key, WEEK.key, n="count(*)")
        weeks = aggregate_by(
            pair_counts,
            TIME.key,
            n="sum(n)",
            shares=f"collect_list(struct({WEEK.key} AS week, n))",
        )
        self._weeks = checkpoint_reliably(weeks)
        self._movies = aggregate_by(ratings, MOVIE.key, genre_id="min(genre_id)")

        week_pairs = with_columns(
            with_columns(self._weeks, one="explode(shares)"), other="explode(shares)"
        )
        entry_sql = (
            f"sum(one.n * (int(one.week = other.week) - other.n / {self._weight}))"
        )
        self._week_system = lam * np.eye(WEEK_SLOTS)
        for row, column, value in aggregate_by(
            week_pairs, "one.week", "other.week", entry=entry_sql
        ).collect():
            self._week_system[row, column] += value

    def annotate(self, levels: DataFrame) -> DataFrame:
        """Add the ``shares`` and ``genre_id`` columns that ``apply`` reads, which are constant across iterations."""
        weeks = select_columns(
            self._weeks, "shares", effect=str(EFFECTS.index(TIME)), level=TIME.key
        )
        movies = select_columns(
            self._movies, "genre_id", effect=str(EFFECTS.index(MOVIE)), level=MOVIE.key
        )
        joined = levels.join(stack([weeks, movies]), ["effect", "level"], "left")
        return with_columns(
            joined, genre_id=f"IF({_effect_predicate(GENRE)}, level, genre_id)"
        )

    def apply(self, levels: DataFrame) -> DataFrame:
        genre_z, week_z = run_concurrently(
            levels.sparkSession,
            lambda: self._solve_genres(levels),
            lambda: self._solve_weeks(levels),
        )
        week_z_sql = array_literal(map(double, week_z))
        week_contribution_sql = f"aggregate(shares, 0D, (total, share) -> total + share.n * {week_z_sql}[share.week])"
        z_sql = f"""CASE
            WHEN {_effect_predicate(GENRE)} THEN genre_z
            WHEN {_effect_predicate(MOVIE)} THEN (r - n * genre_z) / {self._weight}
            WHEN {_effect_predicate(WEEK)} THEN {week_z_sql}[int(level)]
            WHEN {_effect_predicate(TIME)} THEN (r - {week_contribution_sql}) / {self._weight}
            ELSE r / {self._weight}
        END"""
        return with_columns(attach(levels, genre_z), z=z_sql).drop("genre_z")

    def _solve_genres(self, levels: DataFrame) -> Lookup:
        rhs_sql = f"sum(IF({_effect_predicate(GENRE)}, r, -r * n / {self._weight}))"
        diagonal_sql = (
            f"{self._lam} * sum(IF({_effect_predicate(GENRE)}, 1, n / {self._weight}))"
        )
        genre_and_movie_levels = levels.filter("genre_id IS NOT NULL")
        return Lookup.of_query(
            aggregate_by(
                genre_and_movie_levels,
                "genre_id",
                genre_z=f"{rhs_sql} / ({diagonal_sql})",
            ),
            "genre_id",
        )

    def _solve_weeks(self, levels: DataFrame) -> np.ndarray:
        week_residuals = select_columns(
            levels.filter(_effect_predicate(WEEK)), week="int(level)", pull="r"
        )
        week_overlaps = with_columns(
            levels.filter(_effect_predicate(TIME)), share="explode(shares)"
        )
        eliminated_terms = select_columns(
            week_overlaps, week="share.week", pull=f"-r * share.n / {self._weight}"
        )
        rhs = np.zeros(WEEK_SLOTS)
        for week, value in aggregate_by(
            stack([week_residuals, eliminated_terms]), "week", pull="sum(pull)"
        ).collect():
            rhs[week] = value
        return np.linalg.solve(self._week_system, rhs)
