"""Fit multiple variants of the additive model on multiple training splits in three passes over the ratings.

Each effect is fitted once, on the residuals of the preceding effects. Tuning needs dozens of such fits, and
they all share the same passes:

1. Sum ratings per movie, which also gives each split's mean, and count the ratings in each *cell*: a combination
   of both calendar keys and genre.
2. Sum residuals per user.
3. Sum residuals per pair of calendar keys and, separately, per genre. The first marginal gives the calendar effects.
   Cell counts are then used to subtract them from the second, so no sums are stored per cell, split and variant.

Large inputs are partitioned into ``Blocks`` once, so later passes do not shuffle the ratings.

An effect's table has one row per level, holding a map from split to the level's count and residual sums. Each
rating is therefore joined once, however many splits include it. Variants with identical preceding effects share
a sum, because an effect's own lambda only appears in the denominator.
"""

from collections.abc import Iterable, Sequence
from contextlib import AbstractContextManager
from dataclasses import replace
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from halfstar.frames import (
    with_columns,
    to_aliased_columns,
    select_columns,
    stack,
    aggregate_by,
)
from halfstar.functions.numeric import array_literal, double, map_literal
from halfstar.models.additive import AdditiveModel
from halfstar.models.effects import (
    EFFECTS,
    FULL_MODEL,
    GENRE,
    MOVIE,
    TIME,
    USER,
    WEEK,
    Effect,
    Shrinkage,
)
from halfstar.operators.blocks import BLOCK_COLUMN, Blocks, to_global_lookup
from halfstar.operators.lookup import Lookup, attach, total_bytes_sql
from halfstar.sources.workspace import (
    checkpointed_with,
    drop_scratch_table,
    materialize,
)

ALL_ROWS = 0
CALENDAR_EFFECTS = (WEEK, TIME)


class TrainingSplits(NamedTuple):
    """Overlapping training sets. ``trains`` is a SQL predicate: whether a row is in the set labelled ``split``."""

    labels: Sequence[int]
    trains: str


SINGLE_SPLIT = TrainingSplits([ALL_ROWS], "true")


class EffectFits:
    """Fits of every variant on every split. The constructor runs the fit eagerly.

    ``ratings`` must contain ``rating`` and the key columns of the effects in use. It is scanned once per pass, so
    its plan should not include a shuffle. To score these same rows, use the ``ratings`` attribute.

    The first pass is independent of lambda, so it is reused from a ``previous_fit`` with the same blocks, splits
    and effects.
    """

    def __init__(
        self,
        ratings: DataFrame | Blocks,
        variants: Sequence[Shrinkage],
        splits: TrainingSplits = SINGLE_SPLIT,
        previous_fit: "EffectFits | None" = None,
    ) -> None:
        self.variants = list(variants)
        self.splits = splits
        self.sizes: dict[int, int] = {}
        self.means: dict[int, float | None] = {}
        self._tables: dict[Effect, Lookup] = {}
        self._shares: dict[Effect, Lookup] = {}
        # A base model is the movie and user part of a variant that also has later effects.
        self._bases = _deduplicate_variants(
            variant.before(WEEK)
            for variant in variants
            if variant.without(MOVIE, USER).effects
        )

        self._blocks = ratings if isinstance(ratings, Blocks) else Blocks(ratings)
        self._counted = (
            self._blocks,
            splits,
            {effect for variant in variants for effect in variant.effects},
        )
        if previous_fit and previous_fit._counted == self._counted:
            self.sizes = previous_fit.sizes
            self.means = previous_fit.means
            self._cells = previous_fit._cells
            self._tables[MOVIE] = previous_fit._tables[MOVIE]
            self._shares[MOVIE] = previous_fit._shares.get(
                MOVIE, previous_fit._tables[MOVIE]
            )
        else:
            movie_stats, self._cells = self._count()
            self._fit_movies(movie_stats)
        if self._bases and self._blocks is not ratings:
            self._blocks = Blocks.of(ratings, n_rows=max(self.sizes.values()))
        self._fit_users()
        if self._bases:
            calendar_marginals, genre_marginals = self._sum_margins()
            for effect in CALENDAR_EFFECTS:
                self._fit_on_margins(effect, calendar_marginals)
            if self._predecessors(GENRE):
                self._fit_genres(genre_marginals, self._cells)

    @property
    def ratings(self) -> DataFrame:
        """The input ratings, partitioned so that ``with_sums`` does not need to shuffle them."""
        return self._blocks.rows

    def in_place(self) -> AbstractContextManager[None]:
        """Return the context manager for running actions on ``with_sums`` of the ``ratings`` attribute."""
        return self._blocks.in_place()

    @property
    def mu(self) -> str:
        """SQL for the mean rating of the row's ``split``."""
        return f"{map_literal({label: double(mean) for label, mean in self.means.items()})}[split]"

    def with_sums(self, df: DataFrame) -> DataFrame:
        """Join the columns that ``term`` and ``prediction`` reference. ``df`` must have a ``split`` column."""
        return self._pick_split(self._attach(df, *self._tables), *self._tables)

    def support(self, effect: Effect) -> str:
        """Return SQL for the training row count of the row's level; null if the level is unseen."""
        return f"{effect.name}_sums.n"

    def term(self, effect: Effect, variant: Shrinkage) -> str:
        """Return SQL for one effect of one variant; null if the level is unseen."""
        index = self._predecessors(effect).index(variant.before(effect))
        residual_sum = (
            "movie_residual" if effect == MOVIE else f"{effect.name}_sums.r{index}"
        )
        return (
            f"{residual_sum} / ({self.support(effect)} + {double(variant.of(effect))})"
        )

    def prediction(self, variant: Shrinkage) -> str:
        """Return SQL for a variant's prediction; null if any of its levels is unseen."""
        return f"({self.mu} + {self._terms(variant)})"

    def prediction_with_fallback(self, variant: Shrinkage) -> str:
        """Return SQL for a variant's prediction, with unseen levels contributing zero."""
        return " + ".join(
            [
                self.mu,
                *(f"coalesce({self.term(e, variant)}, 0)" for e in variant.effects),
            ]
        )

    def levels(
        self, effect: Effect, split: int = ALL_ROWS, **variants: Shrinkage
    ) -> DataFrame:
        """Return an effect's levels with ``n_ratings`` and one named value column per variant."""
        levels = self._pick_split(
            with_columns(self._tables[effect].rows, split=str(split)), effect
        )
        observed_levels = levels.filter(f"{self.support(effect)} > 0")
        values = {
            name: self.term(effect, variant) for name, variant in variants.items()
        }
        return select_columns(
            observed_levels, effect.key, n_ratings=self.support(effect), **values
        )

    def model(self, variant: Shrinkage, split: int = ALL_ROWS) -> AdditiveModel:
        """Extract the fit for one variant and split as an ``AdditiveModel``."""
        tables = {}
        for effect in variant.effects:
            levels_df = self.levels(effect, split, value=variant).toDF(
                effect.key, effect.support, effect.term
            )
            tables[effect] = replace(self._tables[effect], rows=levels_df)
        return AdditiveModel(self.means[split], self.sizes[split], variant, tables)

    def discard_users(self) -> None:
        """Drop the user sums table, by far the largest. Call only once these fits and their models are unused."""
        if USER in self._shares:
            drop_scratch_table(self._shares[USER].rows)

    def _count(self) -> tuple[DataFrame, DataFrame | None]:
        """Compute each split's rating count and sum per movie and, if genres are fitted, per cell."""
        df, aggregations = self.ratings, {}
        for index, label in enumerate(self.splits.labels):
            df = with_columns(
                with_columns(df, split=str(label)),
                **{f"_trains{index}": self.splits.trains},
            )
            aggregations[f"n{index}"] = f"count_if(_trains{index})"
            aggregations[f"sum{index}"] = f"sum(IF(_trains{index}, rating, 0))"
        cell_effects = (*CALENDAR_EFFECTS, GENRE) if self._predecessors(GENRE) else None
        return self._sum_both_ways(df, [], [MOVIE], cell_effects, aggregations)

    def _sum_both_ways(
        self,
        df: DataFrame,
        common_keys: list[str],
        first_effects: Sequence[Effect],
        second_effects: Sequence[Effect] | None,
        aggregations: dict[str, str],
    ) -> tuple[DataFrame, DataFrame | None]:
        """Aggregate over two grouping sets in one pass. ``second_effects``, if given, must include the genre."""

        def group_keys(effects: Sequence[Effect]) -> list[str]:
            return [
                *common_keys,
                *(
                    effect.key
                    for effect in effects
                    if effect == MOVIE or self._predecessors(effect)
                ),
            ]

        if not second_effects:
            return aggregate_by(df, *group_keys(first_effects), **aggregations), None
        grouped = df.groupingSets(
            [group_keys(first_effects), group_keys(second_effects)],
            *map(col, group_keys([*first_effects, *second_effects])),
        )
        with self.in_place():
            aggregated = materialize(
                grouped.agg(
                    *to_aliased_columns(
                        is_second=f"grouping({GENRE.key}) = 0", **aggregations
                    )
                )
            )
        return tuple(
            aggregated.filter(condition).select(*group_keys(effects), *aggregations)
            for condition, effects in (
                ("NOT is_second", first_effects),
                ("is_second", second_effects),
            )
        )

    def _fit_movies(self, movie_stats: DataFrame) -> None:
        """Store raw rating sums per movie and derive each split's mean. Unlike residuals, raw sums compress well."""
        labels = self.splits.labels
        sums = map_literal(
            {
                label: f"struct(n{index} AS n, sum{index} AS r0)"
                for index, label in enumerate(labels)
            }
        )
        table = select_columns(
            movie_stats,
            MOVIE.key,
            movie_sums=f"map_filter({sums}, (split, s) -> s.n > 0)",
        )
        table, totals = checkpointed_with(
            table,
            n_bytes=total_bytes_sql(table),
            **{
                f"n{index}": f"sum(movie_sums[{label}].n)"
                for index, label in enumerate(labels)
            },
            **{
                f"sum{index}": f"sum(movie_sums[{label}].r0)"
                for index, label in enumerate(labels)
            },
        )
        for index, label in enumerate(labels):
            size = self.sizes[label] = totals[f"n{index}"] or 0
            self.means[label] = totals[f"sum{index}"] / size if size else None
        self._tables[MOVIE] = Lookup(table, MOVIE.key, totals["n_bytes"])

    def _fit_users(self) -> None:
        if residuals := [
            f"rating - {self.prediction(predecessor)}"
            for predecessor in self._predecessors(USER)
        ]:
            self._store(
                USER, self._parts(USER, self._training_rows(MOVIE), "1L", residuals)
            )

    def _sum_margins(self) -> tuple[DataFrame, DataFrame | None]:
        """Sum each base model's residuals per split, by pair of calendar keys and, if genres are fitted, by genre."""
        residuals = {
            self._margin_of(base): f"rating - {self.prediction(base)}"
            for base in self._bases
        }
        residuals_df = with_columns(self._training_rows(MOVIE, USER), **residuals)
        aggregations = {"n": "count(*)", **{name: f"sum({name})" for name in residuals}}
        if self._predecessors(GENRE):
            return self._sum_both_ways(
                residuals_df, ["split"], CALENDAR_EFFECTS, [GENRE], aggregations
            )
        calendar_marginals, _ = self._sum_both_ways(
            residuals_df, ["split"], CALENDAR_EFFECTS, None, aggregations
        )
        with self.in_place():
            return materialize(calendar_marginals), None

    def _fit_on_margins(self, effect: Effect, calendar_marginals: DataFrame) -> None:
        """Fit a calendar effect on pre-aggregated rows, each covering ``n`` ratings with the same calendar keys."""
        if predecessors := self._predecessors(effect):
            residuals = [
                f"{self._margin_of(model)} - n * {self._terms(model, CALENDAR_EFFECTS)}"
                for model in predecessors
            ]
            joined = self._pick_split(
                self._attach(calendar_marginals, *CALENDAR_EFFECTS), *CALENDAR_EFFECTS
            )
            self._store(effect, self._parts(effect, joined, "n", residuals))

    def _fit_genres(self, genre_marginals: DataFrame, cells: DataFrame) -> None:
        """Fit the genre effect on each genre's marginal residual sum minus the calendar effects of its cells."""
        predecessors = self._predecessors(GENRE)
        split_counts = map_literal(
            {label: f"n{index}" for index, label in enumerate(self.splits.labels)}
        )
        cells = (
            self._attach(cells, *CALENDAR_EFFECTS)
            .selectExpr("*", f"explode({split_counts}) AS (split, n)")
            .filter("n > 0")
        )
        adjustments = [
            f"-n * {self._terms(model, CALENDAR_EFFECTS)}" for model in predecessors
        ]
        partial_sums = self._parts(
            GENRE,
            genre_marginals,
            "n",
            [self._margin_of(model) for model in predecessors],
        )
        self._store(
            GENRE,
            stack(
                [
                    partial_sums,
                    self._parts(
                        GENRE,
                        self._pick_split(cells, *CALENDAR_EFFECTS),
                        "0L",
                        adjustments,
                    ),
                ]
            ),
        )

    def _margin_of(self, variant: Shrinkage) -> str:
        """Return the name of the ``_sum_margins`` column for a variant's base model."""
        return f"margin{self._bases.index(variant.before(WEEK))}"

    def _predecessors(self, effect: Effect) -> list[Shrinkage]:
        """Return the distinct partial models whose residuals an effect is fitted on, one per stored sum."""
        return _deduplicate_variants(
            variant.before(effect)
            for variant in self.variants
            if effect in variant.effects
        )

    def _terms(
        self, variant: Shrinkage, included_effects: Sequence[Effect] = EFFECTS
    ) -> str:
        terms = [
            self.term(effect, variant)
            for effect in variant.effects
            if effect in included_effects
        ]
        return f"({' + '.join(terms) or '0D'})"

    def _attach(self, df: DataFrame, *effects: Effect) -> DataFrame:
        """Join the map columns of the given effects, skipping any that are not fitted."""
        fitted_effects = [effect for effect in effects if effect in self._tables]
        if BLOCK_COLUMN not in df.columns:
            return attach(df, *(self._tables[effect] for effect in fitted_effects))
        for effect in fitted_effects:
            self._shares[effect] = self._blocks.share_out(
                self._shares.get(effect, self._tables[effect])
            )
        return self._blocks.attach(
            df, *(self._shares[effect] for effect in fitted_effects)
        )

    def _training_rows(self, *effects: Effect) -> DataFrame:
        """Return one row per rating and training split that includes it. Rows are exploded only after the joins."""
        labels = self.splits.labels
        split = (
            str(labels[0]) if len(labels) == 1 else f"explode({array_literal(labels)})"
        )
        train_df = with_columns(
            self._attach(self.ratings, *effects), split=split
        ).filter(self.splits.trains)
        return self._pick_split(train_df, *effects)

    def _pick_split(self, df: DataFrame, *effects: Effect) -> DataFrame:
        """Replace each fitted effect's map column with its entry for the row's split.

        Movie sums are stored raw, so the split's mean is subtracted here.
        """
        columns = [
            f"{effect.name}_sums" for effect in effects if effect in self._tables
        ]
        split_df = with_columns(
            df, **{column: f"try_element_at({column}, split)" for column in columns}
        )
        if MOVIE not in effects:
            return split_df
        return with_columns(
            split_df, movie_residual=f"movie_sums.r0 - movie_sums.n * {self.mu}"
        )

    def _parts(
        self, effect: Effect, df: DataFrame, count_expr: str, residuals: Sequence[str]
    ) -> DataFrame:
        """Select each row's contribution to its level's count and residual sums."""
        columns = {f"r{index}": residual for index, residual in enumerate(residuals)}
        return select_columns(
            df, *self._blocks.grouping(effect.key), "split", n=count_expr, **columns
        )

    def _sum_up(self, effect: Effect, partial_sums: DataFrame) -> DataFrame:
        """Aggregate partial sums by level and split, then collect each level's splits into one map."""
        keys = self._blocks.grouping(effect.key)
        fields = ", ".join(
            f"sum({name}) AS {name}" for name in partial_sums.columns[len(keys) + 1 :]
        )
        sums = aggregate_by(partial_sums, *keys, "split", sums=f"struct({fields})")
        column = f"{effect.name}_sums"
        if len(self.splits.labels) == 1:
            return select_columns(sums, *keys, **{column: "map(split, sums)"})
        return aggregate_by(
            sums,
            *keys,
            **{column: "map_from_entries(collect_list(struct(split, sums)))"},
        )

    def _store(self, effect: Effect, partial_sums: DataFrame) -> None:
        build_lookup = self._blocks.lookup if self._blocks.n_blocks else Lookup.of_query
        table = build_lookup(self._sum_up(effect, partial_sums), effect.key)
        self._shares[effect] = replace(table, match_null=effect.has_null_level)
        self._tables[effect] = to_global_lookup(self._shares[effect])


def fit_additive(
    ratings: DataFrame | Blocks, variant: Shrinkage = FULL_MODEL
) -> AdditiveModel:
    """Fit one variant on all of ``ratings``."""
    return EffectFits(ratings, [variant]).model(variant)


def _deduplicate_variants(variants: Iterable[Shrinkage]) -> list[Shrinkage]:
    return list(dict.fromkeys(variants))
