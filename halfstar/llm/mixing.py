"""Mix sources to target weights by systematic sampling (Madow 1949), using only DataFrame operations.

Each document has an expected copy count of ``target / source_size``. The prefix sums of these counts within a source
are shifted by one seeded offset, and a document is sampled once for each integer that its interval crosses.
Documents are ordered by size, so a source deviates from its target by less than the size of its largest document.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, broadcast, expr, get, lit

from halfstar.frames import (
    with_columns,
    measure,
    select_columns,
    create_small_df,
    aggregate_by,
)
from halfstar.llm.prefix_sums import add_prefix_sum
from halfstar.llm.steps import (
    DOCUMENT_KEY,
    WORD_PATTERN,
    Table,
    beside,
    select_keyed_texts,
    materialise,
    unpack_doc_struct,
)
from halfstar.operators.ranking import with_global_row_number

# Fixed-point scale for expected copy counts, so that their sums are exact in any summation order.
UNITS_PER_COPY = 2**24


@dataclass(frozen=True)
class MixConfig:
    """The target composition and size of a data mix.

    ``weights`` maps sources to weights; unlisted sources are excluded. A sequence of weights is instead assigned
    round-robin to the sources in code point order, nulls last. The target size is ``scale`` times the corpus word
    count, but each source is capped at ``max_epochs`` times its own word count; the excess is redistributed to the
    other sources by weight.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    scale: float = 1.0
    max_epochs: int = 2
    seed: int = 1


def mix_sources(docs: DataFrame, recipe: MixConfig) -> DataFrame:
    """Resample ``docs``, emitting each row as many times as ``plan_mix`` specifies. All columns are preserved."""
    copies = materialise(
        plan_mix(docs, recipe)
        .filter("copies > 0")
        .select("source", *DOCUMENT_KEY, "copies")
    )
    return unpack_doc_struct(
        select_columns(
            beside(docs, copies.lookup, "source"),
            "doc",
            copy="explode(sequence(1, copies))",
        )
    )


def plan_mix(docs: DataFrame, recipe: MixConfig) -> DataFrame:
    """Compute ``size`` (in words), ``n_rows``, ``copies``, ``source_size`` and ``target`` per document and ``source``.

    A null text has size 0, and a source with no words has target 0. Null sources and ids are treated as regular values.
    The ``n_rows`` duplicates with the same id, source and text share one draw: each is sampled ``copies`` times. Ties
    in size are broken by a seeded hash, so the plan is independent of row order and partitioning. Texts are only
    counted and hashed, regardless of length. Other columns are ignored; empty input gives an empty plan.
    """
    word_count_expr = f"bigint(regexp_count(text, r'{WORD_PATTERN}'))"
    doc_sizes = select_columns(
        select_keyed_texts(docs, "source"),
        "source",
        *DOCUMENT_KEY,
        size=word_count_expr,
    )
    distinct_docs = materialise(
        aggregate_by(doc_sizes, *doc_sizes.columns, n_rows="count(*)")
    ).rows
    targets = _targets(
        materialise(
            aggregate_by(distinct_docs, "source", source_size="sum(size * n_rows)")
        ).rows,
        recipe,
    )
    with_sort_keys = with_columns(
        distinct_docs.join(targets.lookup, expr("source <=> of_source")),
        words="size * n_rows",
        tie=f"xxhash64({recipe.seed}, doc_id, digest)",
    )
    cumulative = add_prefix_sum(
        with_sort_keys, "source", ["words", "tie", *DOCUMENT_KEY], "expected", "before"
    )
    start_expr = f"before + pmod(xxhash64({recipe.seed}, source), {UNITS_PER_COPY})"
    copies_expr = f"({start_expr} + expected) div {UNITS_PER_COPY} - ({start_expr}) div {UNITS_PER_COPY}"
    return select_columns(
        cumulative, *distinct_docs.columns, "source_size", "target", copies=copies_expr
    )


def _targets(sources: DataFrame, recipe: MixConfig) -> Table:
    """Compute source targets by water-filling: raise the words per unit weight until the mix is full or all are capped."""
    weighted = materialise(
        with_columns(
            _assign_weights(sources, recipe.weights),
            cap=f"double({recipe.max_epochs} * source_size)",
        )
    ).rows
    level = 0.0
    while True:
        is_capped = f"weight * {level!r}D > cap"
        remaining_words = (
            f"{recipe.scale!r}D * sum(source_size) - sum(IF({is_capped}, cap, 0))"
        )
        next_level = measure(
            weighted,
            level=f"try_divide({remaining_words}, sum(IF({is_capped}, 0, weight)))",
        ).level
        if next_level is None or next_level <= level:
            break
        level = next_level
    targets = select_columns(
        weighted,
        "source_size",
        of_source="source",
        target=f"least(weight * {level!r}D, cap)",
    )
    return materialise(
        with_columns(
            targets,
            expected=f"coalesce(floor(try_divide(target, source_size) * {UNITS_PER_COPY}), 0)",
        )
    )


def _assign_weights(
    sources: DataFrame, weights: Mapping[str | None, float] | Sequence[float]
) -> DataFrame:
    if isinstance(weights, Mapping):
        weight_rows = [(source, float(weight)) for source, weight in weights.items()]
        weights_df = create_small_df(
            sources.sparkSession, weight_rows, "listed string, weight double"
        )
        return sources.join(
            broadcast(weights_df), expr("source <=> listed"), "left"
        ).fillna({"weight": 0.0})
    numbered = with_global_row_number(
        with_columns(sources, is_null="source IS NULL"), ["is_null", "source"], "number"
    )
    weight_array = array(*(lit(float(weight)) for weight in weights))
    return numbered.withColumn(
        "weight", get(weight_array, expr(f"int((number - 1) % {len(weights)})"))
    )
