"""Exact self-join of documents on the Jaccard similarity of their word shingles.

1. Documents with identical shingle sets are collapsed into one set with a duplicate count.
2. Each set emits an extended prefix (``head``): its longest shingles, a ninth more than prefix filtering requires.
   Matching sets must then share many head shingles (Wang, Li and Feng 2012), so corpus-wide counts prune nearly
   every set that has no match. The extension also lets each candidate set skip its most frequent shingles.
3. ``cell_join`` partitions the candidate sets into bounded tiles, and ``set_index`` joins each tile. Tasks emit only
   link counts and one edge per set; pairs are never materialised.
"""

from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from halfstar.frames import with_columns, select_columns, stack, aggregate_by
from halfstar.llm.cell_join import CellJoin
from halfstar.llm.components import label_connected_components
from halfstar.llm.joins import look_up, salted_join
from halfstar.llm.shingles import SimilarityConfig, compute_shingle_sets
from halfstar.llm.steps import (
    DOCUMENT_KEY,
    Columns,
    beside,
    select_keyed_texts,
    map_slices,
    materialise,
    unpack_doc_struct,
)

# At least 1 / HEAD_PARTS of the overlap required for a match must fall within both heads.
HEAD_PARTS = 9

_HEAD_SCHEMA = (
    "doc_id long, digest long, n_shingles long, fingerprint string, head array<long>"
)


def group_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    count_links: bool = False,
) -> DataFrame:
    """Return ``doc_id, digest, n_shingles, component_id, component_size, is_first`` for each row.

    ``component_id`` is the smallest id in the row's connected component. ``is_first`` is true for exactly one row per
    component, which has that id. ``count_links`` adds ``n_links``, the number of other rows that match directly; this
    requires finding every link, even between rows that are already connected.

    Null texts and texts without words match nothing. Very long texts are shingled in full, using tens of bytes per
    word, and a task holds a few at once. Duplicate rows match each other like any identical texts. Null ids sort last,
    so a component's id is null only if all its ids are. Other columns are ignored; empty input returns no rows.
    """
    members_df = _group_identical_sets(docs, similarity)
    candidates_df = materialise(
        _find_candidate_sets(members_df.filter("row = set_id"), similarity.threshold)
    ).rows
    cell_join = CellJoin(_get_candidate_texts(candidates_df, docs), similarity)
    links_df = (
        cell_join.every_link(candidates_df)
        if count_links
        else cell_join.spanning_links(candidates_df)
    )
    labels = label_connected_components(
        select_columns(links_df, a="set_id", b="root")
    ).renamed("set_id", "label")
    duplicate_sets_df = members_df.filter("row = set_id AND copies > 1").select(
        "set_id", "copies"
    )
    link_counts_df = aggregate_by(
        stack([links_df, duplicate_sets_df]),
        "set_id",
        n_links="sum(n_links)",
        n_rows="max(copies)",
    )
    labelled_df = with_columns(
        look_up(
            members_df,
            materialise(link_counts_df.join(labels.lookup, "set_id", "left")),
            "set_id",
            weight="n_rows",
        ),
        label="coalesce(label, set_id)",
        n_links="copies - 1 + coalesce(n_links, 0)",
    )
    first_row_expr = "min(struct(isnull(doc_id), doc_id, digest, row))"
    components = materialise(
        aggregate_by(
            labelled_df.filter("n_links > 0"),
            "label",
            lead=first_row_expr,
            size="count(*)",
        )
    )
    grouped_df = select_columns(
        look_up(labelled_df, components, "label", weight="size"),
        *DOCUMENT_KEY,
        "n_shingles",
        component_id="coalesce(lead.doc_id, doc_id)",
        component_size="coalesce(size, 1)",
        is_first="coalesce(lead.row = row, true)",
        n_links="n_links",
    )
    return grouped_df if count_links else grouped_df.drop("n_links")


def drop_near_copies(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the first row of each component found by ``group_near_duplicates``, with all its columns."""
    near_duplicates_df = group_near_duplicates(docs, similarity).filter(
        "component_size > 1"
    )
    keep_flags = materialise(
        aggregate_by(
            near_duplicates_df,
            *DOCUMENT_KEY,
            stays="bool_or(is_first)",
            n_rows="count(*)",
        )
    )
    flagged_df = beside(docs, keep_flags.lookup)
    deduplicated_df = flagged_df.filter("stays AND n_rows > 1").dropDuplicates(
        DOCUMENT_KEY
    )
    return unpack_doc_struct(
        stack(
            [
                flagged_df.filter("stays IS NULL OR stays AND n_rows = 1"),
                deduplicated_df,
            ]
        )
    )


def _group_identical_sets(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return each row with its head, the ``set_id`` shared by identical shingle sets, and their count as ``copies``."""
    heads_df = map_slices(
        select_keyed_texts(docs),
        lambda: partial(_compute_set_heads, similarity=similarity),
        _HEAD_SCHEMA,
    )
    indexed_df = materialise(
        with_columns(heads_df, row="monotonically_increasing_id()")
    ).rows
    indexed_df = with_columns(
        indexed_df, fingerprint="IF(n_shingles > 0, fingerprint, string(row))"
    )
    sets_df = aggregate_by(
        indexed_df, "fingerprint", set_id="min(row)", copies="count(*)"
    )
    joined_df = look_up(
        indexed_df,
        materialise(sets_df.filter("copies > 1")),
        "fingerprint",
        weight="copies",
    )
    return with_columns(
        joined_df, set_id="coalesce(set_id, row)", copies="coalesce(copies, 1)"
    )


def _compute_set_heads(batch: pa.RecordBatch, similarity: SimilarityConfig) -> Columns:
    shingle_sets = compute_shingle_sets(batch["text"], similarity.width)
    numerator, denominator = (
        similarity.threshold * (HEAD_PARTS - 1) / HEAD_PARTS
    ).as_integer_ratio()
    heads = [
        shingles[: len(shingles) - len(shingles) * numerator // denominator].view(
            np.int64
        )
        for shingles in shingle_sets
    ]
    return {
        **{name: batch[name] for name in DOCUMENT_KEY},
        "n_shingles": [len(shingles) for shingles in shingle_sets],
        "fingerprint": [
            xxhash.xxh3_128_hexdigest(shingles.tobytes()) for shingles in shingle_sets
        ],
        "head": heads,
    }


def _find_candidate_sets(sets_df: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the sets with enough shared head shingles, each with a ``prefix`` that overlaps that of every match.

    A set's ``home`` is its smallest shingle among those about as frequent as the last shingle of its prefix. Members
    of a near-duplicate group usually have the same ``home``.
    """
    postings_df = select_columns(sets_df, "set_id", shingle="explode(head)")
    shared_shingles = materialise(
        aggregate_by(postings_df, "shingle", n_sets="count(*)").filter("n_sets > 1")
    )
    shared_postings_df = salted_join(
        postings_df, shared_shingles.rows, "shingle", how="inner", weight="n_sets"
    )
    shared_by_set_df = aggregate_by(
        shared_postings_df, "set_id", held="sort_array(collect_list((n_sets, shingle)))"
    )
    numerator, denominator = (threshold / HEAD_PARTS).as_integer_ratio()
    slack_expr = f"size(held) - int((n_shingles * {numerator} + {denominator - 1}) div {denominator})"
    candidates_df = with_columns(
        shared_by_set_df.join(sets_df.drop("head"), "set_id"), spare=slack_expr
    ).filter("spare >= 0")
    has_similar_frequency = "entry -> entry.n_sets BETWEEN held[spare].n_sets / 2 AND held[spare].n_sets * 2"
    return select_columns(
        candidates_df,
        "set_id",
        *DOCUMENT_KEY,
        "n_shingles",
        "copies",
        prefix="slice(held.shingle, 1, spare + 1)",
        home=f"array_min(filter(held, {has_similar_frequency}).shingle)",
    )


def _get_candidate_texts(candidates_df: DataFrame, docs: DataFrame) -> DataFrame:
    """Materialise one text per candidate set. A text is much smaller than its shingles."""
    candidate_keys = materialise(
        candidates_df.select(*DOCUMENT_KEY, "set_id", "copies")
    )
    texts_df = beside(docs.select("doc_id", "text"), candidate_keys.lookup).filter(
        "set_id IS NOT NULL"
    )
    return materialise(
        texts_df.select("set_id", "copies", "doc.text").dropDuplicates(["set_id"])
    ).rows
