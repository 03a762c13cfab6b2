"""Exact substring deduplication across a corpus, using sharded run-length indexes.

An index of the whole corpus does not fit on one machine, and comparing all pairs of shards is quadratic. The text is
therefore sharded by content: ``anchors`` splits it into segments such that equal windows always have the same anchor.

1. A window whose anchor occurs only once cannot be a duplicate. The remaining windows form *candidate* spans.
2. Spans, including duplicates, are partitioned by their minimum anchor, which co-locates copies. Each shard builds a
   ``RunLengthIndex``, whose matching statistics flag previously seen windows. A hot anchor just fills several shards.
3. An unflagged window can still duplicate one in another shard. Segments whose anchor remains in several shards are
   therefore repartitioned by anchor and indexed again, which makes the result exact.
4. Only anchors with too many segments for one index have their segments deduplicated and re-split with longer anchors.

Full texts are joined to two tables: their candidate spans and their repeated windows. Either these tables are small
and broadcast, or the texts are shuffled once into a ``Shelf``.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from halfstar.frames import with_columns, select_columns, stack, aggregate_by
from halfstar.llm.anchors import split_into_chunks, split_into_segments
from halfstar.llm.arrays import (
    SLICE_BYTES,
    sizes_to_offsets,
    flatten_lists,
    offsets_to_parent_indices,
    ranges,
    to_raw_bytes,
    find_run_offsets,
    slice_by_size,
    rebatch_by_key,
)
from halfstar.llm.joins import look_up
from halfstar.llm.run_length_index import MAX_SYMBOLS, RunLengthIndex
from halfstar.llm.shelf import Shelf
from halfstar.llm.steps import (
    DOCUMENT_KEY,
    Columns,
    Table,
    annotate,
    beside,
    select_keyed_texts,
    take_document_keys,
    map_slices,
    create_empty_df,
    materialise,
    unpack_doc_struct,
)

# Maximum windows per segment: initially, and after each re-split of a hot anchor.
SEGMENT_SIZES = (64, 8, 1)
ANCHOR_SLICE_BYTES = 2**23

# A segment's window range is packed into one integer: start * _COUNT_LIMIT + count.
_COUNT_LIMIT = 2 * SEGMENT_SIZES[0]
_CORPUS_ORDER = [(name, "ascending") for name in (*DOCUMENT_KEY, "start")]
_WINDOWS_SCHEMA = "doc_id long, digest long, start long, stop long"
_SPAN_SCHEMA = f"{_WINDOWS_SCHEMA}, text binary"
_RESULT_SCHEMA = "kept binary, removed array<struct<start: long, end: long>>"


@dataclass(frozen=True)
class SubstringDedupConfig:
    """Settings for substring deduplication.

    ``window`` is the passage length in bytes. The other two fields limit the index size and do not affect results.
    """

    window: int = 100
    max_variants: int = 10_000
    shard_bytes: int = 2**18

    def reach(self, level: int = 0) -> int:
        """Return the maximum number of windows per segment after ``level`` re-splits."""
        return min(SEGMENT_SIZES[level], self.window)


class RepeatedWindows(NamedTuple):
    """Window ranges from ``start`` to ``stop``. A window is a repeat if an odd number of ranges contain it.

    ``matched`` holds the ranges flagged by matching statistics. ``folded`` holds every segment that went through
    deduplication, with each first occurrence listed twice so that it cancels out.
    """

    matched: DataFrame
    folded: DataFrame


def remove_repeated_passages(
    docs: DataFrame, passages: SubstringDedupConfig = SubstringDedupConfig()
) -> DataFrame:
    """Remove every passage that also starts earlier in the corpus.

    Adds ``removed``, the maximal spans of UTF-8 bytes covered by such passages, and ``kept``, the remaining bytes.
    ``kept`` is binary because a span may end inside a character. Other columns pass through unless their names
    collide with the new ones. Empty input gives empty output.

    Earlier means a smaller ``doc_id``, or a smaller offset in the same text. Null ids sort last, and different texts
    with the same id are ordered by hash. Rows with the same id and text count as one document and all get the same
    result. Null text is treated as empty. A very long text is indexed in chunks, but is held in memory in full while
    it is split, using a few times its size.
    """
    candidates = _find_candidate_spans(docs, passages)
    join_docs = _make_joiner(docs, candidates)
    repeats = _search_candidates(
        _get_candidate_texts(join_docs(candidates), candidates), passages
    )
    repeat_edges = materialise(
        aggregate_by(
            stack(repeats),
            *DOCUMENT_KEY,
            edges="flatten(collect_list(array(start, stop)))",
        )
    )
    remove_fn = partial(_remove_repeats, window=passages.window)
    result = annotate(
        join_docs(repeat_edges),
        lambda: remove_fn,
        _RESULT_SCHEMA,
        "coalesce(doc.text, '')",
        "edges",
    )
    return unpack_doc_struct(result, kept="kept", removed="removed")


def find_repeats(
    docs: DataFrame, passages: SubstringDedupConfig = SubstringDedupConfig()
) -> RepeatedWindows:
    """Find the windows of each document that also start earlier in the corpus."""
    candidates = _find_candidate_spans(docs, passages)
    return _search_candidates(
        _get_candidate_texts(
            beside(docs.select("doc_id", "text"), candidates.lookup), candidates
        ),
        passages,
    )


def _make_joiner(docs: DataFrame, first_table: Table) -> Callable[[Table], DataFrame]:
    """Return a function for joining ``docs`` to two per-document tables while shuffling the texts at most once."""
    return (
        (lambda table: beside(docs, table.lookup))
        if first_table.is_small
        else Shelf.of(docs).beside
    )


def _search_candidates(
    texts: DataFrame, passages: SubstringDedupConfig
) -> RepeatedWindows:
    """Find the repeated windows within the candidate spans of ``texts``."""
    extract_fn = partial(_extract_candidate_chunks, passages=passages)
    sort_cols = ["anchor", *DOCUMENT_KEY, "start"]
    chunks = map_slices(texts, lambda: extract_fn, f"{_SPAN_SCHEMA}, anchor long")
    sorted_chunks = (
        materialise(chunks)
        .rows.repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
    )
    search_fn = partial(_search_chunks, window=passages.window)
    chunks_with_ids = with_columns(sorted_chunks, shard="monotonically_increasing_id()")
    schema = f"{_SPAN_SCHEMA}, shard long"
    shard_results = materialise(
        map_slices(chunks_with_ids, lambda: search_fn, schema, passages.shard_bytes)
    ).rows
    cross_shard_segments, dedup_ranges = _reduce_cross_shard_segments(
        shard_results.filter("text IS NOT NULL"), passages
    )
    by_anchor = cross_shard_segments.repartition(col("anchor")).sortWithinPartitions(
        "anchor"
    )
    second_pass = by_anchor.mapInArrow(
        partial(_search_anchors, passages=passages), _WINDOWS_SCHEMA
    )
    return RepeatedWindows(
        stack(
            [
                shard_results.filter("text IS NULL").select(second_pass.columns),
                second_pass,
            ]
        ),
        dedup_ranges.select(second_pass.columns),
    )


def _find_candidate_spans(docs: DataFrame, passages: SubstringDedupConfig) -> Table:
    """Return, per document, the sorted ``edges`` of the window spans whose anchor occurs more than once."""
    schema = "anchor long, doc_id long, digest long, windows long, is_repeated boolean"
    extract_fn = partial(_extract_anchors, passages=passages)
    anchors = map_slices(
        select_keyed_texts(docs), lambda: extract_fn, schema, ANCHOR_SLICE_BYTES
    )
    flagged = with_columns(
        anchors, is_suspect="is_repeated OR count(*) OVER (PARTITION BY anchor) > 1"
    )
    endpoints = with_columns(
        aggregate_by(
            flagged.filter("is_suspect"),
            *DOCUMENT_KEY,
            rows="collect_set(windows)",
            n_rows="count(*)",
        ),
        starts=f"transform(rows, row -> row div {_COUNT_LIMIT})",
        stops=f"transform(rows, row -> row div {_COUNT_LIMIT} + row % {_COUNT_LIMIT})",
    )
    edges_sql = "sort_array(array_except(starts, stops) || array_except(stops, starts))"
    return materialise(
        select_columns(
            endpoints, *DOCUMENT_KEY, edges=edges_sql, has_twins="n_rows > size(rows)"
        )
    )


def _get_candidate_texts(joined: DataFrame, candidates: Table) -> DataFrame:
    """Return one row per candidate document, with its text, given all documents ``joined`` to ``candidates``."""
    texts = joined.select(*candidates.rows.columns, "doc.text")
    if candidates.rows.filter("has_twins").isEmpty():
        return texts.filter("NOT has_twins")
    return stack(
        [
            texts.filter("NOT has_twins"),
            texts.filter("has_twins").dropDuplicates(DOCUMENT_KEY),
        ]
    )


def _extract_anchors(batch: pa.RecordBatch, passages: SubstringDedupConfig) -> Columns:
    """Return the anchor and window range of each segment, without its bytes.

    To avoid skew, only one segment per slice keeps each anchor. The others are already known to be repeated, so
    their anchors are salted.
    """
    parent_indices, starts, counts, anchors = split_into_segments(
        batch["text"], passages.window, passages.reach()
    )
    order = np.argsort(anchors)
    group_sizes = np.diff(find_run_offsets(anchors[order]))
    is_repeated, is_salted = np.empty((2, len(anchors)), bool)
    is_repeated[order], is_salted[order] = (
        np.repeat(group_sizes > 1, group_sizes),
        ranges(0, group_sizes) > 0,
    )
    keys = take_document_keys(batch, parent_indices)
    salts = (keys["digest"].to_numpy() + np.arange(len(anchors))) * is_salted
    return {
        "anchor": anchors ^ salts,
        **keys,
        "windows": starts * _COUNT_LIMIT + counts,
        "is_repeated": is_repeated,
    }


def _extract_candidate_chunks(
    batch: pa.RecordBatch, passages: SubstringDedupConfig
) -> Columns:
    """Extract the candidate spans of a batch of documents, splitting long ones at content-defined boundaries."""
    edges, edge_offsets = flatten_lists(batch["edges"])
    doc_spans = batch.append_column("start", np.zeros(len(batch), np.int64))
    candidates = _build_span_rows(
        doc_spans,
        offsets_to_parent_indices(edge_offsets // 2),
        edges[::2],
        edges[1::2] - edges[::2],
        passages.window,
    )
    *locations, anchors = split_into_chunks(
        candidates["text"], passages.window, passages.reach()
    )
    return {
        **_build_span_rows(pa.record_batch(candidates), *locations, passages.window),
        "anchor": anchors,
    }


def _search_chunks(pieces: pa.RecordBatch, window: int) -> Columns:
    """Split the chunks of one shard into repeated and non-repeated spans. Repeated spans get a null ``text``."""
    pieces = pieces.sort_by(_CORPUS_ORDER)
    *locations, is_repeat = _find_window_runs(pieces["text"], window)
    spans = _build_span_rows(pieces, *locations, window)
    masked_texts = spans["text"].take(
        pa.array(np.arange(len(is_repeat)), mask=is_repeat)
    )
    return {
        **spans,
        "text": masked_texts,
        "shard": pa.repeat(pieces["shard"][0], len(is_repeat)),
    }


def _reduce_cross_shard_segments(
    unmatched_spans: DataFrame, passages: SubstringDedupConfig
) -> tuple[DataFrame, DataFrame]:
    """Return the cross-shard segments, reduced so each anchor fits in an index, and the deduplicated ranges."""
    max_segments = min(
        passages.max_variants,
        (MAX_SYMBOLS - passages.shard_bytes) // (passages.window + SEGMENT_SIZES[0]),
    )
    segments = _find_cross_shard_segments(
        _split_spans(unmatched_spans, passages, level=0)
    )
    within_limit = []
    dedup_ranges = [create_empty_df(unmatched_spans.sparkSession, _WINDOWS_SCHEMA)]
    for level in range(len(SEGMENT_SIZES)):
        hot_segments = segments.filter(f"n > {max_segments}").drop("n")
        if hot_segments.isEmpty():
            break
        variants = materialise(
            _keep_first_occurrences(
                _split_spans(hot_segments, passages, level) if level else hot_segments
            )
        ).rows
        within_limit.append(segments.filter(f"n <= {max_segments}"))
        dedup_ranges += [hot_segments, variants]
        segments = _find_cross_shard_segments(variants)
    return stack([*within_limit, segments]).drop("shard", "n"), stack(dedup_ranges)


def _split_spans(
    spans: DataFrame, passages: SubstringDedupConfig, level: int
) -> DataFrame:
    """Split spans into segments. Shorter segments overlap more, so the slice size shrinks with the segment size."""

    def split_batch(batch: pa.RecordBatch) -> Columns:
        *locations, anchors = split_into_segments(
            batch["text"], passages.window, passages.reach(level)
        )
        shards = batch["shard"].take(locations[0])
        return {
            **_build_span_rows(batch, *locations, passages.window),
            "anchor": anchors,
            "shard": shards,
        }

    schema = f"{_SPAN_SCHEMA}, anchor long, shard long"
    return map_slices(
        spans,
        lambda: split_batch,
        schema,
        SLICE_BYTES * SEGMENT_SIZES[level] // SEGMENT_SIZES[0],
    )


def _find_cross_shard_segments(segments: DataFrame) -> DataFrame:
    """Return the segments whose anchor occurs in more than one shard, with the anchor's segment count as ``n``."""
    anchor_stats = aggregate_by(
        segments, "anchor", n="count(*)", is_contested="min(shard) < max(shard)"
    )
    cross_shard_anchors = materialise(
        anchor_stats.filter("is_contested").select("anchor", "n")
    )
    return materialise(
        look_up(segments, cross_shard_anchors, "anchor", how="inner", weight="n")
    ).rows


def _keep_first_occurrences(segments: DataFrame) -> DataFrame:
    position_sql = (
        "struct(isnull(doc_id) AS is_last, doc_id, digest, start, stop, shard)"
    )
    return (
        aggregate_by(segments, "anchor", "text", at=f"min({position_sql})")
        .select("anchor", "text", "at.*")
        .drop("is_last")
    )


def _search_anchors(
    batches: Iterator[pa.RecordBatch], passages: SubstringDedupConfig
) -> Iterator[pa.RecordBatch]:
    """Yield the repeated window ranges in segments sorted by anchor. An anchor is never split across shards."""
    for segments in rebatch_by_key(batches, "anchor"):
        group_offsets = find_run_offsets(segments["anchor"].to_numpy())
        for group_slice in slice_by_size(
            np.diff(to_raw_bytes(segments["text"])[1][group_offsets] + group_offsets),
            passages.shard_bytes,
        ):
            shard = segments[
                group_offsets[group_slice.start] : group_offsets[group_slice.stop]
            ].sort_by(_CORPUS_ORDER)
            *locations, is_repeat = _find_window_runs(shard["text"], passages.window)
            yield pa.record_batch(_build_window_rows(shard, *locations)).filter(
                is_repeat
            )


def _find_window_runs(texts: pa.Array, window: int) -> tuple[np.ndarray, ...]:
    """Index ``texts`` and group their windows into runs. Return each run's text index, offset, count and repeat flag."""
    data, text_offsets = to_raw_bytes(texts)
    index = RunLengthIndex(data, text_offsets)
    positions = ranges(index.starts, np.diff(text_offsets) - window + 1)
    is_repeat = index.seen_before(window)[positions]
    run_offsets = find_run_offsets(
        2 * (positions - np.arange(len(positions))) + is_repeat
    )
    starts = positions[run_offsets[:-1]]
    parent_indices = np.searchsorted(index.starts, starts, "right") - 1
    return (
        parent_indices,
        starts - index.starts[parent_indices],
        np.diff(run_offsets),
        is_repeat[run_offsets[:-1]],
    )


def _build_window_rows(
    spans: pa.RecordBatch,
    parent_indices: np.ndarray,
    offsets: np.ndarray,
    counts: np.ndarray,
) -> Columns:
    starts = spans["start"].to_numpy()[parent_indices] + offsets
    return {
        **take_document_keys(spans, parent_indices),
        "start": starts,
        "stop": starts + counts,
    }


def _build_span_rows(
    spans: pa.RecordBatch,
    parent_indices: np.ndarray,
    offsets: np.ndarray,
    counts: np.ndarray,
    window: int,
) -> Columns:
    """Build a row for each window range within the parent ``spans``, including the bytes it covers."""
    data, text_offsets = to_raw_bytes(spans["text"])
    byte_starts = text_offsets[parent_indices] + offsets
    text = _extract_substrings(data, byte_starts, byte_starts + counts + window - 1)
    return {**_build_window_rows(spans, parent_indices, offsets, counts), "text": text}


def _remove_repeats(texts: pa.Array, edge_lists: pa.Array, window: int) -> Columns:
    """Remove the bytes covered by repeated windows. Once sorted, each pair of edges delimits a range of repeats."""
    data, text_offsets = to_raw_bytes(texts)
    edges, edge_offsets = flatten_lists(edge_lists)
    starts, stops = (
        np.sort(edges + np.repeat(text_offsets[:-1], np.diff(edge_offsets)))
        .reshape(-1, 2)
        .T
    )
    starts, stops = starts[starts < stops], stops[starts < stops] + window - 1
    # Leave a one-byte gap between texts so that spans from adjacent texts are not merged.
    parent_indices = np.searchsorted(text_offsets, starts, "right") - 1
    padded_offsets = text_offsets + np.arange(len(text_offsets))
    starts, stops = _merge_intervals(starts + parent_indices, stops + parent_indices)
    span_offsets = np.searchsorted(starts, padded_offsets)
    parent_indices = offsets_to_parent_indices(span_offsets)
    split_points = np.concatenate(
        [
            [0],
            np.column_stack([starts - parent_indices, stops - parent_indices]).ravel(),
            [len(data)],
        ]
    )
    kept_bytes = np.concatenate(
        [data[start:stop] for start, stop in list(pairwise(split_points.tolist()))[::2]]
    )
    kept_offsets = text_offsets - sizes_to_offsets(stops - starts)[span_offsets]
    spans = pa.StructArray.from_arrays(
        [
            starts - padded_offsets[parent_indices],
            stops - padded_offsets[parent_indices],
        ],
        ["start", "end"],
    )
    return {
        "kept": _extract_substrings(kept_bytes, kept_offsets[:-1], kept_offsets[1:]),
        "removed": pa.ListArray.from_arrays(span_offsets, spans),
    }


def _merge_intervals(
    starts: np.ndarray, stops: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge adjacent or overlapping intervals. The input must be sorted by start."""
    stops = np.maximum.accumulate(stops)
    is_gap = np.ones(len(starts) + 1, bool)
    is_gap[1:-1] = starts[1:] > stops[:-1]
    return starts[is_gap[:-1]], stops[is_gap[1:]]


def _extract_substrings(
    data: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> pa.Array:
    content = data.tobytes()
    return pa.array(
        [content[start:stop] for start, stop in zip(starts.tolist(), stops.tolist())],
        pa.binary(),
    )
