"""Pack documents into training sequences, splitting only those that exceed the sequence length.

``split_documents`` tokenises and splits the documents, ``pack_pieces`` assigns each piece a sequence and an offset,
and ``assemble_sequences`` concatenates the tokens of each sequence. Only the histogram of piece lengths, which has at
most ``capacity`` rows, is collected to the driver. The resulting plan is broadcast as a table of slots, and the n-th
piece of a given length is assigned to the n-th slot of that length.
"""

from collections import Counter
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from halfstar.frames import select_columns, create_small_df, aggregate_by
from halfstar.llm.arrays import sizes_to_offsets, offsets_to_parent_indices, ranges
from halfstar.llm.packing_plan import Layout, plan_packing
from halfstar.llm.prefix_sums import add_prefix_sum
from halfstar.llm.steps import (
    Columns,
    select_keyed_texts,
    map_slices,
    materialise,
    unpack_doc_struct,
)
from halfstar.llm.vocabularies import Encoder, Vocabulary

_PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
_SLOT_SCHEMA = "slot_length long, first_rank long, end_rank long, first_sequence long, per_sequence long, lead long"


def split_documents(
    docs: DataFrame, vocabulary: Vocabulary, end_id: int, capacity: int
) -> DataFrame:
    """Tokenise and split documents, returning one row of ``doc_id, piece, start, length, ids`` per piece.

    ``ids`` holds little-endian unsigned 32-bit integers. Each document is encoded with a byte-level BPE vocabulary
    and terminated by ``end_id``, so a null or empty text yields one token. Every piece except the first has
    ``capacity`` tokens. Each input row is a separate document, even if its id is null or duplicated. Other columns
    are ignored.
    """
    get_encoder = vocabulary.shared_encoder(docs.sparkSession)
    split_fn = partial(_split_batch, end_id=end_id, capacity=capacity)
    texts = select_keyed_texts(docs).drop("digest")
    return map_slices(
        texts, lambda: partial(split_fn, encoder=get_encoder()), _PIECE_SCHEMA
    )


def pack_pieces(pieces: DataFrame, capacity: int, n_groups: int = 256) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to each piece. Every ``length`` must be between 1 and ``capacity``.

    Sequences are numbered from 0 and filled contiguously. Pieces of equal length are assigned to slots in row hash
    order, which shuffles the corpus deterministically. Other columns pass through unless their names collide with
    the new ones. Empty input gives empty output.
    """
    hashed = materialise(
        select_columns(
            pieces, doc="struct(*)", length="bigint(length)", tie="xxhash64(*)"
        )
    ).rows
    histogram = dict(
        hashed.groupBy(expr(f"IF(length BETWEEN 1 AND {capacity}, length, 0)"))
        .count()
        .collect()
    )
    if 0 in histogram:
        raise ValueError(f"{histogram[0]} pieces have no length from 1 to {capacity}")
    # The plan size is bounded: each length and each of the at most n_groups configurations splits only a few layouts.
    slots = create_small_df(
        pieces.sparkSession,
        _slots(plan_packing(histogram, capacity, n_groups)),
        _SLOT_SCHEMA,
    )
    ranked = add_prefix_sum(hashed, "length", ["tie"], "1", "rank")
    assigned = ranked.join(
        broadcast(slots),
        expr("length = slot_length AND rank >= first_rank AND rank < end_rank"),
    )
    return unpack_doc_struct(
        assigned,
        sequence_id="first_sequence + (rank - first_rank) % ((end_rank - first_rank) div per_sequence)",
        offset="lead + (rank - first_rank) div ((end_rank - first_rank) div per_sequence) * length",
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``ids``, plus its pieces' ``doc_ids`` and ``lengths`` for attention masks."""
    grouped = aggregate_by(
        packed,
        "sequence_id",
        parts="sort_array(collect_list(struct(offset, doc_id, length, ids)))",
    )
    ids_expr = "aggregate(parts.ids, X'', (joined, part) -> concat(joined, part))"
    return select_columns(
        grouped,
        "sequence_id",
        doc_ids="parts.doc_id",
        lengths="parts.length",
        ids=ids_expr,
    )


def _slots(layouts: Iterable[Layout]) -> Iterator[tuple[int, ...]]:
    """Yield a slot row for each run of each layout, mapping a range of piece ranks to sequences and offsets."""
    next_rank, first_sequence = Counter(), 0
    for layout in layouts:
        offset = 0
        for length, n_pieces in layout.runs:
            first_rank = next_rank[length]
            next_rank[length] += n_pieces * layout.count
            yield length, first_rank, next_rank[
                length
            ], first_sequence, n_pieces, offset
            offset += n_pieces * length
        first_sequence += layout.count


def _split_batch(
    batch: pa.RecordBatch, encoder: Encoder, end_id: int, capacity: int
) -> Columns:
    tokens, offsets = encoder.encode_texts(batch["text"])
    tokens = np.insert(tokens, offsets[1:], end_id)
    n_full, remainder = np.divmod(np.diff(offsets), capacity)
    doc_indices = offsets_to_parent_indices(sizes_to_offsets(n_full + 1))
    piece = ranges(0, n_full + 1)
    end = remainder[doc_indices] + 1 + piece * capacity
    length = np.minimum(end, capacity)
    buffers = [
        None,
        pa.py_buffer((tokens.itemsize * sizes_to_offsets(length)).astype(np.int32)),
        pa.py_buffer(tokens),
    ]
    ids = pa.Array.from_buffers(pa.binary(), len(length), buffers)
    return {
        "doc_id": batch["doc_id"].take(doc_indices),
        "piece": piece,
        "start": end - length,
        "length": length,
        "ids": ids,
    }
