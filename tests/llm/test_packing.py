"""Tests that sequence packing preserves every document's tokens and leaves little unused capacity."""

import math
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from halfstar.llm.packing import assemble_sequences, split_documents, pack_pieces
from halfstar.llm.packing_plan import plan_packing
from halfstar.llm.vocabularies import Encoder, Vocabulary
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    to_multiset,
    has_own_columns,
    generate_text,
    table,
)

CAPACITY, END = 64, 2


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.from_file("byte_bpe_50k.json")


@pytest.fixture(scope="module")
def encode(vocabulary):
    tokenizer = Tokenizer.from_buffer(vocabulary.content)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def encoder(vocabulary):
    return Encoder(vocabulary)


EDGE_CASE_FRAGMENTS = [
    *" \n\t\r.,'aZ9é!\x1c\x85\xa0\u1680\u2003\u2028\u205f\u3000🙂",
    "'s",
    "'ll",
    "<|endoftext|>",
]


@settings(deadline=None, max_examples=300, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=25).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_per_word_encoding_matches_reference_tokenizer(encoder, encode, texts):
    tokens, offsets = encoder.encode_texts(pa.array(texts))
    assert [ids.tolist() for ids in np.split(tokens, offsets[1:-1])] == [
        encode(text) for text in texts
    ]


@pytest.mark.parametrize("is_empty", [False, True], ids=["odd rows", "no rows"])
def test_sequences_contain_each_piece_at_its_offset(
    spark, vocabulary, encode, is_empty
):
    boundary_rows = [(n, " a" * n) for n in (62, 63, 64, 127)]
    rows = (
        []
        if is_empty
        else [
            *EDGE_CASE_TEXTS,
            *boundary_rows,
            *((200 + n, generate_text(n % 40, n)) for n in range(150)),
        ]
    )
    packed = pack_pieces(
        split_documents(table(spark, rows), vocabulary, END, CAPACITY),
        CAPACITY,
        n_groups=16,
    )
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4").tolist()
        for row in assemble_sequences(packed).collect()
    }
    assert all(len(ids) <= CAPACITY for ids in sequences.values())

    expected = []
    for doc_id, text in rows:
        ids = [*encode(text), END]
        for piece, end in enumerate(sorted(range(len(ids), 0, -CAPACITY))):
            expected.append(
                (
                    doc_id,
                    piece,
                    max(end - CAPACITY, 0),
                    *ids[max(end - CAPACITY, 0) : end],
                )
            )
    actual = [
        (
            row.doc_id,
            row.piece,
            row.start,
            *sequences[row.sequence_id][row.offset : row.offset + row.length],
        )
        for row in packed.collect()
    ]
    assert to_multiset(actual) == to_multiset(expected)


def test_duplicate_pieces_get_distinct_positions_and_preserve_input_columns(spark):
    packed = pack_pieces(
        table(spark, [(3, -1)] * 50, "length int, offset int"), 10
    ).collect()
    offsets = defaultdict(list)
    for row in packed:
        offsets[row.sequence_id].append(row.offset)
    assert sorted(map(sorted, offsets.values())) == [[0, 3]] + [[0, 3, 6]] * 16
    assert all(map(has_own_columns, packed))


def test_rejects_invalid_piece_lengths(spark):
    with pytest.raises(ValueError, match="3 pieces"):
        pack_pieces(table(spark, [(11,), (0,), (None,), (10,)], "length int"), 10)


def count_bins(histogram, capacity, n_groups):
    layouts = plan_packing(histogram, capacity, n_groups)
    packed_counts = Counter()
    for runs, count in layouts:
        assert 0 < sum(length * n for length, n in runs) <= capacity
        for length, n in runs:
            packed_counts[length] += n * count
    assert packed_counts == Counter(histogram)
    return sum(layout.count for layout in layouts)


@settings(deadline=None, max_examples=60, database=None)
@given(
    st.dictionaries(st.integers(1, 48), st.integers(1, 30) | st.integers(1, 10**12)),
    st.integers(1, 20),
)
def test_plan_assigns_each_piece_exactly_once(histogram, n_groups):
    count_bins(histogram, 48, n_groups)


def test_plan_uses_fewer_bins_than_best_fit_decreasing():
    # The classic adversarial input for best-fit decreasing, which needs 1,100 bins.
    assert count_bins({51: 600, 27: 600, 26: 600, 23: 1200}, 100, 5) == 900


def test_rounding_overhead_is_under_one_percent():
    lengths = np.random.default_rng(1).lognormal(6.3, 1, 50_000).astype(int) % 1024 + 1
    assert count_bins(Counter(lengths.tolist()), 1024, 256) < 1.01 * math.ceil(
        lengths.sum() / 1024
    )
