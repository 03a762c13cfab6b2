"""Pretrained tokenizers for Spark tasks. Words repeat often, so each worker caches the tokens of each distinct word."""

import os
from collections.abc import Callable
from dataclasses import astuple, dataclass
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers
from pyspark.sql import SparkSession

from halfstar.llm.arrays import sizes_to_offsets, to_raw_bytes, slice_texts

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
CACHE_BYTES = 24 * 2**20
BYTES_PER_CALL = 2**12

# The second-to-last UTF-8 byte of every non-ASCII whitespace character.
_UNICODE_SPACE_BYTES = np.array([0x80, 0x81, 0x9A, 0xA0, 0xC2], np.uint8)


@dataclass(frozen=True)
class Vocabulary:
    """The contents of a tokenizer file. They are broadcast, so only the driver needs the file."""

    content: bytes
    is_sentencepiece: bool

    @classmethod
    def from_file(cls, filename: str, directory: str | None = None) -> "Vocabulary":
        """Read a SentencePiece ``.model`` or a Tokenizers ``.json`` file, by default from ``$TOKENIZER_DIR``."""
        path = Path(directory or os.environ[TOKENIZER_DIR_ENV_VAR], filename)
        return cls(path.read_bytes(), path.suffix == ".model")

    def shared_encoder(self, spark: SparkSession) -> Callable[[], "Encoder"]:
        """Return a lazy encoder getter. The encoder is cached in the broadcast, so a worker reuses it across tasks."""
        broadcast = spark.sparkContext.broadcast({"vocabulary": astuple(self)})

        def get_encoder() -> Encoder:
            if "encoder" not in broadcast.value:
                broadcast.value["encoder"] = Encoder(
                    Vocabulary(*broadcast.value["vocabulary"])
                )
            return broadcast.value["encoder"]

        return get_encoder


class Encoder:
    """A loaded tokenizer with a size-bounded cache. ``fallback_ids`` are the tokens for single non-ASCII bytes."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        load = _load_sentencepiece if vocabulary.is_sentencepiece else _load_tokenizers
        self._encode, self.fallback_ids = load(vocabulary.content)
        self._word_start = "" if vocabulary.is_sentencepiece else " "
        self._known = pa.array([], pa.string())
        self._tokens = pa.array([], pa.binary())

    def encode_words(
        self, dictionary: pa.Array, indices: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Like ``encode_pieces``, but encode each word as if it followed a space."""
        return self.encode_pieces(
            pc.binary_replace_slice(dictionary, 0, 0, self._word_start), indices
        )

    def encode_pieces(
        self, dictionary: pa.Array, indices: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode each string in ``dictionary[indices]`` separately. Return the tokens and per-string offsets."""
        if self._known.nbytes + self._tokens.nbytes > CACHE_BYTES:
            # Evict the newest entries, since frequent words tend to be cached first.
            self._known, self._tokens = (
                column[: len(column) * 3 // 4] for column in (self._known, self._tokens)
            )
        dictionary = dictionary.cast(pa.string())
        dictionary_indices = pc.index_in(self._known, dictionary)
        cache_indices = np.full(len(dictionary), -1)
        cache_indices[dictionary_indices.drop_null().to_numpy()] = pc.indices_nonzero(
            dictionary_indices.is_valid()
        ).to_numpy()
        misses = dictionary.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._known) + np.arange(len(misses))
        encoded = (
            _pack_tokens(*self._encode(misses[batch_slice].to_pylist()))
            for batch_slice in slice_texts(misses, BYTES_PER_CALL)
        )
        self._known, self._tokens = pa.concat_arrays(
            [self._known, misses]
        ), pa.concat_arrays([self._tokens, *encoded])
        data, offsets = to_raw_bytes(self._tokens.take(cache_indices).take(indices))
        pa.default_memory_pool().release_unused()
        return data.view("<u4"), offsets // 4

    def encode_texts(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode full texts with a byte-level BPE vocabulary. Return the tokens and per-text offsets.

        In such a vocabulary, no token crosses from a visible character into whitespace, or from a letter into a full
        stop or comma. Texts are split at these boundaries, so the result is the same as encoding each text whole.
        """
        data, offsets = to_raw_bytes(texts)
        space_positions = (
            np.flatnonzero((data[2:] == ord(" ")) | (data[2:] == ord("\n"))) + 2
        )
        previous_bytes = data[space_positions - 1]
        follows_visible = (previous_bytes > ord(" ")) & (
            (previous_bytes < 0x80)
            | ~np.isin(data[space_positions - 2], _UNICODE_SPACE_BYTES)
        )
        is_boundary = np.zeros(len(data) + 1, bool)
        is_letter = (data >= ord("a")) & (data <= ord("z"))
        is_punctuation = (data == ord(".")) | (data == ord(","))
        is_boundary[1:-1] = is_letter[:-1] & is_punctuation[1:]
        is_boundary[space_positions[follows_visible]] = is_boundary[offsets] = True
        split_points = np.flatnonzero(is_boundary)
        pieces = pa.LargeStringArray.from_buffers(
            len(split_points) - 1, pa.py_buffer(split_points), pa.py_buffer(data)
        )
        dict_encoded = pieces.dictionary_encode()
        tokens, piece_offsets = self.encode_pieces(
            dict_encoded.dictionary, dict_encoded.indices.to_numpy()
        )
        return tokens, piece_offsets[np.searchsorted(split_points, offsets)]


def _pack_tokens(tokens: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack the tokens of each string into one binary value."""
    buffers = [
        None,
        pa.py_buffer((tokens.itemsize * offsets).astype(np.int32)),
        pa.py_buffer(tokens),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def _flatten_token_lists(token_lists: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    return np.fromiter(chain.from_iterable(token_lists), "<u4"), sizes_to_offsets(
        list(map(len, token_lists))
    )


def _load_sentencepiece(content: bytes) -> tuple[Callable, list[int]]:
    model = sentencepiece.SentencePieceProcessor(model_proto=content)
    high_byte_ids = model.piece_to_id(
        [f"<0x{byte:02X}>" for byte in range(0x80, 0x100)]
    )
    return (
        lambda pieces: _flatten_token_lists(model.encode(pieces, num_threads=1))
    ), list(filter(model.is_byte, high_byte_ids))


def _load_tokenizers(content: bytes) -> tuple[Callable, list[int]]:
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    model = tokenizers.Tokenizer.from_buffer(content)
    # A byte-level vocabulary represents each byte as one character, so these are lengths in bytes.
    token_lengths = np.array(
        [len(model.id_to_token(token)) for token in range(model.get_vocab_size())]
    )

    def encode(pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        (encoding,) = model.encode_batch_fast(
            [pieces], is_pretokenized=True, add_special_tokens=False
        )
        tokens = np.array(encoding.ids, "<u4")
        return tokens, np.searchsorted(
            sizes_to_offsets(token_lengths[tokens]),
            sizes_to_offsets([len(piece.encode()) for piece in pieces]),
        )

    return encode, [
        token
        for token in np.flatnonzero(token_lengths == 1).tolist()
        if not model.decode([token]).isascii()
    ]
