"""BPE encoding and decoding, with the corpus's frequent words compiled into a transducer.

Spark counts the words in the corpus. The most frequent ones are encoded once and compiled by ``transducer`` into a file
in the shared working directory, which each executor downloads and its workers memory-map. Words missing from the
transducer fall back to exact BPE merging, so token ids never depend on which words it contains.
"""

from dataclasses import dataclass
from functools import partial
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from halfstar.frames import select_columns, aggregate_by
from halfstar.llm.arrays import sizes_to_offsets, flatten_lists, split_words
from halfstar.llm.bpe_rules import BpeRules, merge_by_mask
from halfstar.llm.steps import (
    Columns,
    add_columns,
    collect_most_frequent,
    map_slices,
    materialise,
    unpack_doc_struct,
)
from halfstar.llm.transducer import Transducer, compile_transducer
from halfstar.llm.vocabularies import Vocabulary
from halfstar.sources import files
from halfstar.sources.workspace import new_scratch_path

LEXICON_MAX_WORDS = 2**17
LEXICON_MAX_WORD_BYTES = 64


@dataclass(frozen=True)
class Codec:
    """A vocabulary's BPE rules and a compiled ``lexicon``, distributed to executors as the file ``file_name``.

    The rules are broadcast as a dict of ``fields`` because executors cannot unpickle classes from this package.
    """

    fields: Broadcast
    lexicon: bytes
    file_name: str

    @classmethod
    def fit(
        cls, docs: DataFrame, vocabulary: Vocabulary, max_words: int = LEXICON_MAX_WORDS
    ) -> "Codec":
        """Compile the most frequent words. ``max_words`` caps how many are collected and does not affect token ids."""
        rules = BpeRules.parse(vocabulary.content)
        fields = docs.sparkSession.sparkContext.broadcast(vars(rules))
        texts = select_columns(docs, text="coalesce(text, '')")
        schema = "word binary, n long"
        partial_counts = map_slices(
            texts, lambda: partial(_count_words, rules=BpeRules(**fields.value)), schema
        )
        counts = materialise(
            aggregate_by(
                partial_counts.filter(f"length(word) <= {LEXICON_MAX_WORD_BYTES}"),
                "word",
                n="sum(n)",
            )
        )
        words = collect_most_frequent(counts.rows, "word", max_words)[
            "word"
        ].combine_chunks()
        lexicon = compile_transducer(
            dict(zip(words.to_pylist(), rules.merge(words).to_pylist()))
        )
        return cls._distribute(docs.sparkSession, fields, lexicon)

    @classmethod
    def load(cls, spark: SparkSession, path: str, vocabulary: Vocabulary) -> "Codec":
        """Load a lexicon written by ``save``. ``vocabulary`` must be the one it was compiled from."""
        fields = spark.sparkContext.broadcast(vars(BpeRules.parse(vocabulary.content)))
        return cls._distribute(spark, fields, files.read_bytes(spark, path))

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the lexicon to a new file."""
        files.write_bytes(spark, path, self.lexicon)

    def encode(self, docs: DataFrame, decoded: bool = False) -> DataFrame:
        """Add an ``ids`` column matching the Tokenizers library's encoding of ``text``, without adding special tokens.

        If ``decoded`` is set, the output column of ``decode`` is added in the same pass. Special tokens in the text map
        to their ids. Null, empty and blank texts yield no ids. Each text is processed whole, using tens of bytes of
        memory per input byte, and very long words take ``O(n log n)`` time. Rows are encoded independently, so
        duplicates are preserved and empty input gives empty output. Other columns pass through unless their names
        collide with the new ones.
        """
        fields, file_name = self.fields, self.file_name

        def encode_batch(texts: pa.Array, lexicon: Transducer) -> Columns:
            rules = BpeRules(**fields.value)
            ids = _encode(texts, rules, lexicon)
            return (
                {"ids": ids, "decoded": _join_token_strings(ids, rules.tokens, " ")}
                if decoded
                else {"ids": ids}
            )

        schema = "ids array<int>, decoded string" if decoded else "ids array<int>"
        return add_columns(
            docs,
            lambda: partial(
                encode_batch, lexicon=Transducer(SparkFiles.get(file_name))
            ),
            schema,
            "text",
        )

    def decode(self, df: DataFrame, readable: bool = False) -> DataFrame:
        """Add a ``decoded`` column with the space-joined tokens of ``ids``, special tokens included, as in Tokenizers.

        If ``readable`` is set, it holds the normalised text instead, with single spaces between words and U+FFFD for
        invalid UTF-8. Null and unknown ids are skipped, and null lists are treated as empty. Other columns pass through.
        """
        fields = self.fields

        def decode_batch(ids: pa.Array) -> pa.Array:
            if not readable:
                return _join_token_strings(ids, fields.value["tokens"], " ")
            texts = _join_token_strings(ids, fields.value["surfaces"], b"").to_pylist()
            return pa.array(
                [text.removesuffix(b" ").decode(errors="replace") for text in texts],
                pa.string(),
            )

        nested_df = select_columns(df, doc="struct(*)")
        return unpack_doc_struct(
            nested_df.withColumn(
                "decoded", arrow_udf(decode_batch, "string")("doc.ids")
            ),
            decoded="decoded",
        )

    @classmethod
    def _distribute(
        cls, spark: SparkSession, fields: Broadcast, lexicon: bytes
    ) -> "Codec":
        """Distribute the lexicon with ``addFile``, which reaches every executor, including replacements for lost ones."""
        scratch_dir = new_scratch_path(spark)
        file_name = f"lexicon-{uuid4().hex}"
        files.write_bytes(spark, f"{scratch_dir}/{file_name}", lexicon)
        spark.sparkContext.addFile(
            files.qualify_path(spark, f"{scratch_dir}/{file_name}")
        )
        return cls(fields, lexicon, file_name)


def _count_words(batch: pa.RecordBatch, rules: BpeRules) -> Columns:
    chunks = split_words(batch["text"])
    words = rules.words_of(chunks.vocabulary)
    encoded = words.flatten().dictionary_encode()
    weights = np.repeat(
        np.bincount(chunks.ids, minlength=len(words)), words.value_lengths()
    )
    return {
        "word": encoded.dictionary,
        "n": np.bincount(encoded.indices.to_numpy(), weights).astype(np.int64),
    }


def _encode(texts: pa.Array, rules: BpeRules, lexicon: Transducer) -> pa.Array:
    """Split texts into chunks and chunks into words, encoding each distinct chunk and word only once."""
    chunks = split_words(texts)
    words = rules.words_of(chunks.vocabulary)
    encoded = words.flatten().dictionary_encode()
    in_lexicon, lexicon_token_ids = lexicon.look_up(encoded.dictionary)
    word_token_ids = merge_by_mask(
        in_lexicon,
        lexicon_token_ids,
        rules.merge(encoded.dictionary.filter(~in_lexicon)),
    )
    chunk_token_ids = _concatenate_lists(
        word_token_ids.take(encoded.indices), words.offsets.to_numpy()
    )
    return _concatenate_lists(chunk_token_ids.take(chunks.ids), chunks.bounds)


def _concatenate_lists(lists: pa.Array, group_offsets: np.ndarray) -> pa.Array:
    ids, list_offsets = flatten_lists(lists)
    return pa.ListArray.from_arrays(list_offsets[group_offsets], ids)


def _join_token_strings(
    ids: pa.Array, id_to_token: pa.Array, separator: str | bytes
) -> pa.Array:
    flat_ids = ids.flatten().fill_null(-1).to_numpy()
    offsets = sizes_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
    unknown_indices = np.flatnonzero((flat_ids < 0) | (flat_ids >= len(id_to_token)))
    tokens = id_to_token.take(np.delete(flat_ids, unknown_indices))
    return pc.binary_join(
        pa.ListArray.from_arrays(
            offsets - np.searchsorted(unknown_indices, offsets), tokens
        ),
        separator,
    )
