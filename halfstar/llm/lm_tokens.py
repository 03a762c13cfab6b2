"""Language model tokenisation and the mapping of tokens to leaves of the class tree.

A text's tokens are its words with A-Z lowercased, followed by an end token. Half of the leaves are each dedicated to
one frequent token, sorted by suffix. The rest of the vocabulary, however large, is hashed into the other half: a
token's suffix selects its class, its prefix the subclass, and a hash of the whole token the leaf. Classes therefore
reflect language and morphology, so the network can generalise to a rare token from similar ones.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from halfstar.llm.arrays import (
    HASH_MULTIPLIER,
    TokenisedTexts,
    ranges,
    to_raw_bytes,
    split_words,
    hash_strings,
)
from halfstar.llm.log_bilinear import NetworkConfig

END_TOKEN = ""
# Longer words are replaced by their 128-bit hash to bound the entry size in token tables.
MAX_TOKEN_BYTES = 64


def tokenise(texts: pa.Array) -> TokenisedTexts:
    """Split each text into lowercased words followed by the end token."""
    vocabulary, ids, offsets = split_words(pc.ascii_lower(texts))
    is_long = pc.greater(pc.binary_length(vocabulary), MAX_TOKEN_BYTES)
    hashed_words = [
        f" {xxhash.xxh3_128_hexdigest(word)}"
        for word in vocabulary.filter(is_long).cast(pa.binary()).to_pylist()
    ]
    if hashed_words:
        vocabulary = pc.replace_with_mask(
            vocabulary, is_long, pa.array(hashed_words, vocabulary.type)
        )
    full_vocabulary = pa.concat_arrays(
        [vocabulary, pa.array([END_TOKEN], vocabulary.type)]
    )
    return TokenisedTexts(
        full_vocabulary,
        np.insert(ids, offsets[1:], len(vocabulary)),
        offsets + np.arange(len(offsets)),
    )


@dataclass(frozen=True)
class Leaves:
    """A mapping from tokens to leaves of the class tree. Each token in ``own`` has a dedicated leaf."""

    own: pa.Array
    network: NetworkConfig

    @classmethod
    def of(cls, frequent_tokens: pa.Array, network: NetworkConfig) -> "Leaves":
        """Assign the leaves in the first half of the top-level classes to the leading ``frequent_tokens``."""
        dedicated_tokens = frequent_tokens[
            : network.branching[0] // 2 * (network.n_leaves // network.branching[0])
        ]
        return cls(
            dedicated_tokens.take(
                pc.sort_indices(pc.binary_reverse(dedicated_tokens.cast(pa.binary())))
            ),
            network,
        )

    def of_tokens(self, tokens: pa.Array) -> np.ndarray:
        """Return the leaf id of each token."""
        leaf_ids = pc.index_in(tokens, self.own).fill_null(-1).to_numpy().copy()
        leaf_ids[leaf_ids < 0] = self._by_spelling(tokens.filter(leaf_ids < 0))
        return leaf_ids.astype(self.network.leaf_type)

    def padded(self, tokens: TokenisedTexts) -> tuple[np.ndarray, np.ndarray]:
        """Return the leaf ids and offsets of all texts, each left-padded with end tokens as its initial context."""
        leaf_ids = self.of_tokens(tokens.vocabulary)
        context_size = self.network.context
        padded_ids = np.insert(
            leaf_ids[tokens.ids],
            np.repeat(tokens.bounds[:-1], context_size),
            leaf_ids[-1],
        )
        return padded_ids, tokens.bounds + context_size * np.arange(len(tokens.bounds))

    def _by_spelling(self, tokens: pa.Array) -> np.ndarray:
        n_classes, n_subclasses, n_slots = self.network.branching
        data, offsets = to_raw_bytes(tokens)
        data, first_pos, last_pos = (
            np.append(data, np.uint8(0)),
            offsets[:-1],
            offsets[1:] - 1,
        )

        def hash_byte_pairs(
            high_pos: np.ndarray, low_pos: np.ndarray, n_buckets: int
        ) -> np.ndarray:
            codes = (data[high_pos].astype(np.uint64) << 8 | data[low_pos]) * (
                first_pos <= last_pos
            )
            return (codes * np.uint64(HASH_MULTIPLIER) >> 32) % n_buckets

        classes = n_classes // 2 + hash_byte_pairs(
            last_pos, np.maximum(last_pos - 1, first_pos), n_classes - n_classes // 2
        )
        subclasses = hash_byte_pairs(
            first_pos, np.minimum(first_pos + 1, last_pos), n_subclasses
        )
        return (classes * n_subclasses + subclasses) * n_slots + hash_strings(
            tokens
        ) % n_slots


def build_training_examples(
    leaf_ids: np.ndarray, offsets: np.ndarray, context_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return ``(contexts, targets)`` from leaf sequences whose first ``context_size`` ids serve only as context."""
    target_positions = ranges(
        offsets[:-1] + context_size, np.diff(offsets) - context_size
    )
    return (
        np.column_stack(
            [leaf_ids[target_positions - lag] for lag in range(1, context_size + 1)]
        ),
        leaf_ids[target_positions],
    )
