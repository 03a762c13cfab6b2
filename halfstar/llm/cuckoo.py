"""A cuckoo filter (Fan, Andersen, Kaminsky and Mitzenmacher 2014): approximate set membership with deletion."""

import random

import numpy as np

SLOTS_PER_BUCKET = 4
MAX_EVICTIONS = 200

_FINGERPRINT_BITS = 16
_FINGERPRINT_MULTIPLIER = 0x5BD1E995


class CuckooFilter:
    """Stores 16-bit fingerprints of 64-bit hashes, with no false negatives and about 1 in 10,000 false positives.

    A fingerprint that cannot be placed in a slot overflows to a stash, so insertion never fails.
    """

    def __init__(self, n_buckets: int, content: bytes | None = None) -> None:
        """Create an empty filter, or load ``content`` written by ``to_bytes``. ``n_buckets`` must be a power of two."""
        table_bytes = self.size_in_bytes(n_buckets)
        content = content or bytes(table_bytes)
        self._slots = (
            np.frombuffer(content[:table_bytes], "<u2")
            .reshape(n_buckets, SLOTS_PER_BUCKET)
            .copy()
        )
        self._stash = np.frombuffer(content[table_bytes:], "<i8").tolist()
        self._mask = n_buckets - 1

    @staticmethod
    def size_in_bytes(n_buckets: int) -> int:
        """Return the serialised size of a filter with an empty stash."""
        return n_buckets * SLOTS_PER_BUCKET * _FINGERPRINT_BITS // 8

    def to_bytes(self) -> bytes:
        """Serialise the slots, followed by the stash."""
        return self._slots.tobytes() + np.array(self._stash, "<i8").tobytes()

    def contains(self, hashes: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the hashes that may be in the filter."""
        buckets, fingerprints = self._locate(hashes)
        slots = np.hstack(
            [self._slots[buckets], self._slots[self._partner(buckets, fingerprints)]]
        )
        found = (slots == fingerprints[:, None]).any(axis=1)
        return found | np.isin(self._stash_entry(buckets, fingerprints), self._stash)

    def add(self, hash_value: int) -> None:
        """Insert a hash, evicting other fingerprints to their alternate bucket if needed."""
        bucket, fingerprint = self._locate(hash_value)
        if self._swap(bucket, 0, fingerprint):
            return
        rng = random.Random(hash_value)
        for _ in range(MAX_EVICTIONS):
            slot = rng.randrange(SLOTS_PER_BUCKET)
            self._slots[bucket, slot], fingerprint = fingerprint, int(
                self._slots[bucket, slot]
            )
            bucket = self._partner(bucket, fingerprint)
            if self._swap(bucket, 0, fingerprint):
                return
        self._stash.append(int(self._stash_entry(bucket, fingerprint)))

    def remove(self, hash_value: int) -> None:
        """Remove a hash. It must be a member of the filter; otherwise a colliding member may be removed instead."""
        bucket, fingerprint = self._locate(hash_value)
        if not self._swap(bucket, fingerprint, 0):
            self._stash.remove(self._stash_entry(bucket, fingerprint))

    def _swap(self, bucket: int, old: int, new: int) -> bool:
        """Replace one ``old`` with ``new`` in either candidate bucket and return whether found. Zero is an empty slot."""
        for candidate in (bucket, self._partner(bucket, old or new)):
            fingerprints = self._slots[candidate].tolist()
            if old in fingerprints:
                self._slots[candidate, fingerprints.index(old)] = new
                return True
        return False

    def _locate(self, hashes):
        return hashes & self._mask, (hashes >> 32) % (2**_FINGERPRINT_BITS - 1) + 1

    def _partner(self, buckets, fingerprints):
        return (buckets ^ (fingerprints * _FINGERPRINT_MULTIPLIER >> 8)) & self._mask

    def _stash_entry(self, buckets, fingerprints):
        return (
            np.minimum(buckets, self._partner(buckets, fingerprints))
            << _FINGERPRINT_BITS
            | fingerprints
        )
