"""A NumPy open-addressing hash table that assigns one slot to each distinct n-gram in a batch."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from dissensus.llm.byte_hashes import crc32, xxhash64

_EMPTY_SLOT = -1


class InternTable:
    """Interns an array of byte strings using linear probing on their xxhash64 hashes.

    `slots` maps each occurrence to its slot. `counts` and `buckets` hold each slot's occurrence count and bucket.
    The bucket is the value's CRC-32 modulo the number of buckets, computed once per distinct value. Values with
    equal hashes are compared byte for byte, so distinct values never share a slot.
    """

    def __init__(
        self,
        grams: pa.LargeBinaryArray,
        buckets: int,
        hash_func: Callable[[pa.Array], np.ndarray] = xxhash64,
    ):
        # Keep the load factor below 0.5 so probe sequences stay short.
        capacity = 2 << len(grams).bit_length()
        hashes = hash_func(grams)
        slot_to_index = np.full(capacity, _EMPTY_SLOT, np.int32)
        self.slots = (hashes & capacity - 1).astype(np.int64)

        pending = np.arange(len(grams), dtype=np.int32)
        while len(pending):
            probed_slots = self.slots[pending]
            is_empty = slot_to_index[probed_slots] == _EMPTY_SLOT
            # If several occurrences probe the same empty slot, one is stored and the rest are compared with it.
            slot_to_index[probed_slots[is_empty]] = pending[is_empty]
            stored_indices = slot_to_index[probed_slots]
            is_match = hashes[stored_indices] == hashes[pending]
            to_verify = np.flatnonzero(is_match & (stored_indices != pending))
            is_match[to_verify] = pc.equal(
                grams.take(stored_indices[to_verify]), grams.take(pending[to_verify])
            )
            pending = pending[~is_match]
            self.slots[pending] = probed_slots[~is_match] + 1 & capacity - 1

        used_slots = np.flatnonzero(slot_to_index != _EMPTY_SLOT)
        self.counts = np.bincount(self.slots, minlength=capacity)
        self.buckets = np.zeros(capacity, np.int64)
        self.buckets[used_slots] = (
            crc32(grams.take(slot_to_index[used_slots])) % buckets
        )
        self._used = used_slots

    def add_counts_to(self, totals: np.ndarray) -> None:
        """Add each slot's count to its bucket in `totals`, in place."""
        np.add.at(totals, self.buckets[self._used], self.counts[self._used])

    def gather(self, bucket_values: np.ndarray) -> np.ndarray:
        """Look up the bucket value for each occurrence."""
        return bucket_values[self.buckets[self.slots]]
