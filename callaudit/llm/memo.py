"""Memory-efficient, vectorized memoization of an expensive function over Arrow arrays of byte strings."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from callaudit.llm.arrays import to_byte_buffer


class MemoCache:
    """A read-through cache that calls `compute` on cache misses.

    Keys are looked up by hash and then compared in full, so a collision only costs a recomputation.
    Above `limit_bytes` the newer half is evicted, since the keys seen first tend to be the most frequent.
    """

    def __init__(self, compute: Callable[[np.ndarray], pa.Array], limit_bytes: int):
        self._compute = compute
        self._limit_bytes = limit_bytes
        self._keys = _BinaryBuffer()
        self._values = _BinaryBuffer()
        # Store the empty key as a sentinel under the maximum hash, so that every binary search stays in bounds.
        self._hashes = np.array([2**32 - 1], np.uint32)
        self._places = np.zeros(1, np.int32)
        self._learn(np.array([b""], object))

    def __call__(self, keys: pa.Array) -> pa.Array:
        """Return the value for each of the `keys`, which must be distinct."""
        if self._keys.n_bytes + self._values.n_bytes > self._limit_bytes:
            self._keep_first((len(self._keys) + 1) // 2)
        raw_keys = keys.to_numpy(zero_copy_only=False)
        hashes = np.fromiter(map(hash, raw_keys), np.int64, len(keys)).astype(np.uint32)
        order = np.argsort(hashes)
        slots = np.searchsorted(self._hashes, hashes[order])
        indices = np.empty(len(keys), np.int32)
        indices[order] = self._places[slots]
        is_miss = pc.not_equal(self._keys.take(indices), keys).to_numpy(
            zero_copy_only=False
        )[order]
        if is_miss.any():
            misses = order[is_miss]
            indices[misses] = len(self._keys) + np.arange(len(misses))
            self._learn(raw_keys[misses])
            self._hashes = np.insert(self._hashes, slots[is_miss], hashes[misses])
            self._places = np.insert(self._places, slots[is_miss], indices[misses])
        return self._values.take(indices)

    def _learn(self, raw_keys: np.ndarray) -> None:
        self._values.extend(self._compute(raw_keys))
        self._keys.extend(pa.array(raw_keys, pa.binary()))

    def _keep_first(self, count: int) -> None:
        keep_mask = self._places < count
        self._hashes, self._places = self._hashes[keep_mask], self._places[keep_mask]
        self._keys.keep_first(count)
        self._values.keep_first(count)


class _BinaryBuffer:
    """Offset and data buffers for an Arrow binary array that grow in place."""

    def __init__(self):
        self._offsets = bytearray(4)
        self._data = bytearray()

    def __len__(self) -> int:
        return len(self._offsets) // 4 - 1

    @property
    def n_bytes(self) -> int:
        return len(self._offsets) + len(self._data)

    def extend(self, strings: pa.Array) -> None:
        data, offsets = to_byte_buffer(strings)
        self._offsets += (offsets[1:] + len(self._data)).astype(np.int32).tobytes()
        self._data += data.tobytes()

    def take(self, indices: np.ndarray) -> pa.Array:
        buffers = [None, pa.py_buffer(self._offsets), pa.py_buffer(self._data)]
        return pa.Array.from_buffers(pa.binary(), len(self), buffers).take(indices)

    def keep_first(self, count: int) -> None:
        del self._offsets[4 * (count + 1) :]
        del self._data[np.frombuffer(self._offsets[-4:], np.int32)[0] :]
