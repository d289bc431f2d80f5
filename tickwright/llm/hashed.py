"""Task-local grouping and lookup of unsigned 64-bit hashes, at a fraction of the cost of sorting them.

Each key maps to a slot in a sparse hash table. The few keys that collide are rehashed into a smaller overflow table.
"""

import numpy as np

from tickwright.llm.texts import splitmix64

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def factorize_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return one representative index per distinct key, and for each entry a code that indexes into that array."""
    representatives = _find_representatives(np.ascontiguousarray(keys))
    unique_indices = np.flatnonzero(representatives == np.arange(len(keys)))
    codes = np.empty(len(keys), np.intp)
    codes[unique_indices] = np.arange(len(unique_indices))
    return unique_indices, codes.take(representatives)


class KeyIndex:
    """A hash index for vectorized lookups in a fixed array of keys."""

    def __init__(self, keys: np.ndarray):
        self._keys = keys = np.ascontiguousarray(keys)
        self._bits = max(
            (2 * len(keys)).bit_length(), min(16, (16 * len(keys)).bit_length())
        )
        self._table, stored_indices = _assign_slots(keys, self._bits)
        self._losers = np.flatnonzero(keys.take(stored_indices) != keys)
        self._rest = (
            KeyIndex(splitmix64(keys.take(self._losers))) if len(self._losers) else None
        )

    def places(self, query_keys: np.ndarray) -> np.ndarray:
        """Return the position of each query key among the indexed keys, or -1 if it is absent."""
        if not len(self._keys) or not len(query_keys):
            return np.full(len(query_keys), -1)
        indices = self._table.take(_hash_to_slots(query_keys, self._bits)).astype(
            np.intp
        )
        collisions = np.flatnonzero(
            (self._keys.take(np.maximum(indices, 0)) != query_keys) & (indices >= 0)
        )
        indices[collisions] = -1
        if self._rest is not None:
            overflow_indices = self._rest.places(splitmix64(query_keys[collisions]))
            found = np.flatnonzero(overflow_indices >= 0)
            indices[collisions.take(found)] = self._losers.take(
                overflow_indices.take(found)
            )
        return indices

    def has(self, query_keys: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the query keys that are in the index."""
        return self.places(query_keys) >= 0


def _find_representatives(keys: np.ndarray) -> np.ndarray:
    """Return, for each entry, the index of the representative entry for its key."""
    _, representatives = _assign_slots(keys, (2 * len(keys)).bit_length())
    collisions = np.flatnonzero(keys.take(representatives) != keys)
    if len(collisions):
        representatives[collisions] = collisions.take(
            _find_representatives(splitmix64(keys.take(collisions)))
        )
    return representatives


def _assign_slots(keys: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a hash table of entry indices (-1 for empty slots) and the index stored in each entry's slot."""
    slots = _hash_to_slots(keys, bits)
    table = np.full(2**bits, -1, np.int32)
    table[slots] = np.arange(len(keys), dtype=np.int32)
    return table, table.take(slots).astype(np.intp)


def _hash_to_slots(keys: np.ndarray, bits: int) -> np.ndarray:
    slots = keys * _HASH_MULTIPLIER
    slots >>= 64 - bits
    return slots.view(np.int64)
