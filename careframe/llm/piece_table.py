"""A compact hash table mapping short byte strings to integers, with vectorized batch operations."""

import numpy as np
import pyarrow as pa

from careframe.llm.words import text_bytes

# A key is the zero-padded string followed by its length, so distinct strings have distinct keys.
KEY_BYTES = 24
KEY_WORDS = KEY_BYTES // 8

_HASH_FACTORS = np.array(
    [0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], np.uint64
)
_MASK_BY_SIZE = (255 * np.tri(KEY_BYTES, k=-1, dtype=np.uint8)).view(np.uint64)


def encode_keys(pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and fixed-width keys of the strings short enough to fit in a key."""
    data, offsets = text_bytes(pieces)
    sizes = np.diff(offsets)
    short_idx = np.flatnonzero(sizes < KEY_BYTES)
    windows = np.lib.stride_tricks.sliding_window_view(
        np.pad(data, (0, KEY_BYTES)), KEY_BYTES
    )
    keys = windows[offsets[short_idx]].view(np.uint64) & _MASK_BY_SIZE.take(
        sizes[short_idx], axis=0
    )
    keys.view(np.uint8)[:, -1] = sizes[short_idx]
    return short_idx, keys


def decode_keys(keys: np.ndarray) -> pa.Array:
    """Decode fixed-width keys back into byte strings."""
    rows = np.ascontiguousarray(keys).view(np.uint8)
    return pa.array([row[: row[-1]].tobytes() for row in rows], pa.large_binary())


class PieceTable:
    """An open-addressing hash table with 32-byte slots and a maximum load factor of 0.75."""

    def __init__(self, capacity: int) -> None:
        self._bits = (capacity * 4 // 3 + 1).bit_length()
        # Each slot stores a key and its value plus one, reserving zero for empty slots.
        self._slots = np.zeros((1 << self._bits, KEY_WORDS + 1), np.uint64)
        self.room = capacity

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Return the value for each key, or -1 if the key is missing."""
        values = np.full(len(keys), -1, np.int64)
        pending = np.arange(len(keys))
        positions = self._home(keys)
        step = 0
        while len(pending):
            slots = self._slots.take(positions, axis=0)
            is_match = (slots[:, :-1] == keys.take(pending, axis=0)).all(axis=1)
            values[pending[is_match]] = slots[is_match, -1].astype(np.int64) - 1
            collided = ~is_match & (slots[:, -1] != 0)
            step = step + 1
            pending = pending[collided]
            positions = (positions[collided] + step) % len(self._slots)
        return values

    def add(self, keys: np.ndarray, values: np.ndarray) -> None:
        """Insert key-value pairs. Keys must be new and distinct, and values non-negative."""
        if len(keys) > self.room:
            raise ValueError(f"The table has room for only {self.room} more keys")
        self.room -= len(keys)
        entries = np.column_stack([keys, (values + 1).astype(np.uint64)])
        pending = np.arange(len(keys))
        positions = self._home(keys)
        step = 0
        while len(pending):
            free = np.flatnonzero(self._slots[positions, -1] == 0)
            inserted = free[np.unique(positions[free], return_index=True)[1]]
            step = step + 1
            self._slots[positions[inserted]] = entries[pending[inserted]]
            pending = np.delete(pending, inserted)
            positions = (np.delete(positions, inserted) + step) % len(self._slots)

    def _home(self, keys: np.ndarray) -> np.ndarray:
        hashes = (keys ^ (keys >> 29)) @ _HASH_FACTORS
        return (hashes >> (64 - self._bits)).astype(np.int64)
