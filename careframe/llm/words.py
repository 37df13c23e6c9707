"""Vectorized word tokenization for batches of text, without creating a Python object per word."""

import re
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa

# Character classes that define a word. Both include all non-ASCII characters, so they behave the
# same on UTF-8 bytes as on decoded characters.
NOT_WHITESPACE = r"[^\x20\x09-\x0D]"
LETTER_OR_DIGIT = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]"


@dataclass(frozen=True)
class Pieces:
    """Dictionary-encoded tokens for a batch of texts, stored in order as indices into ``distinct``.

    The tokens of text ``i`` are ``codes[bounds[i]:bounds[i + 1]]``.
    """

    distinct: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, data: np.ndarray, offsets: np.ndarray, bounds: np.ndarray) -> "Pieces":
        """Dictionary-encode the tokens between consecutive byte ``offsets`` in ``data``."""
        encoded = binary_array(data, offsets).dictionary_encode()
        return cls(encoded.dictionary, encoded.indices.to_numpy(), bounds)

    def sum_per_text(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values``, which has one entry per distinct token, over each text's tokens."""
        return np.diff(sizes_to_offsets(values[self.codes])[self.bounds])


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offsets of contiguous items of the given sizes, plus the final end offset."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def index_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges ``start, ..., start + size - 1``."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Return a zero-copy Arrow array whose values are the bytes between consecutive offsets."""
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the texts' concatenated UTF-8 bytes and their offsets, treating nulls as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def match_bytes(data: np.ndarray, character_class: str) -> np.ndarray:
    """Return a boolean mask of the bytes that match a regex character class."""
    return np.frombuffer(
        data.tobytes().translate(_build_byte_lookup(character_class)), bool
    )


def split_words(texts: pa.Array, character_class: str) -> Pieces:
    """Lowercase ASCII letters and tokenize each text into maximal runs of ``character_class``."""
    data, offsets = text_bytes(texts)
    data = np.frombuffer(data.tobytes().lower(), np.uint8)
    word_mask = match_bytes(data, character_class)
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = word_mask[1:] & word_mask[:-1]
    continues_word[offsets] = False
    starts = np.flatnonzero(word_mask & ~continues_word[:-1])
    ends = np.flatnonzero(word_mask & ~continues_word[1:]) + 1
    return Pieces.of(
        data[word_mask],
        sizes_to_offsets(ends - starts),
        np.searchsorted(starts, offsets),
    )


def count_words(texts: pa.Array, character_class: str) -> np.ndarray:
    """Count the words (maximal runs of ``character_class``) in each text."""
    data, offsets = text_bytes(texts)
    word_mask = match_bytes(data, character_class)
    follows_word = np.insert(word_mask, 0, False)
    follows_word[offsets] = False
    return np.diff(
        np.searchsorted(np.flatnonzero(word_mask & ~follows_word[:-1]), offsets)
    )


@cache
def _build_byte_lookup(character_class: str) -> bytes:
    return bytes(bool(re.fullmatch(character_class, chr(byte))) for byte in range(256))
