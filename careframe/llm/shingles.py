"""Compute word shingle sets and their MinHash sketches from texts."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash

from careframe.llm.words import NOT_WHITESPACE, split_words

NUM_MINHASHES = 128
PARITY_WORDS = 8

# ``fingerprint`` identifies the set, and ``minhashes`` holds 16 bits of each MinHash value.
SKETCH_TYPE = pa.struct(
    {"size": pa.int64(), "fingerprint": pa.binary(), "minhashes": pa.binary()}
)

# A ``parity`` bit is set if an odd number of shingles hash to it, so the Hamming distance between
# parities is a lower bound on the symmetric difference size (Sandes, Teodoro and Melo, 2020).
FULL_SET_TYPE = pa.struct(
    {
        "size": pa.int64(),
        "parity": pa.list_(pa.int64()),
        "shingles": pa.list_(pa.int64()),
    }
)

_SHINGLES_PER_TILE = 2048
_WORD_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective hash of 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


# Multiplying by an odd number permutes the 32-bit integers.
_PERMUTATIONS = (
    mix64(np.arange(1, NUM_MINHASHES + 1, dtype=np.uint64)).astype(np.uint32) | 1
)


def compute_shingle_sets(texts: pa.Array, shingle_size: int) -> Iterator[np.ndarray]:
    """Yield the sorted 64-bit hashes of each text's distinct shingles.

    Texts are split on whitespace, and ASCII letters are lowercased. A text with fewer than
    ``shingle_size`` words yields one shingle, and a text with no words yields none.
    """
    words = split_words(texts, NOT_WHITESPACE)
    vocabulary = words.distinct.to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )
    # Zero-pad each text so that a short text still fills one shingle.
    padded = np.insert(
        hashes[words.codes], np.repeat(words.bounds[1:], shingle_size), 0
    )
    shingles = np.zeros(max(len(padded) - shingle_size, 0), np.uint64)
    for offset in range(shingle_size):
        shingles = shingles * _WORD_FACTOR + padded[offset : offset + len(shingles)]
    shingles = mix64(shingles)
    for text_idx, (start, stop) in enumerate(pairwise(words.bounds.tolist())):
        count = max(stop - start - shingle_size + 1, min(stop - start, 1))
        ordered = np.sort(shingles[start + text_idx * shingle_size :][:count])
        yield np.concatenate([ordered[:1], ordered[1:][ordered[1:] != ordered[:-1]]])


def compute_full_sets(texts: pa.Array, shingle_size: int) -> pa.Array:
    """Return each text's full shingle set as a ``FULL_SET_TYPE`` struct."""
    return pa.array(
        list(map(_build_full_set, compute_shingle_sets(texts, shingle_size))),
        FULL_SET_TYPE,
    )


def compute_sketches(texts: pa.Array, shingle_size: int) -> pa.Array:
    """Return the sketch of each text's shingle set as a ``SKETCH_TYPE`` struct."""
    return pa.array(
        list(map(_build_sketch, compute_shingle_sets(texts, shingle_size))), SKETCH_TYPE
    )


def _build_sketch(shingles: np.ndarray) -> tuple:
    minima = np.full(NUM_MINHASHES, 2**32 - 1, np.uint32)
    for start in range(0, len(shingles), _SHINGLES_PER_TILE):
        tile = shingles[start : start + _SHINGLES_PER_TILE].astype(np.uint32) | 1
        np.minimum(
            minima, np.multiply.outer(_PERMUTATIONS, tile).min(axis=1), out=minima
        )
    minhashes = (minima >> 1).astype(np.uint16)
    return len(shingles), xxhash.xxh3_128_digest(shingles), minhashes.tobytes()


def _build_full_set(shingles: np.ndarray) -> tuple:
    num_bits = 64 * PARITY_WORDS
    parity = (
        np.bincount((shingles >> 32).astype(np.int64) % num_bits, minlength=num_bits)
        & 1
    )
    return len(shingles), np.packbits(parity).view(np.int64), shingles.view(np.int64)
