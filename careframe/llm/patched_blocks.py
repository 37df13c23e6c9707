"""Patched frame-of-reference (PFOR) compression of unsigned 32-bit integers.

Values are split into blocks of 256. Each value is stored as a delta from the block minimum, using
the bit width needed for a chosen percentile of the deltas. The high bits of larger deltas go to an
exception list and are patched in on read (Zukowski, Héman, Nes and Boncz, ICDE 2006).

Binary layout (little-endian, sizes in bytes):

    header      number of values (8), bytes per exception (8)
    index       per block, plus an end sentinel: minimum, plane offset, exception offset (4 each)
    planes      per block and bit, least significant first: that bit of all 256 values (32)
    positions   per exception: its position within the block (1)
    high bits   per exception: the bits above the block's bit width (1, 2 or 4)

A block's bit width equals its number of bit planes. The index allows random access to any range.
"""

import math
import struct

import numpy as np

from careframe.llm.words import sizes_to_offsets

BLOCK_SIZE = 256
_PLANE_BYTES = BLOCK_SIZE // 8
_HEADER = struct.Struct("<QQ")
_INDEX_DTYPE = np.dtype([("minimum", "<u4"), ("plane", "<u4"), ("exception", "<u4")])


class BlockWriter:
    """Compresses values as they are appended, buffering less than one block uncompressed."""

    def __init__(self, percentile: float = 90) -> None:
        if not 0 < percentile <= 100:
            raise ValueError("percentile must be above 0 and at most 100")
        self.count = 0
        self._widest_rank = math.ceil(BLOCK_SIZE * percentile / 100) - 1
        self._waiting = np.empty(0, np.uint32)
        self._packed: list[tuple[np.ndarray, ...]] = []

    def append(self, values: np.ndarray) -> None:
        """Append values, compressing full blocks and buffering the remainder."""
        self.count += len(values)
        values = np.concatenate([self._waiting, values], dtype=np.uint32)
        aligned_length = len(values) - len(values) % BLOCK_SIZE
        self._packed.append(self._pack(values[:aligned_length]))
        self._waiting = values[aligned_length:].copy()

    def sections(self) -> list[bytes | np.ndarray]:
        """Return all values appended so far as compressed buffers, to be written in order."""
        last_block = np.resize(self._waiting, BLOCK_SIZE if len(self._waiting) else 0)
        columns = zip(*self._packed, self._pack(last_block), strict=True)
        minima, widths, exception_counts, planes, positions, high_bits = map(
            np.concatenate, columns
        )
        index = np.zeros(len(minima) + 1, _INDEX_DTYPE)
        index["minimum"][:-1] = minima
        index["plane"], index["exception"] = sizes_to_offsets(widths), sizes_to_offsets(
            exception_counts
        )
        exception_bytes = np.min_scalar_type(high_bits.max(initial=0)).itemsize
        header = _HEADER.pack(self.count, exception_bytes)
        return [
            header,
            index.tobytes(),
            planes,
            positions,
            high_bits.astype(f"<u{exception_bytes}"),
        ]

    def _pack(self, values: np.ndarray) -> tuple[np.ndarray, ...]:
        blocks = values.reshape(-1, BLOCK_SIZE)
        minima = blocks.min(axis=1)
        deltas = blocks - minima[:, None]
        percentile_deltas = np.partition(deltas, self._widest_rank, axis=1)[
            :, self._widest_rank
        ]
        widths = np.frexp(percentile_deltas)[1].astype(np.uint32)

        planes = np.empty((len(blocks), widths.max(initial=0), _PLANE_BYTES), np.uint8)
        for bit in range(planes.shape[1]):
            if bit % 8 == 0:
                byte = (deltas >> bit).astype(np.uint8)
            planes[:, bit] = np.packbits(byte & (1 << bit % 8)).reshape(
                -1, _PLANE_BYTES
            )
        planes = planes[np.arange(planes.shape[1]) < widths[:, None]]

        high_bits = (deltas >> widths[:, None]).ravel()
        exception_indices = np.flatnonzero(high_bits != 0)
        exception_counts = np.bincount(
            exception_indices // BLOCK_SIZE, minlength=len(blocks)
        )
        positions = (exception_indices % BLOCK_SIZE).astype(np.uint8)
        return (
            minima,
            widths,
            exception_counts,
            planes.ravel(),
            positions,
            high_bits[exception_indices],
        )


class BlockReader:
    """Reads ranges of values from a compressed buffer, which may be a memory-mapped file."""

    def __init__(self, buffer: bytes | memoryview) -> None:
        self.count, exception_bytes = _HEADER.unpack_from(buffer)
        self.index = np.frombuffer(
            buffer, _INDEX_DTYPE, math.ceil(self.count / BLOCK_SIZE) + 1, _HEADER.size
        )
        _, n_planes, n_exceptions = self.index[-1].item()
        payload = np.frombuffer(buffer, np.uint8)[_HEADER.size + self.index.nbytes :]
        section_ends = np.cumsum([n_planes * _PLANE_BYTES, n_exceptions])
        raw_planes, self._positions, raw_high_bits = np.split(payload, section_ends)
        self._planes = raw_planes.reshape(n_planes, _PLANE_BYTES)
        self._high_bits = raw_high_bits.view(f"<u{exception_bytes}")

    def read(self, start: int, stop: int) -> np.ndarray:
        """Return the values in ``[start, stop)``, decoding only the blocks that contain them."""
        if not 0 <= start <= stop <= self.count:
            raise IndexError(f"{start}:{stop} is not a range of {self.count} values")
        index = self.index[start // BLOCK_SIZE : math.ceil(stop / BLOCK_SIZE) + 1]
        widths = np.diff(index["plane"])
        exception_counts = np.diff(index["exception"])

        planes = np.zeros((len(widths), widths.max(initial=0), _PLANE_BYTES), np.uint8)
        stored_planes = self._planes[index["plane"][0] : index["plane"][-1]]
        planes[np.arange(planes.shape[1]) < widths[:, None]] = stored_planes
        values = np.zeros(len(widths) * BLOCK_SIZE, np.uint32)
        for bit_offset in range(0, planes.shape[1], 8):
            byte = np.zeros(len(values), np.uint8)
            for bit in range(bit_offset, min(bit_offset + 8, planes.shape[1])):
                byte |= np.unpackbits(planes[:, bit]) * np.uint8(1 << bit % 8)
            values |= byte.astype(np.uint32) << bit_offset

        blocks = values.reshape(-1, BLOCK_SIZE)
        patches = slice(index["exception"][0], index["exception"][-1])
        block_ids = np.repeat(np.arange(len(blocks)), exception_counts)
        blocks[block_ids, self._positions[patches]] |= (
            self._high_bits[patches] << widths[block_ids]
        )
        blocks += index["minimum"][:-1, None]
        return values[start % BLOCK_SIZE :][: stop - start]
