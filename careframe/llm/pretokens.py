"""Pre-tokenize texts at safe token boundaries so that each distinct piece is encoded only once."""

import os
from array import array

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from careframe.llm.piece_table import PieceTable, encode_keys
from careframe.llm.words import (
    Pieces,
    match_bytes,
    index_ranges,
    sizes_to_offsets,
    text_bytes,
)

# At this size, the cache uses about 100 MB per worker.
MAX_CACHED_PIECES = 1_500_000

_PIECES_PER_CALL = 256
_COUNT_BITS = 32

_PROBE_TEXT = (
    "It's  a test, e.g.\n\n\tof 12,345.6 caf\xe9s\xa0 ; \u0301x 中 \u3000 END?! "
)


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError("Name the folder of the tokenizer files, or set TOKENIZER_DIR")
    return os.path.join(folder, name)


def split_pretokens(texts: pa.Array) -> Pieces:
    """Split before whitespace that follows other text, and before punctuation after a letter.

    Every byte is preserved. The tokenizer may split a piece further but never merges across pieces.
    """
    data, offsets = text_bytes(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = match_bytes(data[1:], r"[ \t\r\n]") & (data[:-1] > 0x20)
    # Don't split after a character whose lead byte could start two- or three-byte UTF-8 whitespace.
    is_boundary[2:-1] &= data[:-2] != 0xC2
    is_boundary[3:-1] &= match_bytes(data[:-3], r"[^\xE1-\xE3]")
    is_boundary[1:-1] |= match_bytes(data[1:], "[.,;:!?]") & match_bytes(
        data[:-1], "[A-Za-z]"
    )
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return Pieces.of(data, boundaries, np.searchsorted(boundaries, offsets))


class CachingEncoder:
    """A ``tokenizers`` wrapper that caches encoded pieces and clears the cache when it is full.

    Broadcast the encoder so that each Python worker builds its own cache and reuses it across tasks.
    """

    def __init__(self, tokenizer: Tokenizer, capacity: int = MAX_CACHED_PIECES) -> None:
        self._tokenizer = tokenizer
        self._capacity = capacity
        self._forget()

    @classmethod
    def from_file(
        cls, path: str, capacity: int = MAX_CACHED_PIECES
    ) -> "CachingEncoder":
        """Load a tokenizer, raising ValueError if it merges tokens across piece boundaries."""
        tokenizer = Tokenizer.from_file(str(path))
        tokenizer.no_truncation()
        tokenizer.no_padding()
        added_tokens = (
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        )
        probe = "  ".join([_PROBE_TEXT, *added_tokens, _PROBE_TEXT])
        piecewise_ids, _ = cls(tokenizer, 0).encode_texts(pa.array([probe]))
        if (
            piecewise_ids.tolist()
            != tokenizer.encode(probe, add_special_tokens=False).ids
        ):
            raise ValueError(
                f"{path} does not encode the words of a text independently"
            )
        return cls(tokenizer, capacity)

    def __reduce__(self) -> tuple:
        return type(self), (self._tokenizer, self._capacity)

    def encode_texts(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return concatenated token ids and per-text token counts, adding no special tokens."""
        pieces = split_pretokens(texts)
        starts, counts = self._locate(pieces.distinct)
        token_ids = np.frombuffer(self._ids, np.uint32)[index_ranges(starts, counts)]
        indices = index_ranges(
            sizes_to_offsets(counts)[pieces.codes], counts[pieces.codes]
        )
        return token_ids[indices], pieces.sum_per_text(counts)

    def lengths(self, pieces: pa.Array) -> np.ndarray:
        """Return the token count of each piece. The pieces must be distinct."""
        return self._locate(pieces)[1]

    def _locate(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the cache offsets and token counts of distinct pieces, encoding cache misses."""
        if not self._table.room or len(self._ids) > 8 * self._capacity:
            self._forget()
        cacheable, keys = encode_keys(pieces)
        entries = np.full(len(pieces), -1, np.int64)
        entries[cacheable] = self._table.find(keys)
        to_insert = np.flatnonzero(entries[cacheable] < 0)[: self._table.room]
        misses = np.flatnonzero(entries < 0)
        entries[misses] = self._encode(pieces.take(misses))
        self._table.add(keys[to_insert], entries[cacheable[to_insert]])
        return np.divmod(entries, 1 << _COUNT_BITS)

    def _encode(self, pieces: pa.Array) -> np.ndarray:
        """Cache each piece's token ids, and return its offset and count packed into one integer."""
        texts = [
            piece.decode(errors="replace")
            for piece in pieces.to_numpy(zero_copy_only=False)
        ]
        base_offset = len(self._ids)
        counts = np.zeros(len(texts), np.int64)
        for start in range(0, len(texts), _PIECES_PER_CALL):
            batch = texts[start : start + _PIECES_PER_CALL]
            encoded = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            self._ids.fromlist(encoded.ids)
            np.add.at(counts[start:], np.array(encoded.word_ids, np.int64), 1)
        return (base_offset + sizes_to_offsets(counts)[:-1]) << _COUNT_BITS | counts

    def _forget(self) -> None:
        self._table, self._ids = PieceTable(self._capacity), array("I")
