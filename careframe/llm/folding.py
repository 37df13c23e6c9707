"""Normalize text with character folding so obfuscated words match their standard spelling."""

import unicodedata
from collections.abc import Sequence
from functools import cache

import numpy as np

from careframe.llm.words import sizes_to_offsets

# Latin letters mapped to their Cyrillic, Greek and small-capital lookalikes.
HOMOGLYPHS = {
    "a": "аАαΑᴀ",
    "b": "вВьЬβΒʙ",
    "c": "сСᴄ",
    "d": "ԁᴅđ",
    "e": "еЕεΕᴇ",
    "g": "ɡɢ",
    "h": "һнНΗʜ",
    "i": "іІιΙıɪ",
    "j": "јЈᴊ",
    "k": "кКκΚᴋ",
    "l": "ӏłʟ",
    "m": "мМΜᴍ",
    "n": "пηΝɴ",
    "o": "оОοΟøᴏ",
    "p": "рРρΡᴘ",
    "q": "ԛ",
    "r": "гʀ",
    "s": "ѕЅꜱ",
    "t": "тТτΤᴛ",
    "u": "υμᴜ",
    "v": "νѵᴠ",
    "w": "ԝωᴡ",
    "x": "хХχΧ",
    "y": "уУγΥʏ",
    "z": "Ζᴢ",
}

# Leetspeak digits and symbols mapped to the letters they replace.
SUBSTITUTES = {
    "0": "o",
    "1": "i",
    "3": "e",
    "4": "a",
    "5": "s",
    "7": "t",
    "8": "b",
    "9": "g",
    "@": "a",
    "$": "s",
    "!": "i",
}

_DROPPED, _SPACE = 0, ord(" ")
_CODE_POINTS = 0x110000

# The Unicode planes between these ranges contain only ideographs, which are left unchanged.
_FOLDED_RANGES = (range(0x20000), range(0xE0000, 0xE0200))


def fold_texts(texts: Sequence[str]) -> list[str]:
    """Normalize each text to lowercase words, separated and surrounded by single spaces.

    Compatibility forms and homoglyphs are normalized, and accents and invisible characters are
    removed. In words that contain a letter, digits and interior symbols are decoded as leetspeak.
    Because 1 and I can stand for either i or l, both letters fold to i.
    """
    padded = [f" {unicodedata.normalize('NFKC', text)} " for text in texts]
    offsets = sizes_to_offsets(np.fromiter(map(len, padded), np.int64, len(padded)))
    codes = _build_folding_table().take(
        np.frombuffer("".join(padded).encode("utf-32-le"), "<u4")
    )
    codes, offsets = _drop_code_points(codes, offsets, codes == _DROPPED)
    _decode_substitutes(codes)
    is_extra_space = np.zeros(len(codes), bool)
    is_extra_space[1:] = (codes[1:] == _SPACE) & (codes[:-1] == _SPACE)
    is_extra_space[offsets[:-1]] = False
    codes, offsets = _drop_code_points(codes, offsets, is_extra_space)
    folded = codes.tobytes().decode("utf-32-le")
    return [
        folded[start:stop]
        for start, stop in zip(offsets[:-1], offsets[1:], strict=True)
    ]


def _drop_code_points(
    codes: np.ndarray, offsets: np.ndarray, drop_mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return codes[~drop_mask], offsets - np.searchsorted(
        np.flatnonzero(drop_mask), offsets
    )


def _decode_substitutes(codes: np.ndarray) -> None:
    """Decode leetspeak within words and replace other symbols with spaces, in place."""
    positions = np.flatnonzero((codes > _SPACE) & (codes < ord("a")))
    symbols = positions[~_is_alphanumeric(codes[positions])]
    # "$" is the only symbol that can start a word, since a leading "@" is a mention.
    is_attached = _is_alphanumeric(codes[symbols - 1]) | (codes[symbols] == ord("$"))
    codes[symbols[~(is_attached & _is_alphanumeric(codes[symbols + 1]))]] = _SPACE

    positions = positions[codes[positions] != _SPACE]
    run_starts = positions[np.diff(positions, prepend=-2) > 1]
    run_ends = positions[np.diff(positions, append=len(codes) + 1) > 1]
    is_in_word = (codes[run_starts - 1] != _SPACE) | (codes[run_ends + 1] != _SPACE)
    positions = positions[np.repeat(is_in_word, run_ends - run_starts + 1)]
    for substitute, letter in SUBSTITUTES.items():
        codes[positions[codes[positions] == ord(substitute)]] = ord(letter)


def _is_alphanumeric(codes: np.ndarray) -> np.ndarray:
    return (codes >= ord("a")) | ((codes >= ord("0")) & (codes <= ord("9")))


@cache
def _build_folding_table() -> np.ndarray:
    """Build a lookup table mapping each code point to its folded form."""
    to_latin = {
        glyph: letter for letter, glyphs in HOMOGLYPHS.items() for glyph in glyphs
    }

    def fold_character(character: str) -> int:
        if unicodedata.category(character) in ("Mn", "Me", "Cf"):
            return _DROPPED
        if (
            unicodedata.category(character)[0] not in "LMN"
            and character not in SUBSTITUTES
        ):
            return _SPACE
        first, *marks = unicodedata.normalize("NFD", character)
        base = first if all(map(unicodedata.combining, marks)) else character
        lowered = to_latin.get(base, base).lower()[0]
        return ord(to_latin.get(lowered, lowered).replace("l", "i"))

    table = np.arange(_CODE_POINTS, dtype="<u4")
    for codes in _FOLDED_RANGES:
        table[codes.start : codes.stop] = [fold_character(chr(code)) for code in codes]
    return table
