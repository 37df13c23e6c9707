"""Prefilter texts for candidate start positions of known word n-grams."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from careframe.llm.words import LETTER_OR_DIGIT, split_words

_WINDOW_TYPE = pa.struct({"position": pa.int32(), "words": pa.list_(pa.string())})
SCREEN_RESULT_TYPE = pa.struct(
    {"n_words": pa.int64(), "windows": pa.list_(_WINDOW_TYPE)}
)

_UNKNOWN = -1


@dataclass(frozen=True)
class GramScreen:
    """An n-gram prefilter: the vocabulary, unigrams and leading bigrams of longer n-grams."""

    vocabulary: pa.Array
    single_words: np.ndarray
    openings: np.ndarray
    gram_sizes: tuple[int, ...]

    @classmethod
    def of(cls, ngrams: Sequence[Sequence[str]]) -> "GramScreen":
        """Build a prefilter with no false negatives for the given n-grams."""
        codes = {
            word: code
            for code, word in enumerate({word for ngram in ngrams for word in ngram})
        }
        bigrams = np.array(
            [[codes[word] for word in ngram[:2]] for ngram in ngrams if ngram[1:]], int
        )
        return cls(
            pa.array(codes, pa.string()),
            np.array([codes[ngram[0]] for ngram in ngrams if not ngram[1:]], int),
            np.unique(_pack_pair(*bigrams.reshape(-1, 2).T)),
            tuple(sorted(set(map(len, ngrams)))),
        )

    def windows(self, texts: pa.Array, size: int) -> pa.Array:
        """Return each text's word count and a window of ``size`` words at each candidate position.

        Out-of-vocabulary words and positions past the end of the text are null.
        """
        tokens = split_words(texts, LETTER_OR_DIGIT)
        vocab_indices = pc.index_in(
            tokens.distinct, self.vocabulary.cast(pa.large_binary())
        )
        word_ids = np.append(
            vocab_indices.fill_null(_UNKNOWN).to_numpy()[tokens.codes],
            [_UNKNOWN] * size,
        )
        starts = np.flatnonzero(
            (word_ids[:-1] != _UNKNOWN) & (word_ids[1:] != _UNKNOWN)
        )
        starts = starts[
            np.isin(_pack_pair(word_ids[starts], word_ids[starts + 1]), self.openings)
        ]
        starts = np.union1d(
            starts, np.flatnonzero(np.isin(word_ids, self.single_words))
        )

        text_indices = np.searchsorted(tokens.bounds, starts, side="right") - 1
        positions = starts[:, None] + np.arange(size)
        codes = np.where(
            positions < tokens.bounds[text_indices + 1, None],
            word_ids[positions],
            _UNKNOWN,
        ).ravel()
        window_words = self.vocabulary.take(pa.array(codes, mask=codes == _UNKNOWN))
        fields = [
            pa.array(starts - tokens.bounds[text_indices], pa.int32()),
            pa.ListArray.from_arrays(np.arange(len(starts) + 1) * size, window_words),
        ]
        windows = pa.StructArray.from_arrays(fields, fields=list(_WINDOW_TYPE))
        windows_by_text = pa.ListArray.from_arrays(
            np.searchsorted(starts, tokens.bounds), windows
        )
        return pa.StructArray.from_arrays(
            [np.diff(tokens.bounds), windows_by_text], fields=list(SCREEN_RESULT_TYPE)
        )


def _pack_pair(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return first.astype(np.int64) << 32 | second
