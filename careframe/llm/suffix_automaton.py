"""A generalised suffix automaton over the words of test items (Blumer et al., 1985).

The automaton accepts every word n-gram of every item. Scanning a text yields, at each word, the
longest n-gram ending there that occurs in some item, in amortised constant time.
"""

from array import array
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from itertools import accumulate, pairwise

import numpy as np
import pyarrow.compute as pc

from careframe.llm.words import Pieces

_ROOT = 0
_NONE = -1


class ItemAutomaton:
    """An array-backed suffix automaton that indexes the n-grams used to detect test items.

    ``ngram_size_fn`` maps an item's word count to the size of the n-grams indexed for it.
    """

    def __init__(self, items: Pieces, ngram_size_fn: Callable[[int], int]) -> None:
        sequences = [
            items.codes[start:stop].tolist() for start, stop in pairwise(items.bounds)
        ]
        builder = _AutomatonBuilder()
        for words in sequences:
            builder.add(words)
        self._length = builder.length
        self._link = builder.link
        self._first_edge = array("i", accumulate(map(len, builder.edges), initial=0))
        self._edge_word = array(
            "i", (word for edges in builder.edges for word in sorted(edges))
        )
        self._edge_target = array(
            "i", (edges[w] for edges in builder.edges for w in sorted(edges))
        )
        self._mark(builder.windows(sequences, ngram_size_fn))

        self._vocabulary = items.distinct
        self._word_pairs = np.unique(_pack_pair(items.codes[:-1], items.codes[1:]))
        self._shortest = min(self._window_length, default=1)

    def stretches(self, texts: Pieces) -> Iterator[tuple[int, int, list[int]]]:
        """Yield the spans that may contain a match, as (text index, word offset, word ids).

        A match cannot cross a bigram that occurs in no item. Splitting at those bigrams loses no
        matches and leaves few spans long enough to contain an indexed n-gram.
        """
        vocab_ids = (
            pc.index_in(texts.distinct, self._vocabulary).fill_null(_NONE).to_numpy()
        )
        words = vocab_ids[texts.codes]
        in_vocab = words != _NONE
        bigram_ends = np.flatnonzero(in_vocab[:-1] & in_vocab[1:]) + 1
        continues_span = np.zeros(len(words) + 1, bool)
        if len(self._word_pairs):
            bigrams = _pack_pair(words[bigram_ends - 1], words[bigram_ends])
            nearest = self._word_pairs.take(
                np.searchsorted(self._word_pairs, bigrams), mode="clip"
            )
            continues_span[bigram_ends] = nearest == bigrams
        continues_span[texts.bounds] = False
        starts = np.flatnonzero(in_vocab & ~continues_span[:-1])
        stops = np.flatnonzero(in_vocab & ~continues_span[1:]) + 1
        long_enough = stops - starts >= self._shortest
        starts = starts[long_enough]
        stops = stops[long_enough]
        text_indices = np.searchsorted(texts.bounds, starts, side="right") - 1
        spans = np.column_stack(
            [text_indices, starts - texts.bounds[text_indices], starts, stops]
        )
        for text_index, offset, start, stop in spans.tolist():
            yield text_index, offset, words[start:stop].tolist()

    def occurrences(self, words: Sequence[int]) -> Iterator[tuple[int, int, int, int]]:
        """Yield (n-gram id, start, stop, longest match length) for each indexed n-gram found."""
        first_edge = self._first_edge
        edge_word = self._edge_word
        state = match_length = 0
        for stop, word in enumerate(words, 1):
            # The root has an edge for every word in the vocabulary, so this loop terminates.
            while True:
                edge = bisect_left(
                    edge_word, word, first_edge[state], first_edge[state + 1]
                )
                if edge < first_edge[state + 1] and edge_word[edge] == word:
                    break
                state = self._link[state]
                match_length = self._length[state]
            state = self._edge_target[edge]
            match_length = match_length + 1
            ngram_id = self._longest_window[state]
            while ngram_id != _NONE:
                if self._window_length[ngram_id] <= match_length:
                    yield ngram_id, stop - self._window_length[
                        ngram_id
                    ], stop, match_length
                ngram_id = self._shorter_window[ngram_id]

    def items_with(self, ngram_id: int) -> Sequence[int]:
        """Return the indices of the items indexed under the given n-gram."""
        return self._items[self._first_item[ngram_id] : self._first_item[ngram_id + 1]]

    def _mark(self, ngrams: np.ndarray) -> None:
        """Assign n-gram ids and link each state to the n-grams that are suffixes of its strings."""
        unique_ngrams, first_indices = np.unique(
            ngrams[:, :2], axis=0, return_index=True
        )
        self._items = array("i", ngrams[:, 2].tolist())
        self._first_item = array("i", [*first_indices.tolist(), len(ngrams)])
        self._window_length = array("i", unique_ngrams[:, 1].tolist())
        self._shorter_window = array("i", [_NONE]) * len(unique_ngrams)
        self._longest_window = array("i", [_NONE]) * len(self._length)
        ngrams_by_state = defaultdict(list)
        for ngram_id, state in enumerate(unique_ngrams[:, 0].tolist()):
            ngrams_by_state[state].append(ngram_id)
        for state in np.argsort(self._length)[1:].tolist():
            longest = self._longest_window[self._link[state]]
            for ngram_id in ngrams_by_state.get(state, ()):
                self._shorter_window[ngram_id], longest = longest, ngram_id
            self._longest_window[state] = longest


class _AutomatonBuilder:
    """Builds the automaton incrementally. ``link`` holds each state's suffix link."""

    def __init__(self) -> None:
        self.edges: list[dict[int, int]] = [{}]
        self.length = array("i", [0])
        self.link = array("i", [_NONE])

    def add(self, words: Sequence[int]) -> None:
        """Extend the automaton to accept every n-gram of the given item."""
        last = _ROOT
        for word in words:
            if word in self.edges[last]:
                last = self._tight_target(last, word)
                continue
            state = last
            last = self._new_state(self.length[last] + 1, _ROOT, {})
            while state != _NONE and word not in self.edges[state]:
                self.edges[state][word] = last
                state = self.link[state]
            if state != _NONE:
                self.link[last] = self._tight_target(state, word)

    def windows(
        self, items: list[list[int]], ngram_size_fn: Callable[[int], int]
    ) -> np.ndarray:
        """Return sorted, distinct (state, length, item index) rows for the n-grams to index."""
        ngrams = array("i")
        for item_index, words in enumerate(items):
            state, size = _ROOT, ngram_size_fn(len(words))
            for prefix_length, word in enumerate(words, 1):
                state = self.edges[state][word]
                while self.length[self.link[state]] >= size:
                    state = self.link[state]
                if prefix_length >= size:
                    ngrams.extend((state, size, item_index))
        return np.unique(np.array(ngrams, np.int32).reshape(-1, 3), axis=0)

    def _tight_target(self, state: int, word: int) -> int:
        """Return the transition's target, cloning it unless its length is ``length[state] + 1``."""
        target = self.edges[state][word]
        if self.length[target] == self.length[state] + 1:
            return target
        clone = self._new_state(
            self.length[state] + 1, self.link[target], dict(self.edges[target])
        )
        while state != _NONE and self.edges[state].get(word) == target:
            self.edges[state][word] = clone
            state = self.link[state]
        self.link[target] = clone
        return clone

    def _new_state(self, length: int, link: int, edges: dict[int, int]) -> int:
        self.length.append(length)
        self.link.append(link)
        self.edges.append(edges)
        return len(self.edges) - 1


def _pack_pair(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return first.astype(np.int64) << 32 | second
