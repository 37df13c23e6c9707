"""Toxicity scoring with a weighted lexicon, using Aho-Corasick matching on normalized text."""

import math
from bisect import bisect_right
from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession

from careframe.llm.folding import fold_texts
from careframe.llm.workers import make_text_udf

# Allowlist of harmless phrases that contain a common insult.
EXCEPTION_PHRASES = (
    "circus clown",
    "clown fish",
    "dumb waiter",
    "garbage can",
    "garbage collect*",
    "idiot proof",
    "jerk chicken",
    "knee jerk",
    "pathetic fallacy",
    "pond scum",
    "soap scum",
    "take out the trash",
    "trash bag*",
    "trash can",
    "trash cans",
)

# Cap the lexicon size because it is broadcast.
MAX_TERMS = 1_000_000

# Length smoothing that limits the impact of a single match in a very short text.
_PRIOR_WORDS = 50


@dataclass(frozen=True)
class Lexicon:
    """Weighted terms, plus exception phrases within which term matches are ignored.

    Terms and phrases match whole words; a trailing ``*`` makes the last word a prefix match.
    A text's score is the logistic function of ``bias`` plus the weighted sum of term densities.
    """

    weights: Mapping[str, float]
    bias: float = -5.0
    exceptions: Sequence[str] = EXCEPTION_PHRASES

    def __post_init__(self) -> None:
        if len(self.weights) + len(self.exceptions) > MAX_TERMS:
            raise ValueError(
                f"A lexicon may have at most {MAX_TERMS} terms and exceptions"
            )

    def score(self, text: str) -> float:
        """Return the toxicity score of a normalized text, from 0 to 1."""
        weighted_sum = sum(
            self.weights[term] * x for term, x in self.densities(text).items()
        )
        return (1 + math.tanh((self.bias + weighted_sum) / 2)) / 2

    def densities(self, text: str) -> dict[str, float]:
        """Return each term's count in a normalized text, divided by sqrt(smoothed word count).

        This downweights isolated matches in long texts, while making it harder to hide an abusive
        passage with padding than dividing by the word count would.
        """
        matches = _find_matches(self._terms, text)
        if matches and (
            exception_matches := sorted(_find_matches(self._exceptions, text))
        ):
            starts = [start for start, _, _ in exception_matches]
            max_ends = [-1, *accumulate((end for _, end, _ in exception_matches), max)]
            matches = [
                m for m in matches if max_ends[bisect_right(starts, m[0])] < m[1]
            ]
        scale = math.sqrt(text.count(" ") - 1 + _PRIOR_WORDS)
        return {
            term: n / scale for term, n in Counter(term for *_, term in matches).items()
        }

    @cached_property
    def _terms(self) -> ahocorasick.Automaton:
        # Insert by ascending weight so the highest is kept when terms normalize to the same string.
        return _build_automaton(sorted(self.weights, key=self.weights.get))

    @cached_property
    def _exceptions(self) -> ahocorasick.Automaton:
        return _build_automaton(self.exceptions)


def fold_column(texts: pa.Array) -> list[str]:
    """Normalize a text column with :func:`fold_texts`, treating nulls as empty strings."""
    raw_texts = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
    return fold_texts([raw_text.decode(errors="replace") for raw_text in raw_texts])


def with_toxicity(documents: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Add a toxicity ``score`` from 0 to 1, computed independently for each row's full ``text``.

    Null and empty texts score the same as a text with no matches. All rows and columns are
    preserved, including duplicate rows; an existing score column is overwritten. Empty input
    returns no rows. No shuffle is required.
    """
    return documents.withColumn(
        "score", _toxicity_score_column(documents.sparkSession, lexicon)
    )


def drop_toxic(
    documents: DataFrame, lexicon: Lexicon, threshold: float = 0.5
) -> DataFrame:
    """Filter to the rows that :func:`with_toxicity` would score below ``threshold``.

    No columns are added or modified. Empty input returns no rows.
    """
    return documents.where(
        _toxicity_score_column(documents.sparkSession, lexicon) < threshold
    )


def _toxicity_score_column(spark: SparkSession, lexicon: Lexicon) -> Column:
    lexicon_bc = spark.sparkContext.broadcast(lexicon)

    def score_texts(texts: pa.Array) -> pa.Array:
        return pa.array(map(lexicon_bc.value.score, fold_column(texts)), pa.float64())

    return make_text_udf(spark, score_texts, pa.float64())("text")


def _build_automaton(terms: Sequence[str]) -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for term, normalized in zip(terms, fold_texts(terms), strict=True):
        if not normalized.isspace():
            pattern = normalized.rstrip() if term.endswith("*") else normalized
            automaton.add_word(pattern, (len(pattern), term))
    automaton.make_automaton()
    return automaton


def _find_matches(
    automaton: ahocorasick.Automaton, text: str
) -> list[tuple[int, int, str]]:
    """Return (leading space index, trailing space index, term) per match in a normalized text."""
    matches = automaton.iter(text) if len(automaton) else ()
    return [
        (end - length + 1, text.index(" ", end), term)
        for end, (length, term) in matches
    ]
