"""Text quality rules and the versioned filtering policies that combine them.

The thresholds follow published filters for web text (Rae et al., "Scaling language models", 2021;
Penedo et al., "The RefinedWeb dataset", 2023) where these are language-independent.
"""

from collections.abc import Mapping
from dataclasses import dataclass

# Maps each rule to its failure condition, a SQL predicate on the text metrics. A rule's position
# determines its bit in the ledger, so append new rules at the end.
RULES: Mapping[str, str] = {
    "too_short": "n_words < 20",
    "repeated_passages": "100 * n_repeat_words > 30 * n_words",
    "repeated_lines": "100 * n_dup_lines > 30 * n_lines",
    "many_symbols": "100 * n_symbols > 10 * n_words",
    "odd_word_length": "word_chars < 3 * n_words OR word_chars > 10 * n_words",
    "shouting": "100 * n_capitals > 50 * word_chars",
    "mostly_digits": "100 * n_digits > 30 * word_chars",
    "small_vocabulary": "n_distinct_words * n_distinct_words < 2 * n_words",
    "broken_encoding": "100 * n_undecoded > word_chars",
    "only_bullets": "100 * n_bullet_lines > 90 * n_lines",
    "trailing_off": "100 * n_trailing_off_lines > 30 * n_lines",
}


@dataclass(frozen=True)
class Policy:
    """A filter that keeps texts failing no ``fatal`` rules and at most ``tolerated`` ``minor`` rules."""

    version: int
    fatal: tuple[str, ...]
    minor: tuple[str, ...] = ()
    tolerated: int = 0


BASE_POLICY = Policy(1, fatal=("too_short", "repeated_passages"))
STRICT_POLICY = Policy(2, fatal=tuple(RULES))
CURRENT_POLICY = Policy(
    3,
    fatal=(
        *BASE_POLICY.fatal,
        "many_symbols",
        "shouting",
        "small_vocabulary",
        "broken_encoding",
    ),
    minor=(
        "repeated_lines",
        "odd_word_length",
        "mostly_digits",
        "only_bullets",
        "trailing_off",
    ),
    tolerated=1,
)
POLICIES = (BASE_POLICY, STRICT_POLICY, CURRENT_POLICY)
