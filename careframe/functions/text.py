"""Normalize free text for comparison."""

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

from careframe.functions.columns import ColumnOrName

# Translation table from accented Latin-1 and Latin Extended letters to their base letters.
_ACCENTED = "".join(map(chr, range(0xC0, 0x250)))
_UNACCENTED = "".join(unicodedata.normalize("NFD", letter)[0] for letter in _ACCENTED)


def trim_to_null(text: ColumnOrName) -> Column:
    """Trim leading and trailing spaces, returning null if the result is empty."""
    return F.nullif(F.trim(text), F.lit(""))


def normalize_text(text: ColumnOrName) -> Column:
    """Trim and lowercase the text, returning null if the result is empty."""
    return F.lower(trim_to_null(text))


def lower_without_spaces(text: ColumnOrName) -> Column:
    """Lowercase the text and remove all spaces. Accents are preserved."""
    return F.replace(F.lower(text), F.lit(" "))


def strip_accents(text: ColumnOrName) -> Column:
    """Remove accents, handling both precomposed characters and combining marks."""
    return F.regexp_replace(F.translate(text, _ACCENTED, _UNACCENTED), r"\p{M}", "")


def concat_distinct(col: ColumnOrName, separator: str = ",") -> Column:
    """Concatenate a group's distinct values in ascending order; return null if there are none."""
    values = F.sort_array(F.collect_set(col))
    return F.when(F.size(values) > 0, F.array_join(values, separator))
