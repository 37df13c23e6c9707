"""Map conditions to labels and flags for reports."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Display symbols for (true, false).
CHECK_MARKS = ("✓", "✗")
YES_NO = ("Y", "N")


def first_matching_label(
    rules: Mapping[str, Column], default: str | None = None
) -> Column:
    """Return the first matching rule's label, or ``default``. Null conditions do not match."""
    (label, condition), *remaining_rules = rules.items()
    case_expr = F.when(condition, label)
    for label, condition in remaining_rules:
        case_expr = case_expr.when(condition, label)
    return case_expr.otherwise(default)


def format_flag(condition: Column, symbols: tuple[str, str] = CHECK_MARKS) -> Column:
    """Return the first symbol if the condition is true, otherwise the second."""
    true_symbol, false_symbol = symbols
    return F.when(condition, true_symbol).otherwise(false_symbol)
