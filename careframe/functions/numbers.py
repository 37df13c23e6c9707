"""Ratios and means computed with decimal arithmetic so that ties round consistently."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from careframe.functions.columns import ColumnOrName, as_column

MONEY = "decimal(18,2)"
MONEY_TOTAL = "decimal(28,2)"

# The precision is high enough for any count or monetary total, but low enough that dividing two
# such values retains 12 decimal places.
_OPERAND_TYPE = "decimal(22,2)"


def exact_percent(part: ColumnOrName, total: ColumnOrName, places: int = 1) -> Column:
    """Return ``part`` as a decimal percentage of ``total``, or null if ``total`` is 0.

    Ties round away from zero.
    """
    ratio = F.try_divide(
        as_column(part).cast(_OPERAND_TYPE), as_column(total).cast(_OPERAND_TYPE)
    )
    return (F.round(ratio, places + 2) * 100).cast(f"decimal(18,{places})")


def percent(part: ColumnOrName, total: ColumnOrName, places: int = 1) -> Column:
    """Return :func:`exact_percent` cast to double, the type used in reports."""
    return exact_percent(part, total, places).cast("double")


def mean(total: ColumnOrName, count: ColumnOrName, places: int) -> Column:
    """Return the decimal mean, rounded half away from zero, or null if ``count`` is 0."""
    quotient = F.try_divide(
        as_column(total).cast(_OPERAND_TYPE), as_column(count).cast(_OPERAND_TYPE)
    )
    return F.round(quotient, places)


def mean_money(
    total: ColumnOrName, count: ColumnOrName, data_type: str = MONEY
) -> Column:
    """Return the :func:`mean` amount, rounded to the nearest cent."""
    return mean(total, count, places=2).cast(data_type)


def sum_or_zero(col: ColumnOrName) -> Column:
    """Sum the non-null values in a group, returning 0 if there are none."""
    return F.coalesce(F.sum(col), F.lit(0))


def checksum(*columns: ColumnOrName) -> Column:
    """Compute an aggregate checksum of the columns that is independent of row order."""
    hash_sum = F.sum(F.xxhash64(*columns).cast("decimal(28,0)"))
    return F.md5(F.concat_ws(" ", F.count("*"), hash_sum))
