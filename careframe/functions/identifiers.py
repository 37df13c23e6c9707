"""Validation and cleaning of National Provider Identifiers (NPIs)."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from careframe.functions.columns import ColumnOrName, as_column
from careframe.functions.labels import first_matching_label
from careframe.functions.text import trim_to_null

NPI_LENGTH = 10

# Contribution of each digit 0-9 to the Luhn sum when it is in a doubled position.
_DOUBLED_DIGITS = [0, 2, 4, 6, 8, 1, 3, 5, 7, 9]
# Contribution of every NPI's implicit issuer prefix, 80840, to the Luhn sum.
_ISSUER_PREFIX_SUM = 24


def is_ten_digits(npi: ColumnOrName) -> Column:
    """Check that the value is exactly ten ASCII digits."""
    return as_column(npi).rlike(rf"\A[0-9]{{{NPI_LENGTH}}}\z")


def clean_npi(npi: ColumnOrName) -> Column:
    """Convert full-width digits to ASCII; strip spaces, hyphens and a spreadsheet ``.0`` suffix."""
    return F.regexp_replace(
        F.translate(npi, "０１２３４５６７８９ -", "0123456789"), r"\.0\z", ""
    )


def is_valid_npi(npi: ColumnOrName) -> Column:
    """Check that the value is ten ASCII digits ending in a valid Luhn check digit."""
    positions = range(1, NPI_LENGTH + 1)
    digits = [
        F.ascii(F.substring(npi, position, 1)) - ord("0") for position in positions
    ]
    doubled = [F.get(F.lit(_DOUBLED_DIGITS), digit) for digit in digits[0::2]]
    luhn_sum = sum(doubled + digits[1::2], F.lit(_ISSUER_PREFIX_SUM))
    return is_ten_digits(npi) & (luhn_sum % 10 == 0)


def get_npi_error(npi: ColumnOrName) -> Column:
    """Return the validation error code for an NPI, or null if it is valid."""
    error_code = first_matching_label(
        {
            "missing": trim_to_null(npi).isNull(),
            "padded": is_valid_npi(F.trim(npi)),
            "bad_check_digit": is_ten_digits(npi),
        },
        default="bad_format",
    )
    return F.when(is_valid_npi(npi), None).otherwise(error_code)
