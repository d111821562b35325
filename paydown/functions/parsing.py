"""Parse raw strings into numbers and dates. Invalid input returns null instead of raising."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from paydown.functions.numeric import finite_or_null

# Valid year range for loan records. This bounds the size of every table keyed by month.
FIRST_YEAR, LAST_YEAR = 1678, 2261

_DECIMAL_CHARACTERS = r"\A[ 0123456789.eE+-]+\z"
_MMYYYY = r"\A(?:(?:0[1-9]|1[0-2])[0-9]{4}|[1-9][0-9]{4}\z)"
_YYYYMM = r"\A[0-9]{4}(?:0[1-9]|1[0-2])\z"
_YEAR_MONTH = r"\A[0-9]{4}-(?:0[1-9]|1[0-2])\z"
_ISO_DATE = (
    r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}(?: (?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?\z"
)
_SLASH_DATE = r"\A([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})\z"
_SHORT_SLASH_DATE = r"\A([0-9]{1,2})/([0-9]{1,2})/([0-9]{2})\z"


def parse_number(text: Column) -> Column:
    """Parse a finite number with an optional sign, decimal point, exponent and surrounding spaces.

    A plain cast would also accept ``1d``, ``NaN``, ``Infinity`` and hexadecimal floats.
    """
    return finite_or_null(
        F.when(text.rlike(_DECIMAL_CHARACTERS), text).try_cast("double")
    )


def parse_mmyyyy(text: Column) -> Column:
    """Parse an MMYYYY string as the first day of that month.

    The leading zero is optional, and anything after the sixth character is ignored.
    """
    digits = text.substr(1, 6).try_cast("int")
    return _make_month_start(
        text.rlike(_MMYYYY), year=digits % 10_000, month=digits / 10_000
    )


def parse_yyyymm(text: Column) -> Column:
    """Parse a YYYYMM string of exactly six digits as the first day of that month."""
    digits = text.try_cast("int")
    return _make_month_start(text.rlike(_YYYYMM), year=digits / 100, month=digits % 100)


def parse_year_month(text: Column) -> Column:
    """Parse a yyyy-MM string as the first day of that month."""
    return F.when(text.rlike(_YEAR_MONTH), text.try_cast("date"))


def parse_quote_date(text: Column, formats: Sequence[str] = ()) -> Column:
    """Parse a date in yyyy-MM-dd (with optional HH:mm:ss), M/d/yyyy or M/d/yy format.

    Each format is normalized to ISO order and cast, which rejects invalid dates and is independent
    of the session time zone and parser policy. Any custom `formats`, given as Spark datetime
    patterns, are tried first, in order.
    """
    trimmed = F.trim(text)
    iso = (
        F.when(trimmed.rlike(_ISO_DATE), trimmed.substr(1, 10))
        .when(
            trimmed.rlike(_SLASH_DATE),
            F.regexp_replace(trimmed, _SLASH_DATE, "$3-$1-$2"),
        )
        .when(
            trimmed.rlike(_SHORT_SLASH_DATE),
            F.regexp_replace(trimmed, _SHORT_SLASH_DATE, "20$3-$1-$2"),
        )
    )
    return F.coalesce(
        *(F.try_to_date(trimmed, fmt) for fmt in formats), iso.try_cast("date")
    )


def _make_month_start(is_well_formed: Column, year: Column, month: Column) -> Column:
    year, month = year.cast("int"), month.cast("int")
    is_valid = is_well_formed & year.between(FIRST_YEAR, LAST_YEAR)
    return F.when(is_valid, F.make_date(year, month, F.lit(1)))
