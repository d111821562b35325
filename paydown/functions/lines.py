"""Split the pipe-delimited lines of raw loan files.

A field that starts with a double quote extends to its closing quote and may contain pipes and
doubled quotes. Quotes elsewhere are literal. Spark's CSV reader tolerates malformed quoting and
shifts the subsequent fields; these rules detect such lines so they can be skipped.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Strings that represent a missing value in the source files.
MISSING_MARKERS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Possessive quantifiers keep matching linear and avoid stack overflows on long lines.
_FIELD = r'(?:"(?:[^"]++|"")*+"|(?!")[^|]*+)'
_WELL_FORMED = rf"\A{_FIELD}(?:\|{_FIELD})*+\z"


def is_blank(line: Column) -> Column:
    """Check whether the line is empty or contains only spaces."""
    return line.rlike(r"\A *+\z")


def is_malformed(line: Column) -> Column:
    """Check whether a quoted field is unterminated or has text after its closing quote."""
    return line.contains('"') & ~line.rlike(_WELL_FORMED)


def is_record(line: Column) -> Column:
    """Check whether the line is neither blank nor malformed."""
    return ~(is_blank(line) | is_malformed(line))


def split_fields(line: Column, needed: int) -> Column:
    """Split a record into raw fields. Only the first `needed` are guaranteed to be separated."""
    fields = F.regexp_extract_all(F.concat(line, F.lit("|")), F.lit(rf"({_FIELD})\|"))
    return F.when(line.contains('"'), fields).otherwise(
        F.split(line, r"\|", needed + 1)
    )


def field_value(field: Column) -> Column:
    """Return the unquoted field value, or null if it is empty or a missing-value marker."""
    unquoted = F.replace(
        field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    missing = [*MISSING_MARKERS, *(f'"{marker}"' for marker in MISSING_MARKERS)]
    return (
        F.when(field.isin(missing), None)
        .when(field.startswith('"'), unquoted)
        .otherwise(field)
    )
