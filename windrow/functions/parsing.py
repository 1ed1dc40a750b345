"""Strict parsers for raw input text. Malformed values become null instead of raising errors."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from windrow.functions.scores import finite_or_null

# Spark's casts also accept "2024-1-5", "1.5d" and "0x1p3", so validate the format first.
_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIMESTAMP_PATTERN = _DATE_PATTERN + r" [0-9]{2}:[0-9]{2}:[0-9]{2}"
_INTEGER_PATTERN = r"\s*[+-]?[0-9]+\s*"
_NUMBER_PATTERN = r"\s*[+-]?(?:(?:[0-9]++\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|(?i:inf|infinity|nan))\s*"


def _cast_if_matches(text: Column, pattern: str, data_type: str) -> Column:
    return F.when(text.rlike(rf"^{pattern}\z"), text.try_cast(data_type))


def parse_timestamp(text: Column) -> Column:
    """Parse a valid timestamp in the exact format ``yyyy-MM-dd HH:mm:ss``."""
    return _cast_if_matches(text, _TIMESTAMP_PATTERN, "timestamp_ntz")


def parse_date(text: Column) -> Column:
    """Parse a valid date in the exact format ``yyyy-MM-dd``."""
    return _cast_if_matches(text, _DATE_PATTERN, "date")


def parse_integer(text: Column) -> Column:
    """Parse a 32-bit integer."""
    return _cast_if_matches(text, _INTEGER_PATTERN, "int")


def parse_number(text: Column) -> Column:
    """Parse a decimal number, ``inf``, ``-inf`` or ``nan`` as a double."""
    return _cast_if_matches(text, _NUMBER_PATTERN, "double")


def parse_finite(text: Column) -> Column:
    """Parse a finite decimal number as a double."""
    return F.when(
        text.rlike(rf"^{_NUMBER_PATTERN}\z"), finite_or_null(text.try_cast("double"))
    )


def has_text(text: Column) -> Column:
    """Check whether the text contains a non-whitespace character."""
    return text.rlike(r"\S")


def split_nonblank_lines(text: Column) -> Column:
    """Split text on LF or CRLF line endings and drop blank lines."""
    normalized = F.replace(F.concat(text, F.lit("\n")), F.lit("\r\n"), F.lit("\n"))
    return F.filter(F.split(normalized, "\n"), has_text)


def split_fields(line: Column) -> Column:
    """Split a comma-separated line into fields. Quoting is not supported."""
    return F.split(line, ",")


def field_position(header: Column, col_name: str) -> Column:
    """Return the first zero-based index of ``col_name``, or -1 if absent so ``get`` yields null."""
    return (F.array_position(header, col_name) - 1).cast("int")
