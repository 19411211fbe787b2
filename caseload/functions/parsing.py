"""Strict parsers for numbers and dates that return null for malformed input.

A plain cast is too lenient for an audit trail: it silently accepts ' 12 ', '2d' and '2020-7'.
Every conversion here therefore validates the full string against a pattern first.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import (
    get,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    replace,
    split,
    translate,
    trim,
    when,
)

from caseload.functions import ColumnOrName, as_column

INTEGER_PATTERN = r"[+-]?[0-9]++"
DECIMAL_PATTERN = r"[+-]?(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"
PLAIN_DECIMAL_PATTERN = r"-?[0-9]++(?:\.[0-9]++)?"
COUNT_PATTERN = r"[0-9]{1,12}"
GROUPED_COUNT_PATTERN = r"[0-9]{1,3}(?:,[0-9]{3}){1,3}"
DAY_FIRST_DATE_PATTERN = r"([0-9]{1,2})/([0-9]{1,2})/((?!0000)[0-9]{4})"
ISO_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"


def matches(text: ColumnOrName, pattern: str) -> Column:
    """Return whether the entire string matches the pattern."""
    return as_column(text).rlike(rf"\A(?:{pattern})\z")


def _read(text: ColumnOrName, pattern: str, data_type: str) -> Column:
    return when(matches(text, pattern), as_column(text).try_cast(data_type))


def to_int(text: ColumnOrName) -> Column:
    """Parse a 32-bit integer with an optional sign."""
    return _read(text, INTEGER_PATTERN, "int")


def to_double(text: ColumnOrName) -> Column:
    """Parse a double with an optional sign, fractional part and exponent."""
    return _read(text, DECIMAL_PATTERN, "double")


def to_plain_decimal(text: ColumnOrName) -> Column:
    """Parse digits with an optional minus sign and fractional part as a double."""
    return _read(text, PLAIN_DECIMAL_PATTERN, "double")


def to_count(text: ColumnOrName) -> Column:
    """Parse a count of 1 to 12 digits, rejecting values such as '812.0', '1,204' and '<50'."""
    return _read(text, COUNT_PATTERN, "bigint")


def to_day(text: ColumnOrName) -> Column:
    """Parse a valid date in yyyy-MM-dd format."""
    return _read(text, ISO_DATE_PATTERN, "date")


def to_grouped_count(text: ColumnOrName) -> Column:
    """Parse a count with comma thousands separators, such as '1,234,567'."""
    digits = replace(as_column(text), lit(","))
    is_match = as_column(text).contains(",") & matches(text, GROUPED_COUNT_PATTERN)
    return when(is_match, digits.try_cast("bigint"))


def to_day_first(text: ColumnOrName) -> Column:
    """Parse a valid date in d/M/yyyy format: '7/9/2020' gives 2020-09-07."""
    reordered = regexp_replace(text, rf"\A{DAY_FIRST_DATE_PATTERN}\z", "$3-$2-$1")
    is_match = as_column(text).contains("/") & matches(text, DAY_FIRST_DATE_PATTERN)
    return when(is_match, reordered.try_cast("date"))


_TYPE_PARSERS = {
    "string": as_column,
    "int": to_int,
    "double": to_double,
    "date": to_day,
}


def to_type(text: ColumnOrName, data_type: str) -> Column:
    """Parse text as the given type: string, int, double or date."""
    if data_type not in _TYPE_PARSERS:
        raise ValueError(
            f"cannot read text as {data_type}; known types: {', '.join(_TYPE_PARSERS)}"
        )
    return _TYPE_PARSERS[data_type](text)


def null_if_empty(text: ColumnOrName) -> Column:
    return nullif(as_column(text), lit(""))


def ascii_lower(text: ColumnOrName) -> Column:
    """Lowercase ASCII letters only, so the result is locale-independent."""
    return translate(text, ascii_uppercase, ascii_lowercase)


def extract_key_part(key: ColumnOrName, index: int) -> Column:
    """Extract one part of a comma-separated key such as 'PC_Y0_14,AT'; null if empty or missing."""
    return null_if_empty(get(split(key, ","), index))


def leading_number(cell: ColumnOrName) -> Column:
    """Extract the leading number from a statistical cell: 16.9 for '16.9 p', null for ': '."""
    return null_if_empty(
        regexp_extract(cell, rf"\A\s*({PLAIN_DECIMAL_PATTERN})", 1)
    ).cast("double")


def trailing_flag(cell: ColumnOrName) -> Column:
    """Extract the flag after the number or ':' in a statistical cell: 'p' for '16.9 p'."""
    return null_if_empty(
        trim(regexp_replace(cell, rf"\A *(?:{PLAIN_DECIMAL_PATTERN}|:)", ""))
    )
