"""Column expressions for splitting a line of a delimited file into fields."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    get,
    length,
    lit,
    nullif,
    regexp_extract_all,
    replace,
    split,
    transform,
    when,
)

from caseload.functions import ColumnOrName, as_column


@dataclass(frozen=True)
class Dialect:
    """The delimiter, quote and escape settings of a delimited file, each a single character."""

    delimiter: str = ","
    quote: str = '"'
    escape: str = "\\"

    def options(self) -> dict[str, str]:
        """Return Spark CSV reader and writer options, with a header and no whitespace trimming."""
        return {
            "header": "true",
            "sep": self.delimiter,
            "quote": self.quote,
            "escape": self.escape,
            "ignoreLeadingWhiteSpace": "false",
            "ignoreTrailingWhiteSpace": "false",
        }


CSV = Dialect()
TSV = Dialect(delimiter="\t")


def _escape_regex(character: str) -> str:
    return character if character.isalnum() else "\\" + character


def split_plain(line: ColumnOrName, delimiter: str) -> Column:
    """Split on every delimiter, ignoring quoting and keeping empty fields."""
    return split(line, _escape_regex(delimiter), -1)


def split_fields(line: ColumnOrName, dialect: Dialect = CSV) -> Column:
    """Split a line into an array of unquoted, untrimmed fields, with '' for empty fields.

    Unlike `from_csv`, this preserves the line's field count. A field with malformed quoting is
    read as plain text up to the next delimiter. Lines without quotes use a plain split.
    """
    line = as_column(line)
    delimiter, quote, escape = map(
        _escape_regex, (dialect.delimiter, dialect.quote, dialect.escape)
    )
    quoted_pattern = (
        f"{quote}(?:[^{quote}{escape}]++|{escape}{quote}|[^{quote}])*+{quote}"
    )
    field_pattern = rf"{delimiter}({quoted_pattern}(?={delimiter}|\z)|[^{delimiter}]*+)"
    fields = regexp_extract_all(
        concat(lit(dialect.delimiter), line), lit(field_pattern), 1
    )

    def unquote(field: Column) -> Column:
        inner = field.substr(lit(2), length(field) - 2)
        unescaped = replace(
            inner, lit(dialect.escape + dialect.quote), lit(dialect.quote)
        )
        return when(field.rlike(rf"\A{quoted_pattern}\z"), unescaped).otherwise(field)

    return when(line.contains(dialect.quote), transform(fields, unquote)).otherwise(
        split_plain(line, dialect.delimiter)
    )


def field_at(fields: ColumnOrName, index: Column | int) -> Column:
    """Return the field at a zero-based index, or null if it is empty or missing."""
    return nullif(get(fields, index), lit(""))
