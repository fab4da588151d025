"""Strict parsing and formatting of text fields. Malformed values never raise an error."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    coalesce,
    col,
    concat,
    concat_ws,
    left,
    length,
    lit,
    regexp_replace,
    replace,
    split,
    substr,
    transform,
    when,
)

ColumnOrName = Column | str

BLANKS = " \t"
WHITE_SPACE = " \t\r\n"

_DECIMAL = r"\A\s*[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\s*\z"
_CSV_FIELD = r'("[^"]*+(?:""[^"]*+)*+"|[^",]*+)'


def as_column(value: ColumnOrName) -> Column:
    return col(value) if isinstance(value, str) else value


def or_empty(text: ColumnOrName) -> Column:
    """Cast to string, replacing null with the empty string."""
    return coalesce(as_column(text).cast("string"), lit(""))


def strip(text: ColumnOrName, characters: str = BLANKS) -> Column:
    """Remove ``characters`` from both ends."""
    return btrim(text, lit(characters))


def remove_suffix(text: ColumnOrName, suffix: str) -> Column:
    text = as_column(text)
    without_suffix = left(text, length(text) - len(suffix))
    return when(text.endswith(suffix), without_suffix).otherwise(text)


def ends_with_any(text: ColumnOrName, suffixes: tuple[str, ...]) -> Column:
    return as_column(text).rlike(rf"(?:{'|'.join(map(re.escape, suffixes))})\z")


def parse_unsigned_int(text: ColumnOrName, max_digits: int = 15) -> Column:
    """Parse a string of 1 to ``max_digits`` ASCII digits as a long; return null otherwise."""
    text = as_column(text)
    return when(text.rlike(rf"\A[0-9]{{1,{max_digits}}}\z"), text.try_cast("long"))


def finite_or_null(number: ColumnOrName) -> Column:
    """Replace NaN and infinite values with null."""
    number = as_column(number)
    return when(F.abs(number) < float("inf"), number)


def parse_finite_number(text: ColumnOrName) -> Column:
    """Parse a finite decimal number as a double; return null otherwise."""
    text = as_column(text)
    return when(text.rlike(_DECIMAL), finite_or_null(text.try_cast("double")))


def parse_csv_line(line: ColumnOrName, n_fields: int) -> Column:
    """Parse a line of exactly ``n_fields`` well-formed CSV fields; return null otherwise.

    Spark's built-in CSV reader tolerates stray quotes, so it would accept malformed lines as data.
    """
    line = as_column(line)
    pattern = rf"\A{','.join([_CSV_FIELD] * n_fields)}\z"
    replacement = "\n".join(f"${group}" for group in range(1, n_fields + 1))
    fields = split(regexp_replace(line, pattern, replacement), "\n")
    return when(line.rlike(pattern), transform(fields, _unquote))


def _unquote(field: Column) -> Column:
    unescaped = replace(substr(field, lit(2), length(field) - 2), lit('""'), lit('"'))
    return when(field.startswith('"'), unescaped).otherwise(field)


def quoted(value: ColumnOrName, separator: str = ",") -> Column:
    """Format a value as a CSV field. Null becomes an empty field and the empty string ``""``."""
    text = as_column(value).cast("string")
    escaped = concat(lit('"'), replace(text, lit('"'), lit('""')), lit('"'))
    return when(text.rlike(rf'[{separator}"\r\n]|\A\z'), escaped).otherwise(
        or_empty(text)
    )


def format_delimited_line(separator: str, *fields: ColumnOrName) -> Column:
    """Join fields into a newline-terminated line without quoting. Nulls become empty fields."""
    return concat(concat_ws(separator, *map(or_empty, fields)), lit("\n"))
