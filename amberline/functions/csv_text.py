"""Column expressions for parsing CSV text.

Spark's CSV reader binds columns by position, uses one schema per read, and silently repairs malformed
quoting. Each export has its own header and malformed lines must be detected, so exports are parsed
with these expressions instead.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_position,
    array_remove,
    array_size,
    concat,
    least,
    length,
    lit,
    nullifzero,
    regexp_extract_all,
    replace,
    split,
    substr,
    try_element_at,
    when,
)

from amberline.functions.columns import ColumnOrName, as_column
from amberline.functions.numbers import finite_or_null

_BYTE_ORDER_MARK = "\ufeff"
# Possessive quantifiers prevent regex engine recursion, regardless of field length.
_FIELD_PATTERN = r'"(?:[^"]++|"")*+"|[^",]*+'
# Match a field and its trailing comma. If no valid field matches, consume the rest of the line.
_NEXT_FIELD_PATTERN = rf"(?s)((?:{_FIELD_PATTERN})(?=,)|.++),?"
_DECIMAL_PATTERN = r"\A[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\z"


def split_lines(text: ColumnOrName) -> Column:
    """Split text on LF or CRLF, dropping empty lines and any leading byte order mark."""
    text = as_column(text)
    text = when(text.startswith(_BYTE_ORDER_MARK), substr(text, lit(2))).otherwise(text)
    return array_remove(split(replace(text, lit("\r\n"), lit("\n")), "\n"), "")


def split_fields(line: ColumnOrName) -> Column:
    """Split a line into fields, preserving quotes. The result is valid only if ``field_count`` is non-null."""
    line = as_column(line)
    quote_aware_fields = regexp_extract_all(
        concat(line, lit(",")), lit(_NEXT_FIELD_PATTERN)
    )
    return when(line.contains('"'), quote_aware_fields).otherwise(split(line, ","))


def field_count(fields: ColumnOrName) -> Column:
    """Count the fields from ``split_fields``; null if malformed quoting left part of the line unparsed."""
    return when(~try_element_at(fields, lit(-1)).endswith(","), array_size(fields))


def field_index(fields: ColumnOrName, text: str) -> Column:
    """Return the zero-based index of the first field equal to ``text``, quoted or not; null if not found."""
    quoted = '"' + text.replace('"', '""') + '"'
    return (
        least(
            *(nullifzero(array_position(fields, variant)) for variant in (text, quoted))
        ).cast("int")
        - 1
    )


def unquote(field: ColumnOrName) -> Column:
    """Unquote and unescape a field from ``split_fields``; null if it is empty, quoted or not."""
    field = as_column(field)
    unquoted = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
    return (
        when(field.isin("", '""'), None)
        .when(field.startswith('"'), unquoted)
        .otherwise(field)
    )


def parse_decimal(text: ColumnOrName) -> Column:
    """Parse a finite decimal with an optional exponent; null for anything else, including whitespace padding."""
    text = as_column(text)
    return when(text.rlike(_DECIMAL_PATTERN), finite_or_null(text.try_cast("double")))
