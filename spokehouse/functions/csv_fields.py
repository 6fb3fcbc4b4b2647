"""Expressions for splitting CSV records into fields and parsing typed values.

Spark's CSV source applies one column order to all files, drops blank lines and cannot report why a line
is malformed. Deliveries vary in layout and loads must report rejection reasons, so both are read as
plain text lines and parsed with these expressions.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    left,
    length,
    lit,
    octet_length,
    regexp_count,
    regexp_extract_all,
    replace,
    split,
    substr,
    substring,
    transform,
    when,
)

_QUOTED = r'(?:"[^"]*+")++'
_FIELD_AND_COMMA = rf"({_QUOTED}[^,]*+|[^,]*+),"
_WELL_FORMED_FIELD = rf'(?:{_QUOTED}|[^,"]*+)'
_WELL_FORMED_RECORD = rf"^{_WELL_FORMED_FIELD}(?:,{_WELL_FORMED_FIELD})*+\z"

# Casts alone are too lenient: they accept bare dates, zone offsets, '1.5f', hexadecimal and padded integers.
_TIME = r"^(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(?:\.\d{1,6})?\z"
_INTEGER = r"^[+-]?\d+\z"
_NUMBER = r"^[-+.\deE\s]+\z"


def strip_carriage_return(line: Column) -> Column:
    """Remove the single trailing carriage return left by a CRLF line ending."""
    return when(line.endswith("\r"), left(line, length(line) - 1)).otherwise(line)


def strip_byte_order_mark(line: Column) -> Column:
    return when(line.startswith("\ufeff"), substr(line, lit(2))).otherwise(line)


def split_fields(record: Column, null_values: Sequence[str] = ()) -> Column:
    """Split a record into an array of unquoted, untrimmed field values.

    An empty field becomes null, while a quoted one becomes an empty string. ``null_values`` are null even if quoted.
    """

    def parse_field(field: Column) -> Column:
        unquoted = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
        is_quoted = field.startswith('"') & field.endswith('"')
        return when(is_quoted, when(~unquoted.isin(*null_values), unquoted)).when(
            ~field.isin("", *null_values), field
        )

    quote_aware_fields = regexp_extract_all(
        concat(record, lit(",")), lit(_FIELD_AND_COMMA), 1
    )
    return transform(
        when(record.contains('"'), quote_aware_fields).otherwise(split(record, ",")),
        parse_field,
    )


def _count_occurrences(record: Column, character: str) -> Column:
    return octet_length(record) - octet_length(replace(record, lit(character)))


def count_fields(record: Column) -> Column:
    """Count the fields that ``split_fields`` would return."""
    quote_aware_count = regexp_count(concat(record, lit(",")), lit(_FIELD_AND_COMMA))
    return when(record.contains('"'), quote_aware_count).otherwise(
        _count_occurrences(record, ",") + 1
    )


def has_open_quote(line: Column) -> Column:
    """Check for an unbalanced quote, which means the line opens or closes a multiline field."""
    return _count_occurrences(line, '"') % 2 == 1


def has_valid_quoting(record: Column) -> Column:
    """Check that every quote in the record encloses a field or is escaped by doubling inside one."""
    return ~record.contains('"') | record.rlike(_WELL_FORMED_RECORD)


def to_time(text: Column) -> Column:
    """Parse ``YYYY-MM-DD HH:MM:SS`` with up to six fractional digits; return null if invalid."""
    return when(text.rlike(_TIME), text.try_cast("timestamp_ntz"))


def to_integer(text: Column) -> Column:
    """Parse an optional sign and digits as a 32-bit integer; return null if invalid or out of range."""
    return when(text.rlike(_INTEGER), text.try_cast("int"))


def to_double(text: Column) -> Column:
    """Parse a number in decimal or scientific notation; return null if invalid."""
    return when(text.rlike(_NUMBER), text.try_cast("double"))
