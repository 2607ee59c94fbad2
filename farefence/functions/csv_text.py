"""Expressions for parsing CSV files whose headers differ.

Spark's CSV reader applies one header to all files. These expressions treat headers as data, so
a single query plan can process any number of files with different column layouts.
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_except,
    array_position,
    array_remove,
    coalesce,
    concat,
    length,
    lit,
    nullif,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    sort_array,
    split,
    substring,
    transform,
    when,
)

BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"

# A quote is special only at the start of a field. Possessive quantifiers avoid backtracking on
# long fields.
_QUOTED = r'(?:"(?:[^"]++|"")*+")?+'
_FIELD_ON_LINE = rf"{_QUOTED}[^,\r\n]*+"
_RECORD = rf"{_FIELD_ON_LINE}(?:,{_FIELD_ON_LINE})*+"
_FIELD_AND_COMMA = rf"({_QUOTED}[^,]*+),"


def strip_byte_order_mark(text: Column) -> Column:
    """Remove a leading byte order mark (BOM), if present."""
    return regexp_replace(text, f"^{BYTE_ORDER_MARK}", "")


def first_record(text: Column) -> Column:
    """Extract a file's first record without parsing the rest; return null if there is none."""
    record = regexp_extract(text, rf"^{BYTE_ORDER_MARK}?+[\r\n]*+({_RECORD})", 1)
    return nullif(record, lit(""))


def split_records(text: Column) -> Column:
    """Split a file into records, header first, dropping the byte order mark and empty lines."""
    body = strip_byte_order_mark(coalesce(text, lit("")))
    return array_remove(regexp_extract_all(body, lit(_RECORD), 0), "")


def split_fields(record: Column) -> Column:
    """Split a record into fields and unquote them."""
    fields = regexp_extract_all(concat(record, lit(",")), lit(_FIELD_AND_COMMA), 1)
    return when(record.contains('"'), transform(fields, _unquote)).otherwise(
        split(record, ",")
    )


def _unquote(field: Column) -> Column:
    inner = substring(field, 2, length(field) - 2)
    return when(field.startswith('"'), replace(inner, lit('""'), lit('"'))).otherwise(
        field
    )


def missing_header_columns(header: Column, required: Iterable[str]) -> Column:
    """Return the sorted names of required columns missing from the header."""
    return sort_array(array_except(lit(list(required)), header))


def extra_header_columns(header: Column, required: Iterable[str]) -> Column:
    """Return the sorted, distinct names of header columns that are not required."""
    return sort_array(array_except(header, lit(list(required))))


def header_positions(header: Column, column_names: Iterable[str]) -> Column:
    """Return the 0-based index of each column's first occurrence in the header, or -1 if absent."""
    return transform(
        lit(list(column_names)),
        lambda name: (array_position(header, name) - 1).cast("int"),
    )
