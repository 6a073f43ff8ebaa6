"""Parse CSV text stored in a column, where Spark's file reader cannot be used.

Fields are comma-delimited and records end with LF or CRLF. A field that starts with a double quote may contain
commas, line breaks and doubled quotes; backslash is not an escape character. All regex quantifiers are possessive,
so matching uses constant stack space regardless of field length.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    replace,
    split,
    substring,
    transform,
    when,
)

_QUOTED_PATTERN = '"(?:[^"]++|"")*+"'
_FIELD_PATTERN = rf"(?:{_QUOTED_PATTERN})?+(?:[^,\r\n]++|\r(?!\n))*+"
_RECORD_PATTERN = rf"(?!\A\x{{FEFF}}|\r?\n|\z){_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+"


def split_records(content: Column) -> Column:
    """Split file content into records, including the header. A leading byte-order mark and empty lines are skipped."""
    return regexp_extract_all(content, lit(_RECORD_PATTERN), 0)


def parse_header(content: Column) -> Column:
    """Parse the column names from a file's first record."""
    header = regexp_extract(coalesce(content, lit("")), _RECORD_PATTERN, 0)
    return transform(split_raw_fields(header), unquote)


def split_raw_fields(record: Column) -> Column:
    """Split a record into raw fields, preserving quotes. Apply ``unquote`` to the fields you need."""
    regex_fields = regexp_extract_all(
        concat(record, lit(",")), lit(f"({_FIELD_PATTERN}),"), 1
    )
    return when(record.contains('"'), regex_fields).otherwise(split(record, ","))


def unquote(field: Column) -> Column:
    """Strip the enclosing quotes from a quoted field and unescape its doubled quotes."""
    inner_text = substring(field, 2, length(field) - 2)
    is_quoted = field.startswith('"') & field.endswith('"')
    return when(is_quoted, replace(inner_text, lit('""'), lit('"'))).otherwise(field)
