"""Strict RFC 4180 parsing of CSV records stored in a string column.

`from_csv` silently repairs malformed quoting and requires one schema for all rows. It is avoided
here because schemas vary between input files and truncated records must be detected.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_FIELD_PATTERN = r'"(?:[^"]++|"")*+"|[^",]*+'


def has_valid_quoting(record: Column) -> Column:
    """Check that every quote opens a field, closes it or is escaped by doubling inside it."""
    return record.rlike(rf"\A(?>{_FIELD_PATTERN})(?:,(?>{_FIELD_PATTERN}))*+\z")


def split_raw_fields(record: Column) -> Column:
    """Split a record into fields, preserving quotes. Return null if the quoting is malformed."""
    fields = F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(f"({_FIELD_PATTERN}),"), 1
    )
    return F.when(~record.contains('"'), F.split(record, ",")).when(
        has_valid_quoting(record), fields
    )


def unquote(field: Column) -> Column:
    """Strip the enclosing quotes from a quoted field and unescape doubled quotes."""
    inner = field.substr(F.lit(2), F.length(field) - 2)
    return F.when(
        field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(field)
