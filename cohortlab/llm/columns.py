"""Column expressions shared by several operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlab.functions.text import quoted


def named(name: str) -> Column:
    """Reference a column by its literal name, quoted so that dots are not parsed as field access."""
    return F.col(quoted(name))


def text_or_empty(name: str) -> Column:
    """Return the text column with nulls replaced by empty strings."""
    return F.coalesce(named(name), F.lit(""))


def utf8_bytes(name: str) -> Column:
    """Return the text column as UTF-8 bytes, treating null as empty."""
    return text_or_empty(name).cast("binary")


def text_size_bytes(name: str) -> Column:
    """Return the serialised size of the text: its UTF-8 byte length plus one separator byte."""
    return F.octet_length(text_or_empty(name)).cast("long") + 1


def is_finite(number: Column) -> Column:
    """Return true unless the value is null, infinite or NaN (which Spark orders above infinity)."""
    return F.coalesce(F.abs(number) < float("inf"), F.lit(False))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once per row even if a lambda uses it per element."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def passthrough_struct(df: DataFrame, *excluded_cols: str) -> Column:
    """Pack all columns except `excluded_cols` into a struct to avoid clashes with temporary ones."""
    return F.struct(
        *[named(name) for name in df.columns if name.lower() not in excluded_cols]
    )
