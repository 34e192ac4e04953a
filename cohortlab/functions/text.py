"""Trimming and lenient parsing of raw strings. Invalid values become null instead of raising.

These expressions run on every value in the raw dataset. Each has a fast path of a few byte
comparisons for the common case, and falls back to Unicode trimming and regex matching.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# A plain cast would also accept '15d', '0x1p3' and 'NaN'.
_NUMBER_PATTERN = (
    r"\A[+-]?+(?:(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+|(?i:inf(?:inity)?+))\z"
)


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier so it can contain dots or spaces."""
    return "`" + name.replace("`", "``") + "`"


def named(name: str) -> Column:
    """Reference a column by its literal name, without treating dots as nested field access."""
    return F.col(quoted(name))


def _starts_and_ends_in_range_sql(expr: str, start_range: str, end_range: str) -> str:
    """Build a SQL check that `expr` starts and ends within the given ASCII ranges, e.g. "az"."""
    last_byte = f"string(substring(binary({expr}), -1))"
    allowed_hex = bytes(range(ord(end_range[1]), ord(end_range[0]) - 1, -1)).hex()
    starts_in_range = (
        f"{expr} >= '{start_range[0]}' and {expr} < '{chr(ord(start_range[1]) + 1)}'"
    )
    return f"{starts_in_range} and contains(string(x'{allowed_hex}'), {last_byte})"


def _trim_sql(expr: str) -> str:
    return f"btrim({expr}, '{WHITE_SPACE}')"


def trim(col_name: str) -> Column:
    """Strip leading and trailing Unicode whitespace, including non-breaking spaces."""
    expr = quoted(col_name)
    return F.expr(
        f"if({_starts_and_ends_in_range_sql(expr, '!~', '!~')}, {expr}, {_trim_sql(expr)})"
    )


def parse_number(col_name: str) -> Column:
    """Parse an ASCII decimal (optional sign and exponent) or infinity literal, ignoring padding."""
    expr = f"string({quoted(col_name)})"
    return F.expr(f"""try_cast(case
            when {_starts_and_ends_in_range_sql(expr, "19", "09")} then {expr}
            when {_trim_sql(expr)} rlike r'{_NUMBER_PATTERN}' then {_trim_sql(expr)}
        end as double)""")


def parse_flag(col_name: str) -> Column:
    """Return 1 for 'true' (case-insensitive) or a finite non-zero number, else 0, even for null."""
    expr = f"string({quoted(col_name)})"
    literal_flag = F.expr(f"""case
            when {expr} in ('TRUE', 'True', 'true', '1') then 1
            when {expr} in ('FALSE', 'False', 'false', '0') then 0
            when {_trim_sql(expr)} rlike '^(?i:true)$' then 1
        end""")
    return F.coalesce(
        literal_flag,
        (finite_or_null(parse_number(col_name)) != 0).cast("int"),
        F.lit(0),
    )


def is_finite(number: Column) -> Column:
    """Check that a number is neither NaN nor infinite. Return null for null input."""
    return F.abs(number) < float("inf")


def nan_to_null(number: Column) -> Column:
    """Replace NaN with null, since aggregates skip nulls but propagate NaN."""
    return F.nanvl(number, F.lit(None))


def finite_or_null(number: Column) -> Column:
    """Replace NaN and infinite values with null.

    Modulo infinity leaves finite values unchanged and turns non-finite ones into NaN. Unlike a
    conditional, it references `number` once, so an expensive expression is evaluated only once.
    """
    return nan_to_null(number % float("inf"))
