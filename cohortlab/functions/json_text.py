"""Strict JSON parsing into variant columns, which preserve JSON types (e.g. 7 versus "7")."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_NAN_PLACEHOLDER = '{"not a number":true}'
_BARE_NAN_PATTERN = r'\G((?:"(?:[^"\\]++|\\.)*+"|[^"N]++)*+)NaN'


def with_json_object(df: DataFrame, output_col: str, text: Column) -> DataFrame:
    """Parse `text` into a variant column; null unless it is exactly one well-formed JSON object.

    Duplicate keys resolve to the last value. Spark only supports this through a session config,
    which this function sets as a side effect.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    # The parser ignores anything after the first value. To detect trailing content, parse
    # `[text, sentinel]` and check that the sentinel is the second element.
    sentinel = F.xxhash64(text)
    pair = F.try_parse_json(
        F.concat(F.lit("["), text, F.lit(","), sentinel.cast("string"), F.lit("]"))
    )
    # Use a generator so the text is parsed once; otherwise each downstream filter would reparse it.
    parsed_df = df.select(
        "*", F.inline(F.array(F.struct(pair.alias("_pair"), sentinel.alias("_seal"))))
    )
    sentinel_matches = F.try_variant_get("_pair", "$[1]", "bigint") == F.col("_seal")
    is_object = text.rlike(r"\A[ \t\r\n]*+\{")
    document = F.when(
        sentinel_matches & is_object, F.variant_get("_pair", "$[0]", "variant")
    )
    return parsed_df.withColumn(output_col, document).drop("_pair", "_seal")


def replace_bare_nan(text: Column) -> Column:
    """Replace bare NaN from Python's JSON encoder with a parseable placeholder (see `is_nan`)."""
    replaced = F.regexp_replace(text, _BARE_NAN_PATTERN, "$1" + _NAN_PLACEHOLDER)
    return F.when(text.contains("NaN"), replaced).otherwise(text)


def is_nan(value: Column) -> Column:
    """Check whether the value is the NaN placeholder inserted by `replace_bare_nan`."""
    return F.to_json(value) == _NAN_PLACEHOLDER


def get_json_field(document: Column, key: str) -> Column:
    """Return the value of a top-level key, matched case-sensitively."""
    return F.try_variant_get(document, f"$['{key}']", "variant")


def members(value: Column) -> Column:
    """Return a JSON object as a map of variants, or null for any other type."""
    return value.try_cast("map<string,variant>")


def string_of(value: Column) -> Column:
    """Return the value of a JSON string, or null for any other type."""
    return F.when(F.schema_of_variant(value) == "STRING", value.try_cast("string"))


def as_number(value: Column) -> Column:
    """Return a JSON number as a double, or null for any other type, including numeric strings."""
    is_number = F.schema_of_variant(value).rlike(r"\A(BIGINT|DECIMAL|DOUBLE)")
    return F.when(is_number, value.try_cast("string").try_cast("double"))


def as_string_array(value: Column) -> Column:
    """Return a JSON array as `array<string>`, or null unless it contains only strings."""
    strings = F.transform(value.try_cast("array<variant>"), string_of)
    return F.when(F.forall(strings, lambda x: x.isNotNull()), strings)
