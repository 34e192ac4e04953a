"""Schema validation for scoring requests."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlab.functions import json_text
from cohortlab.functions.text import finite_or_null, parse_number, trim

MAX_AGE = 130
GENDERS = ("M", "F")
INVALID_BODY_REASON = "body"

# Maps each required request body field to its output column, in the order that validation
# failures are reported.
FIELDS = {
    "finalWorth": "worth_billions",
    "age": "age",
    "category": "category",
    "country": "country",
    "gender": "gender",
}
VALUE_COLUMNS = tuple(FIELDS.values())
_NUMERIC_COLUMNS = ("worth_billions", "age")


def _with_columns_evaluated_once(
    df: DataFrame, columns: dict[str, Column]
) -> DataFrame:
    """Set columns through a generator so that predicate pushdown does not re-evaluate them."""
    struct_col = F.struct(*[column.alias(name) for name, column in columns.items()])
    passthrough_cols = [name for name in df.columns if name not in columns]
    return df.select(*passthrough_cols, F.inline(F.array(struct_col)))


def validate(requests_df: DataFrame) -> DataFrame:
    """Add `is_valid`, `reasons` (the failing fields) and the five parsed values (null if invalid).

    Quoted numbers and unknown categories or countries are accepted. Supports streaming DataFrames.
    """
    parsed_df = json_text.with_json_object(requests_df, "_document", F.col("body"))
    field_exprs = {
        c: json_text.get_json_field(F.col("_document"), field)
        for field, c in FIELDS.items()
    }
    extracted_df = parsed_df.withColumns(field_exprs).withColumns(
        {
            c: (
                F.col(c).try_cast("string")
                if c in _NUMERIC_COLUMNS
                else json_text.string_of(F.col(c))
            )
            for c in VALUE_COLUMNS
        }
    )
    typed_df = _with_columns_evaluated_once(
        extracted_df,
        {c: finite_or_null(parse_number(c)) for c in _NUMERIC_COLUMNS}
        | {c: trim(c) for c in ("category", "country")}
        | {"gender": F.col("gender"), "_document": F.col("_document").isNotNull()},
    )
    rules = {
        "finalWorth": F.col("worth_billions") > 0,
        "age": (F.col("age") > 0) & (F.col("age") < MAX_AGE),
        "category": F.col("category") != "",
        "country": F.col("country") != "",
        "gender": F.col("gender").isin(*GENDERS),
    }
    failures = [
        F.when(condition, None).otherwise(field) for field, condition in rules.items()
    ]
    reasons = F.when(F.col("_document"), F.concat_ws(",", *failures)).otherwise(
        INVALID_BODY_REASON
    )
    is_valid = F.col("reasons") == ""
    return typed_df.withColumn("reasons", reasons).select(
        *requests_df.columns,
        is_valid.alias("is_valid"),
        "reasons",
        *[F.when(is_valid, F.col(name)).alias(name) for name in VALUE_COLUMNS],
    )


def accepted(validated: DataFrame) -> DataFrame:
    """Return the valid requests as typed rows."""
    return validated.filter("is_valid").drop("body", "is_valid", "reasons")


def rejected(validated: DataFrame) -> DataFrame:
    """Return the invalid requests with their raw body and rejection reasons."""
    return validated.filter("not is_valid").drop("is_valid", *VALUE_COLUMNS)
