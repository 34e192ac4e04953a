"""Ordinal encoding of categorical fields, with separate fit and transform steps."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlab.operators.combining import join_lookup
from cohortlab.operators.features import CATEGORICAL_FIELDS
from cohortlab.operators.ordering import with_position
from cohortlab.workspace import Sized, materialise, measure

NULL_PLACEHOLDER = "nan"
UNKNOWN_CODE = -1.0


def _unpivot_fields(
    rows: DataFrame, fields: Sequence[str], id_columns: Sequence[str] = ()
) -> DataFrame:
    long_df = rows.unpivot(list(id_columns), list(fields), "field_name", "field_value")
    return long_df.fillna({"field_value": NULL_PLACEHOLDER})


@dataclass(frozen=True)
class Encoder:
    """An ordinal encoder that maps each known `field_name` and `field_value` to a `code`.

    Misspellings make the vocabulary grow with the data, so it is kept as a DataFrame and joined.
    """

    codes: Sized
    fields: tuple[str, ...] = CATEGORICAL_FIELDS

    @classmethod
    def fit(
        cls, rows: DataFrame, fields: Sequence[str] = CATEGORICAL_FIELDS
    ) -> "Encoder":
        """Index each field's distinct values from 0 in code point order, skipping absent fields."""
        available_fields = tuple(field for field in fields if field in rows.columns)
        vocabulary = measure(_unpivot_fields(rows, available_fields).distinct())
        codes_df = with_position(vocabulary, ["field_name"], ["field_value"], "code")
        return cls(measure(codes_df), available_fields)

    def transform(self, rows: DataFrame, spread_by: str) -> DataFrame:
        """Add a `<field>_enc` column per field, encoding values not seen during `fit` as -1."""
        for field in self.fields:
            output_column = f"{field}_enc"
            field_codes_df = self.codes.rows.filter(F.col("field_name") == field)
            lookup = self.codes.lookup(
                field_codes_df.select(
                    "field_value", F.col("code").cast("double").alias(output_column)
                )
            )
            keyed_df = rows.withColumn(
                "field_value", F.coalesce(field, F.lit(NULL_PLACEHOLDER))
            )
            encoded_df = join_lookup(keyed_df, lookup, ["field_value"], spread_by)
            rows = encoded_df.drop("field_value").fillna({output_column: UNKNOWN_CODE})
            if not (lookup.small or rows.isStreaming):
                # Each salted join reads its input twice; materialise to avoid exponential rescans.
                rows = materialise(rows)
        return rows

    def unknown_values(self, rows: DataFrame, time_column: str) -> DataFrame:
        """Return the values `transform` encodes as -1, with counts and first and last seen times."""
        key_columns = ["field_name", "field_value"]
        value_counts_df = materialise(
            _unpivot_fields(rows, self.fields, [time_column])
            .groupBy(*key_columns)
            .agg(
                F.count("*").alias("n_rows"),
                F.min(time_column).alias("first_seen"),
                F.max(time_column).alias("last_seen"),
            )
        )
        total_rows = (
            value_counts_df.filter(F.col("field_name") == self.fields[0])
            .agg(F.sum("n_rows"))
            .scalar()
        )
        share = (F.col("n_rows") / total_rows).alias("share")
        return (
            join_lookup(value_counts_df, self.codes, key_columns, "field_value")
            .filter(F.col("code").isNull())
            .select(*key_columns, "n_rows", share, "first_seen", "last_seen")
        )
