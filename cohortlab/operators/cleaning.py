"""Clean raw person records into a typed, trimmed and deduplicated table.

The order matters: parse numbers, drop rows with missing worth, impute ages, trim text, deduplicate.
Cleaning scans three columns once to compute the median ages, then shuffles the dataset once.
"""

import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlab.functions.text import (
    finite_or_null,
    named,
    nan_to_null,
    parse_flag,
    parse_number,
    quoted,
    trim,
)
from cohortlab.operators import distribution as stats
from cohortlab.operators.combining import join_lookup, join_summaries
from cohortlab.operators.distribution import Distribution
from cohortlab.roles import PEOPLE, ColumnRoles
from cohortlab.sources.tables import require_columns
from cohortlab.workspace import Sized, measure


def coerce_numbers(raw_df: DataFrame, roles: ColumnRoles = PEOPLE) -> DataFrame:
    """Parse the numeric and flag columns into typed values, preserving infinities and all rows."""
    numeric_columns = [
        parse_number(name).alias(name)
        for name in roles.numbers
        if name in raw_df.columns
    ]
    return raw_df.select(
        roles.id, *numeric_columns, parse_flag(roles.outcome).alias(roles.outcome)
    )


def parse_ages(raw_df: DataFrame, roles: ColumnRoles = PEOPLE) -> DataFrame:
    """Return each row's raw `category`, parsed `age` (null unless finite) and `has_worth` flag."""
    return raw_df.select(
        roles.id,
        finite_or_null(parse_number(roles.worth)).isNotNull().alias("has_worth"),
        raw_df[roles.category].alias("category"),
        finite_or_null(parse_number(roles.age)).alias("age"),
    )


def estimate_median_ages(raw_df: DataFrame, roles: ColumnRoles = PEOPLE) -> DataFrame:
    """Count known and missing ages per category and estimate the median with a mergeable sketch."""
    return (
        parse_ages(raw_df, roles)
        .filter("has_worth and category is not null")
        .groupBy("category")
        .agg(
            F.count("age").alias("n_known"),
            F.count_if(F.col("age").isNull()).alias("n_missing"),
            stats.approx_quantiles("age", [0.5])[0].alias("median_age"),
        )
    )


@dataclass(frozen=True)
class AgeMedians:
    """Age imputation values: `median_age` per `category`, with the overall median as fallback."""

    by_category: Sized
    overall: float | None

    @classmethod
    def from_census(cls, age_counts: Sized) -> "AgeMedians":
        """Compute the per-category and overall medians from age counts.

        The overall median includes both known ages and those imputed from a category median.
        """
        valid_df = age_counts.rows.filter("has_worth")
        has_age = F.col("age").isNotNull()
        counts_df = valid_df.select(
            "category",
            F.col("age").alias("value"),
            F.when(has_age, F.col("n_rows")).otherwise(0).alias("n"),
            F.when(~has_age, F.col("n_rows")).alias("gaps"),
        )
        category_dist = Distribution(
            age_counts.bounding(counts_df.dropna(subset="category")), ("category",)
        )
        summary_df = category_dist.summarise(
            median_age=stats.median(), gaps=F.sum("gaps")
        )
        medians = age_counts.lookup(summary_df.dropna(subset="median_age"))
        imputed_df = medians.rows.select("median_age", "gaps")
        pooled_counts = age_counts.bounding(
            counts_df.select("value", "n").union(imputed_df).dropna()
        )
        overall = Distribution(pooled_counts, ()).summarise(age=stats.median()).first()
        return cls(medians.bounding(medians.rows.drop("gaps")), overall.age)

    def fill(
        self, df: DataFrame, age_column: str, category_column: str, spread_by: str
    ) -> DataFrame:
        """Impute null ages, setting `filled_from` to 'category' or 'overall' on imputed rows."""
        lookup = self.by_category.bounding(
            self.by_category.rows.toDF(category_column, "_median")
        )
        overall = F.lit(self.overall).cast("double")
        source = (
            F.when(F.col(age_column).isNotNull(), None)
            .when(F.col("_median").isNotNull(), "category")
            .when(overall.isNotNull(), "overall")
        )
        return (
            join_lookup(df, lookup, [category_column], spread_by)
            .withColumns(
                {
                    age_column: F.coalesce(age_column, "_median", overall),
                    "filled_from": source,
                }
            )
            .drop("_median")
        )


def apply_cleaning_rules(
    raw_df: DataFrame, medians: AgeMedians, roles: ColumnRoles = PEOPLE
) -> DataFrame:
    """Apply all cleaning steps except deduplication. They are row-wise, so streaming is supported.

    Loaded and dropped row counts are reported as observed metrics to query listeners and streaming
    progress. `observe` also ends the codegen method after parsing, keeping it small enough to JIT.
    """
    typed_df = raw_df.select(
        *[
            _clean_column(name, dtype, roles).alias(name)
            for name, dtype in raw_df.dtypes
        ],
        raw_df[roles.category].alias("_as_written"),
    )
    has_worth = F.col(roles.worth).isNotNull()
    valid_df = typed_df.observe(
        f"cleaning-{uuid.uuid4().hex}",
        F.count("*").alias("rows_loaded"),
        F.count_if(~has_worth).alias("rows_without_worth"),
    ).filter(has_worth)
    return medians.fill(valid_df, roles.age, "_as_written", roles.id).drop(
        "_as_written", "filled_from"
    )


def _clean_column(name: str, dtype: str, roles: ColumnRoles) -> Column:
    if name in roles.numbers:
        return finite_or_null(parse_number(name))
    if name == roles.outcome:
        return parse_flag(name)
    if dtype in ("double", "float"):
        return nan_to_null(named(name))
    return trim(name) if dtype == "string" else named(name)


def fingerprint(columns: Sequence[str]) -> list[Column]:
    """Return a 128-bit hash of `columns`, as two 64-bit columns, for comparing rows.

    `xxhash64` skips nulls, so a null indicator for each column is hashed as well.
    """
    hash_args = ", ".join(
        f"{column} is null, {column}" for column in map(quoted, columns)
    )
    return [
        F.expr(f"xxhash64({salt}, {hash_args})").alias(f"_fingerprint_{salt}")
        for salt in (0, 1)
    ]


class Cleaning:
    """Clean one raw dataset and report on what changed."""

    def __init__(self, raw_df: DataFrame, roles: ColumnRoles = PEOPLE):
        require_columns(raw_df.columns, roles.required)
        self.raw = raw_df
        self.roles = roles
        self._census = measure(
            parse_ages(raw_df, roles)
            .groupBy("has_worth", "category", "age")
            .agg(F.count("*").alias("n_rows"))
        )
        self.medians = AgeMedians.from_census(self._census)

    def rows(self, keep: Sequence[str] | None = None) -> DataFrame:
        """Return the cleaned rows, deduplicated on all non-id columns and keeping the lowest id.

        With `keep`, only the id and those columns are returned. The other columns remain part of
        the deduplication key, but are shuffled as a fixed-size fingerprint.
        """
        keep = self._content() if keep is None else keep
        deduplicated_df = self._records(keep).agg(
            F.min(self.roles.id).alias(self.roles.id)
        )
        return deduplicated_df.select(self.roles.id, *map(named, keep))

    def repeats(self) -> DataFrame:
        """Return one row per group of duplicate records."""
        report_columns = [self.roles.name, self.roles.worth]
        groups_df = self._records(report_columns).agg(
            F.min(self.roles.id).alias("kept_record_id"),
            F.max(self.roles.id).alias("last_record_id"),
            F.count("*").alias("copies"),
        )
        return groups_df.filter("copies > 1").select(
            "kept_record_id", "last_record_id", "copies", *report_columns
        )

    def filled_ages(self) -> DataFrame:
        """Return the rows that were missing an age, with the imputed age and its source."""
        missing_age_df = parse_ages(self.raw, self.roles).filter(
            "has_worth and age is null"
        )
        return self.medians.fill(
            missing_age_df.drop("has_worth"), "age", "category", self.roles.id
        )

    def audit(self, clean_df: DataFrame | None = None) -> DataFrame:
        """Return a one-row reconciliation of raw and cleaned row counts.

        Pass `clean_df` if the cleaned data is already stored, to avoid recomputing it.
        """
        age_counts_df = self.medians.fill(
            self._census.rows, "age", "category", spread_by="age"
        )
        metric_conditions = {
            "rows_loaded": F.lit(True),
            "rows_without_worth": ~F.col("has_worth"),
            "ages_from_category": F.col("has_worth")
            & (F.col("filled_from") == "category"),
            "ages_from_overall": F.col("has_worth")
            & (F.col("filled_from") == "overall"),
        }
        input_counts_df = age_counts_df.agg(
            *[
                F.coalesce(F.sum(F.when(condition, F.col("n_rows"))), F.lit(0)).alias(
                    name
                )
                for name, condition in metric_conditions.items()
            ]
        )
        output_df = self.rows(keep=[]) if clean_df is None else clean_df
        output_count_df = output_df.agg(F.count("*").alias("rows_kept"))
        n_duplicates = (
            F.col("rows_loaded") - F.col("rows_without_worth") - F.col("rows_kept")
        )
        return join_summaries(input_counts_df, output_count_df).select(
            *metric_conditions, n_duplicates.alias("repeats_removed"), "rows_kept"
        )

    def _content(self) -> list[str]:
        return [name for name in self.raw.columns if name != self.roles.id]

    def _records(self, keep: Sequence[str]):
        other_columns = [name for name in self._content() if name not in keep]
        hash_columns = fingerprint(other_columns) if other_columns else []
        return apply_cleaning_rules(self.raw, self.medians, self.roles).groupBy(
            *map(named, keep), *hash_columns
        )
