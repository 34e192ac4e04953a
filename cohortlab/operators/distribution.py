"""Exact order statistics computed with standard aggregates.

Spark's `median` and `percentile` hold all of a group's distinct values in one task's memory.
This module first counts rows per distinct value, which also combines ties on the map side, then
computes the cumulative row count before each value. A quantile, Gini coefficient or top share
then reduces to a simple sum or maximum over those counts.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlab.operators.combining import join_lookup
from cohortlab.operators.ordering import running_totals
from cohortlab.workspace import Sized, materialise, measure

# A quantile sketch with this accuracy has a relative rank error of at most 1/10,000.
SKETCH_ACCURACY = 10_000


@dataclass(frozen=True)
class Distribution:
    """A frequency table holding the row count `n` for each group and distinct `value`."""

    counts: Sized
    by: tuple[str, ...]

    @classmethod
    def of(
        cls,
        df: DataFrame,
        value: Column | str,
        by: Sequence[str] = (),
        sums: Sequence[str] = (),
    ) -> "Distribution":
        """Count each distinct non-null value per group, also summing the columns in `sums`."""
        value = F.col(value) if isinstance(value, str) else value
        counts_df = (
            df.select(*by, *sums, value.cast("double").alias("value"))
            .filter(F.col("value").isNotNull())
            .groupBy(*by, "value")
            .agg(F.count("*").alias("n"), *[F.sum(name).alias(name) for name in sums])
        )
        return cls(measure(counts_df), tuple(by))

    @classmethod
    def of_columns(
        cls,
        df: DataFrame,
        columns: Sequence[str],
        variable_column: str,
        by: Sequence[str] = (),
    ) -> "Distribution":
        """Count several columns in one pass, grouped by their names in `variable_column`."""
        return cls.of(
            melt(df, columns, variable_column, by), "value", [variable_column, *by]
        )

    def part(self, condition: Column | str, by: Sequence[str] = ()) -> "Distribution":
        """Filter groups by `condition` and roll them up to `by`, without rescanning the source."""
        merged_df = (
            self.counts.rows.filter(condition)
            .groupBy(*by, "value")
            .agg(F.sum("n").alias("n"))
        )
        return Distribution(self.counts.bounding(materialise(merged_df)), tuple(by))

    def magnitudes(self) -> "Distribution":
        """Return the distribution of the absolute values."""
        abs_counts_df = self.counts.rows.groupBy(
            *self.by, F.abs("value").alias("value")
        ).agg(F.sum("n").alias("n"))
        return Distribution(self.counts.bounding(abs_counts_df), self.by)

    def ranked(self) -> DataFrame:
        """Return the counts with `mass` (value * n) and running totals of `n` and `mass`."""
        weighted_df = self.counts.rows.withColumn("mass", F.col("value") * F.col("n"))
        return running_totals(
            self.counts.bounding(weighted_df), self.by, ["value"], ["n", "mass"]
        )

    def summarise(self, **aggregates: Column) -> DataFrame:
        """Return one row per group with the given aggregates, such as those in this module."""
        agg_exprs = [expr.alias(name) for name, expr in aggregates.items()]
        return self.ranked().groupBy(*self.by).agg(*agg_exprs)

    def beside(self, summary_df: DataFrame) -> DataFrame:
        """Join the counts to their group's row in `summary_df`."""
        if self.by:
            summary_lookup = self.counts.lookup(summary_df)
            return join_lookup(
                self.counts.rows, summary_lookup, self.by, "value", "inner"
            )
        summary_struct = summary_df.select(F.struct("*")).scalar()
        return self.counts.rows.withColumns(
            {name: summary_struct[name] for name in summary_df.columns}
        )


def melt(
    df: DataFrame, columns: Sequence[str], variable_column: str, by: Sequence[str] = ()
) -> DataFrame:
    """Unpivot `columns` to long format, so that a single distribution can cover them all."""
    numeric_df = df.select(*by, *[F.col(column).cast("double") for column in columns])
    return numeric_df.unpivot(list(by), list(columns), variable_column, "value")


def approx_quantiles(column: str, probabilities: Sequence[float]) -> Column:
    """Approximate quantiles over unaggregated rows in one pass, with no sort and bounded memory."""
    probability_array = F.expr(f"array({', '.join(f'{p}D' for p in probabilities)})")
    return F.percentile_approx(column, probability_array, SKETCH_ACCURACY)


def count() -> Column:
    """Return the number of values."""
    return F.coalesce(F.sum("n"), F.lit(0))


def total() -> Column:
    """Return the sum of the values."""
    return F.sum(F.col("value") * F.col("n"))


def mean() -> Column:
    """Return the mean of the values."""
    return F.try_divide(total(), F.sum("n"))


def is_constant() -> Column:
    """Return whether all values are equal."""
    return F.min("value") == F.max("value")


def central_moment_sum(power: int) -> Column:
    """Return the sum of the deviations from the mean, each raised to `power`."""
    deviation = F.col("value") - F.col("mass_total") / F.col("n_total")
    return F.when(is_constant(), 0.0).otherwise(
        F.sum(F.col("n") * F.pow(deviation, power))
    )


def std_dev() -> Column:
    """Return the sample standard deviation; null with fewer than two values."""
    return F.sqrt(F.try_divide(central_moment_sum(2), F.sum("n") - 1))


def skewness() -> Column:
    """Return the bias-corrected sample skewness; null if n < 3, and 0 if all values are equal."""
    n = F.sum("n").cast("double")
    biased_skewness = F.try_divide(
        central_moment_sum(3) / n, F.pow(central_moment_sum(2) / n, 1.5)
    )
    return F.when(
        n >= 3, F.coalesce(biased_skewness, F.lit(0.0)) * F.sqrt(n * (n - 1)) / (n - 2)
    )


def _value_at(position: Column) -> Column:
    return F.max(F.when(F.col("n_before") <= position, F.col("value")))


def quantile_positions(percent: int) -> tuple[Column, Column]:
    """Return the zero-based positions bracketing percent/100 * (n - 1), using exact arithmetic."""
    return (
        F.expr(f"({percent} * (n_total - 1)) div 100"),
        F.expr(f"({percent} * (n_total - 1) + 99) div 100"),
    )


def quantile(percent: int) -> Column:
    """Return the quantile at an integer percentage, using linear interpolation."""
    low, high = map(_value_at, quantile_positions(percent))
    return low + (high - low) * (percent * (F.sum("n") - 1) % 100 / 100)


def median() -> Column:
    """Return the median, averaging the two middle values when the count is even."""
    low, high = map(_value_at, quantile_positions(50))
    return low / 2 + high / 2
