"""Plot-ready tables: histograms, density curves and box plot statistics.

Each takes a `Distribution`, so several charts of one column share a single pass over the rows.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlab.functions.labels import age_group_name, age_group_order
from cohortlab.operators import distribution as stats
from cohortlab.operators.combining import union_by_name
from cohortlab.operators.distribution import Distribution
from cohortlab.workspace import materialise

WHISKER_IQR_MULTIPLIER = 1.5

# Truncate each kernel this many bandwidths from its centre, where its value is below 1e-17.
_KERNEL_CUTOFF = 9
# Bin width, in bandwidths. Values in the same bin share one kernel centred on their mean, which
# changes the density by less than 0.3% anywhere within the cutoff.
_KERNEL_BIN_WIDTH = 1 / 64


def _explode_range(count: int, name: str) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(count - 1))).alias(name)


def histogram(dist: Distribution, bins: int, overlay: str | None = None) -> DataFrame:
    """Count values in equal-width bins from each group's min to its max, including empty bins.

    `overlay` names a 0/1 column that was summed when building the distribution. If given, its two
    classes are counted separately using the same bins.
    """
    by = list(dist.by)
    bounds_df = materialise(
        dist.counts.rows.groupBy(*by)
        .agg(
            F.min("value").alias("low"), (F.max("value") - F.min("value")).alias("span")
        )
        .dropna(subset="low")
    )
    position = F.try_divide(bins * (F.col("value") - F.col("low")), F.col("span"))
    bin_index = F.least(F.floor(F.coalesce(position, F.lit(0))), F.lit(bins - 1)).cast(
        "int"
    )
    binned_df = union_by_name(
        dist.beside(bounds_df).withColumn("bin", bin_index),
        bounds_df.select("*", _explode_range(bins, "bin")),
    )

    def get_bin_edge(index: Column) -> Column:
        return F.col("low") + index * F.col("span") / bins

    def sum_or_zero(name: str) -> Column:
        return F.coalesce(F.sum(name), F.lit(0))

    grouped = binned_df.groupBy(
        *by,
        "bin",
        get_bin_edge(F.col("bin")).alias("bin_low"),
        get_bin_edge(F.col("bin") + 1).alias("bin_high")
    )
    if overlay is None:
        return grouped.agg(sum_or_zero("n").alias("n_people"))
    return (
        grouped.agg(
            F.array(
                sum_or_zero("n") - sum_or_zero(overlay), sum_or_zero(overlay)
            ).alias("classes")
        )
        .select("*", F.posexplode("classes").alias(overlay, "n_people"))
        .select(*by, overlay, "bin", "bin_low", "bin_high", "n_people")
    )


def density(dist: Distribution, points: int, margin: float = 0.0) -> DataFrame:
    """Estimate each group's Gaussian kernel density on a uniform grid, using Scott's rule.

    The grid extends `margin` bandwidths beyond the min and max. Constant groups are omitted. Once
    the values are counted, the cost depends on their range rather than their number.
    """
    by = list(dist.by)
    scott_bandwidth = stats.std_dev() * F.pow(F.sum("n"), -0.2)
    grids_df = materialise(
        dist.summarise(
            bandwidth=scott_bandwidth,
            start=F.min("value") - margin * scott_bandwidth,
            step=(F.max("value") - F.min("value") + 2 * margin * scott_bandwidth)
            / (points - 1),
            size=F.sum("n"),
        ).filter("bandwidth > 0 and step > 0")
    )
    bandwidth = F.col("bandwidth")
    start = F.col("start")
    step = F.col("step")
    kernels_df = (
        dist.beside(grids_df)
        .groupBy(
            *grids_df.columns,
            F.floor((F.col("value") - start) / bandwidth / _KERNEL_BIN_WIDTH)
        )
        .agg(stats.mean().alias("centre"), F.sum("n").alias("n"))
    )
    offset = F.col("centre") - start
    radius = _KERNEL_CUTOFF * bandwidth
    first_index = F.greatest(F.floor((offset - radius) / step), F.lit(0)).cast("int")
    last_index = F.least(F.ceil((offset + radius) / step), F.lit(points - 1)).cast(
        "int"
    )
    support_df = kernels_df.withColumn(
        "grid_point", F.explode(F.sequence(first_index, last_index))
    )

    x = start + F.col("grid_point") * step
    gaussian = F.exp(-0.5 * F.pow((x - F.col("centre")) / bandwidth, 2)) / math.sqrt(
        2 * math.pi
    )
    kde = F.sum(gaussian * F.col("n") / F.col("size") / bandwidth)
    return (
        union_by_name(
            support_df, grids_df.select("*", _explode_range(points, "grid_point"))
        )
        .groupBy(*by, "grid_point", x.alias("x"), "bandwidth")
        .agg(F.coalesce(kde, F.lit(0.0)).alias("density"))
    )


def violin_outline(dist: Distribution) -> DataFrame:
    """Return a 100-point violin outline per group, extending two bandwidths past the extremes."""
    return density(dist, points=100, margin=2)


def box_plot_stats(dist: Distribution) -> DataFrame:
    """Compute each group's quartiles, whiskers (within 1.5 IQR) and outlier counts."""
    quartiles_df = dist.summarise(
        n_values=stats.count(),
        q1=stats.quantile(25),
        q2=stats.median(),
        q3=stats.quantile(75),
    )
    fence_offset = WHISKER_IQR_MULTIPLIER * (F.col("q3") - F.col("q1"))
    is_below = F.col("value") < F.col("q1") - fence_offset
    is_above = F.col("value") > F.col("q3") + fence_offset
    inlier_value = F.when(~is_below & ~is_above, F.col("value"))
    return (
        dist.beside(quartiles_df)
        .groupBy(*quartiles_df.columns)
        .agg(
            F.min(inlier_value).alias("whisker_low"),
            F.max(inlier_value).alias("whisker_high"),
            F.sum(F.when(is_below, F.col("n")).otherwise(0)).alias("n_below"),
            F.sum(F.when(is_above, F.col("n")).otherwise(0)).alias("n_above"),
        )
    )


def box_plot_stats_by_age_group(
    df: DataFrame, value_column: str, age_column: str
) -> DataFrame:
    """Compute box plot statistics per age group, with `group_order` as the display order."""
    age_groups_df = df.withColumn("group_order", age_group_order(F.col(age_column)))
    stats_df = box_plot_stats(
        Distribution.of(
            age_groups_df.dropna(subset="group_order"), value_column, ["group_order"]
        )
    )
    return stats_df.select(age_group_name(F.col("group_order")).alias("age_group"), "*")
