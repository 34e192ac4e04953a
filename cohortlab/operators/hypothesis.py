"""Hypothesis tests. Each aggregates its input to per-group moments and returns a single row."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlab.functions.tails import (
    chi_squared_p_value,
    f_p_value,
    t_two_sided_p_value,
)
from cohortlab.operators import distribution as stats
from cohortlab.operators.distribution import Distribution
from cohortlab.workspace import materialise

ALPHA = 0.05


def _with_significance(result_df: DataFrame, p_value: Column) -> DataFrame:
    return result_df.withColumn("p_value", p_value).withColumn(
        "significant", F.col("p_value") < ALPHA
    )


def two_sample_moments(distribution: Distribution) -> DataFrame:
    """Compute a single row of moments for `levene` and `t_test` from values grouped by a 0/1 flag.

    Column names are suffixed with the flag value. `ss` is the sum of squared deviations; `gap` and
    `gap_ss` are the mean and `ss` of the absolute deviations from the group median.
    """
    (flag_col,) = distribution.by
    summary_df = distribution.summarise(
        median=stats.median(), mean=stats.mean(), ss=stats.central_moment_sum(2)
    )
    abs_dev = F.abs(F.col("value") - F.col("median"))
    mean_abs_dev = F.sum(F.col("n") * abs_dev) / F.sum("n")
    # With one distinct value, or two equally frequent ones, all absolute deviations are equal.
    # Detect this from the counts so that rounding error cannot make `gap_ss` non-zero.
    is_equidistant = (F.count("*") <= 2) & (F.min("n") == F.max("n"))
    abs_dev_ss = (
        F.sum(F.col("n") * abs_dev * abs_dev) - F.sum("n") * mean_abs_dev * mean_abs_dev
    )
    group_stats_df = (
        distribution.beside(summary_df)
        .groupBy(flag_col, "mean", "ss")
        .agg(
            F.sum("n").alias("n"),
            mean_abs_dev.alias("gap"),
            F.when(is_equidistant, 0.0)
            .otherwise(F.greatest(abs_dev_ss, F.lit(0.0)))
            .alias("gap_ss"),
        )
    )
    wide_df = group_stats_df.agg(
        *[
            F.max(F.when(F.col(flag_col) == group, F.col(moment))).alias(
                f"{moment}{group}"
            )
            for moment in ("n", "mean", "ss", "gap", "gap_ss")
            for group in (0, 1)
        ]
    )
    return materialise(wide_df.fillna({"n0": 0, "n1": 0}))


def _with_levene(moments_df: DataFrame) -> DataFrame:
    statistic = F.expr(
        """if(least(n0, n1) < 2, null, try_divide(
            (n0 + n1 - 2) * pow(gap1 - gap0, 2) / (1 / n0 + 1 / n1), gap_ss0 + gap_ss1))"""
    )
    return (
        moments_df.withColumn("statistic", statistic)
        .withColumn(
            "p_value", f_p_value(F.col("statistic"), F.lit(1), F.expr("n0 + n1 - 2"))
        )
        .withColumn("equal_variance", F.col("p_value") > ALPHA)
    )


def levene(moments_df: DataFrame) -> DataFrame:
    """Run Levene's median-centred test for equal variances on `two_sample_moments` output."""
    return _with_levene(moments_df).selectExpr(
        "n1 as n_self_made",
        "n0 as n_inherited",
        "statistic",
        "p_value",
        "equal_variance",
    )


def t_test(moments_df: DataFrame) -> DataFrame:
    """Run a two-sample t-test: pooled if Levene's test indicates equal variances, else Welch's."""
    squared_se_df = _with_levene(moments_df).selectExpr(
        "*",
        "equal_variance is true as pooled",
        "least(n0, n1) >= 2 and ss0 + ss1 > 0 as defined",
        "try_divide(try_divide(ss0, n0 - 1), n0) as error0",
        "try_divide(try_divide(ss1, n1 - 1), n1) as error1",
    )
    squared_se = (
        "if(pooled, (ss0 + ss1) / (n0 + n1 - 2) * (1 / n0 + 1 / n1), error0 + error1)"
    )
    welch_dof = "pow(error0 + error1, 2) / (pow(error0, 2) / (n0 - 1) + pow(error1, 2) / (n1 - 1))"
    result_df = squared_se_df.selectExpr(
        "mean1 as mean_self_made",
        "mean0 as mean_inherited",
        "if(pooled, 'pooled', 'welch') as method",
        f"if(defined, (mean1 - mean0) / sqrt({squared_se}), null) as statistic",
        f"if(defined, if(pooled, n0 + n1 - 2, {welch_dof}), null) as dof",
    )
    return _with_significance(
        result_df, t_two_sided_p_value(F.col("statistic"), F.col("dof"))
    )


def anova(
    df: DataFrame, value_col: str, group_col: str, max_groups: int = 8
) -> DataFrame:
    """Run a one-way ANOVA on the `max_groups` largest groups, breaking ties by ascending name."""
    has_variance = F.min(value_col) < F.max(value_col)
    group_stats_df = (
        df.dropna(subset=[group_col, value_col])
        .groupBy(group_col)
        .agg(
            F.count("*").alias("n"),
            F.avg(value_col).alias("mean"),
            F.when(has_variance, F.var_pop(value_col) * F.count("*"))
            .otherwise(0.0)
            .alias("ss"),
        )
        .orderBy(F.desc("n"), group_col)
        .limit(max_groups)
    )
    global_window = Window.partitionBy()
    grand_mean = F.sum(F.col("n") * F.col("mean")).over(global_window) / F.sum(
        "n"
    ).over(global_window)
    sums_df = group_stats_df.withColumn("effect", F.col("mean") - grand_mean).agg(
        F.count("*").cast("int").alias("n_groups"),
        stats.count().alias("n_people"),
        F.sum(F.col("n") * F.pow("effect", 2)).alias("between"),
        F.sum("ss").alias("within"),
    )
    dofs = F.col("n_groups") - 1, F.col("n_people") - F.col("n_groups")
    f_statistic = F.try_divide(
        F.try_divide("between", dofs[0]), F.try_divide("within", dofs[1])
    )
    result_df = sums_df.select("n_groups", "n_people", f_statistic.alias("statistic"))
    return _with_significance(result_df, f_p_value(F.col("statistic"), *dofs))


def chi_squared(crosstab_df: DataFrame) -> DataFrame:
    """Run a chi-squared test of independence on an `origin_crosstab`.

    Yates' correction is applied to 2x2 tables.
    """
    origins = ("inherited", "self_made")

    def compute_statistic(correction: float) -> Column:
        def cell_contribution(origin: str) -> Column:
            expected = F.col(f"expected_{origin}")
            deviation = F.greatest(
                F.abs(F.col(f"n_{origin}") - expected) - correction, F.lit(0.0)
            )
            return F.try_divide(deviation * deviation, expected)

        return F.sum(sum(map(cell_contribution, origins)))

    has_both_origins = F.least(*[F.sum(f"n_{origin}") for origin in origins]) > 0
    dof = F.when(has_both_origins, F.count("*") - 1).otherwise(0)
    statistic = (
        F.when(dof == 0, 0.0)
        .when(dof == 1, compute_statistic(0.5))
        .otherwise(compute_statistic(0))
    )
    result_df = crosstab_df.agg(
        F.coalesce(F.sum(F.col("n_inherited") + F.col("n_self_made")), F.lit(0)).alias(
            "n_people"
        ),
        dof.cast("int").alias("dof"),
        statistic.alias("statistic"),
    )
    p_value = chi_squared_p_value(F.col("statistic"), F.col("dof"))
    return _with_significance(
        result_df, F.when(F.col("dof") == 0, 1.0).otherwise(p_value)
    )
