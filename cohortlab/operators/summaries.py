"""Grouped aggregations over the cleaned dataset. Rows with a null group key are excluded."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlab.functions.labels import ORIGINS, format_billions, origin_label
from cohortlab.operators import distribution as stats
from cohortlab.operators.distribution import Distribution
from cohortlab.operators.ordering import top_k
from cohortlab.roles import PEOPLE, ColumnRoles
from cohortlab.workspace import materialise


def top_groups_by_count(df: DataFrame, group_col: str, k: int = 12) -> DataFrame:
    """Return the top `k` groups by row count, breaking ties by ascending group name."""
    counts = (
        df.dropna(subset=group_col)
        .groupBy(group_col)
        .agg(F.count("*").alias("n_people"))
    )
    return top_k(counts, k, F.desc("n_people"), group_col).select(
        group_col, "place", "n_people"
    )


def top_groups_by_median_worth(
    df: DataFrame, group_col: str, worth_col: str, k: int = 15
) -> DataFrame:
    """Return the top `k` groups by median worth, breaking ties by ascending group name."""
    summary = Distribution.of(
        df.dropna(subset=group_col), worth_col, [group_col]
    ).summarise(
        median_worth=stats.median(), mean_worth=stats.mean(), n_people=stats.count()
    )
    top_groups = top_k(summary, k, F.desc("median_worth"), group_col)
    return top_groups.select(
        group_col, "place", "median_worth", "mean_worth", "n_people"
    )


def outcome_rates(
    df: DataFrame, group_col: str, worth_col: str, outcome_col: str
) -> DataFrame:
    """Compute the row count, median worth and self-made percentage per group."""
    return Distribution.of(
        df.dropna(subset=group_col), worth_col, [group_col], sums=[outcome_col]
    ).summarise(
        n_people=stats.count(),
        median_worth=stats.median(),
        self_made_pct=F.round(100 * F.sum(outcome_col) / F.sum("n"), 1),
    )


def worth_by_origin(worth_dist: Distribution) -> DataFrame:
    """Compute the row count, mean worth and median worth per origin (self-made or inherited)."""
    (outcome_col,) = worth_dist.by
    return worth_dist.summarise(
        label=origin_label(F.col(outcome_col)),
        n_people=stats.count(),
        mean_worth=stats.mean(),
        median_worth=stats.median(),
    )


def worth_totals(df: DataFrame, group_col: str, worth_col: str) -> DataFrame:
    """Compute the row count, total worth and median worth per group."""
    return Distribution.of(
        df.dropna(subset=group_col), worth_col, [group_col]
    ).summarise(
        n_people=stats.count(), total_worth=stats.total(), median_worth=stats.median()
    )


def map_layer(
    df: DataFrame, countries: DataFrame, country_col: str, worth_billions_col: str
) -> DataFrame:
    """Compute the row count and total worth per country, inner-joined to the ISO3 code lookup."""
    totals = df.groupBy(F.col(country_col).alias("country")).agg(
        F.count("*").alias("n_people"),
        F.sum(worth_billions_col).alias("total_worth_billions"),
    )
    matched_df = totals.join(countries, "country")
    return matched_df.select("country", "iso3", "n_people", "total_worth_billions")


def origin_crosstab(df: DataFrame, group_col: str, outcome_col: str) -> DataFrame:
    """Build a group-by-origin contingency table, with expected counts under independence."""
    observed = materialise(
        df.dropna(subset=group_col)
        .groupBy(group_col)
        .agg(
            F.count_if(F.col(outcome_col) == 0).alias("n_inherited"),
            F.count_if(F.col(outcome_col) == 1).alias("n_self_made"),
        )
    )
    totals_row = observed.agg(F.sum("n_inherited"), F.sum("n_self_made")).first()
    totals = [float(n or 0) for n in totals_row]
    group_size = F.col("n_inherited") + F.col("n_self_made")
    expected = [
        F.try_divide(group_size * total, F.lit(sum(totals))) for total in totals
    ]
    return observed.withColumns(
        {"expected_inherited": expected[0], "expected_self_made": expected[1]}
    )


def origin_hierarchy(df: DataFrame, group_col: str, outcome_col: str) -> DataFrame:
    """Build the nodes of a two-level sunburst chart: groups, then origins within each group."""
    crosstab = origin_crosstab(df, group_col, outcome_col)
    group_size = F.col("n_inherited") + F.col("n_self_made")
    nodes = [
        ("All", 1, group_size, F.col("everyone")),
        (ORIGINS[0], 2, F.col("n_inherited"), group_size),
        (ORIGINS[1], 2, F.col("n_self_made"), group_size),
    ]
    node_structs = [
        F.struct(
            F.lit(label).alias("label"),
            F.lit(depth).alias("depth"),
            n_people.alias("n_people"),
            F.try_divide(n_people, parent_size).alias("share_of_parent"),
        )
        for label, depth, n_people, parent_size in nodes
    ]
    return (
        crosstab.withColumn("everyone", crosstab.agg(F.sum(group_size)).scalar())
        .select(group_col, F.inline(F.array(*node_structs)))
        .filter("n_people > 0")
    )


def leaderboard(df: DataFrame, k: int = 10, roles: ColumnRoles = PEOPLE) -> DataFrame:
    """Format the top `k` people by worth (given in billions), breaking ties by ascending ID."""
    return top_k(df, k, F.desc(roles.worth), roles.id).select(
        "place",
        roles.id,
        roles.name,
        format_billions(F.col(roles.worth)).alias("net_worth"),
        roles.category,
        roles.country,
        F.when(F.col(roles.outcome) == 1, "Yes").otherwise("No").alias(roles.outcome),
        roles.age,
    )
