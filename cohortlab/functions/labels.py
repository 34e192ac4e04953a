"""Display labels, binning and number formatting."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Wealth origin labels, indexed by the self_made flag.
ORIGINS = ("Inherited", "Self-Made")

# Age groups as (label, inclusive lower bound, exclusive upper bound).
AGE_GROUPS = (
    ("<40", 0, 40),
    ("40-54", 40, 55),
    ("55-64", 55, 65),
    ("65-79", 65, 80),
    ("80+", 80, 120),
)

# Wealth segment display names, indexed by segment number.
SEGMENT_NAMES = (
    "Emerging Wealth",
    "Mid-Tier Magnate",
    "Upper Echelon",
    "Ultra-High Net Worth",
    "Mega Billionaire",
    "Centibillionaire",
)


def origin_label(self_made: Column) -> Column:
    """Map 1 to 'Self-Made' and 0 to 'Inherited'."""
    return F.get(F.lit(list(ORIGINS)), self_made)


def age_group_order(age: Column) -> Column:
    """Return the 1-based age group index, or null if the age is out of range."""
    return F.coalesce(
        *[
            F.when((age >= lower) & (age < upper), group_index)
            for group_index, (_, lower, upper) in enumerate(AGE_GROUPS, start=1)
        ]
    )


def age_group_name(group_index: Column) -> Column:
    """Return the label for a 1-based age group index."""
    return F.get(F.lit([name for name, _, _ in AGE_GROUPS]), group_index - 1)


def probability_band(probability: Column) -> Column:
    """Bin a probability as 'high' (>= 0.6), 'medium' (>= 0.35) or otherwise 'low'."""
    return (
        F.when(probability >= 0.6, "high")
        .when(probability >= 0.35, "medium")
        .otherwise("low")
    )


def segment_name(segment: Column) -> Column:
    """Return the segment's display name, falling back to a numbered label."""
    fallback_name = F.concat(F.lit("Wealth Segment "), segment.cast("string"))
    return F.coalesce(F.get(F.lit(list(SEGMENT_NAMES)), segment), fallback_name)


def format_billions(billions: Column) -> Column:
    """Format an amount in billions, e.g. 150.25 as '$150.3B'."""
    return F.when(billions.isNotNull(), F.format_string("$%.1fB", F.round(billions, 1)))


def format_percent(percent: Column) -> Column:
    """Format a percentage, e.g. 68.55 as '68.6%'."""
    return F.when(percent.isNotNull(), F.format_string("%.1f%%", F.round(percent, 1)))
