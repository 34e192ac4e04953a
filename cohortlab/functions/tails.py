"""Upper tail probabilities of the F, t and chi-squared distributions.

The incomplete beta and gamma functions come from Commons Math, which ships with Spark and is
called through the SQL `reflect` function.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_SPECIAL_FUNCTIONS_PACKAGE = "org.apache.commons.math3.special"
MIN_P_VALUE = 1e-300

# Above this many degrees of freedom, the beta function's argument is too close to 1 for double
# precision, and the chi-squared approximation to the F distribution is accurate.
_LIMIT_DOF = 1e9


def _call_special_function(class_name: str, method: str, *args: Column) -> Column:
    double_args = [arg.cast("double") for arg in args]
    result = F.reflect(
        F.lit(f"{_SPECIAL_FUNCTIONS_PACKAGE}.{class_name}"), F.lit(method), *double_args
    )
    p_value = F.when(sum(double_args).isNotNull(), result.cast("double"))
    return F.when(p_value < MIN_P_VALUE, 0.0).otherwise(p_value)


def chi_squared_p_value(statistic: Column, dof: Column) -> Column:
    """Return P(X >= statistic) for a chi-squared X."""
    return _call_special_function("Gamma", "regularizedGammaQ", dof / 2, statistic / 2)


def f_p_value(statistic: Column, dof_between: Column, dof_within: Column) -> Column:
    """Return P(X >= statistic) for an F-distributed X."""
    x = F.try_divide(dof_within, dof_within + dof_between * statistic)
    asymptotic_p = chi_squared_p_value(dof_between * statistic, dof_between)
    exact_p = _call_special_function(
        "Beta", "regularizedBeta", x, dof_within / 2, dof_between / 2
    )
    return F.when(dof_within > _LIMIT_DOF, asymptotic_p).otherwise(exact_p)


def t_two_sided_p_value(statistic: Column, dof: Column) -> Column:
    """Return P(|X| >= |statistic|) for a t-distributed X."""
    return f_p_value(statistic * statistic, F.lit(1), dof)
