"""Ratios and statistics that return null when undefined, instead of NaN or an error."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# SQL template for the square root of `sample_variance`, with `{}` as the placeholder for the value.
STDDEV_SQL = (
    "CASE WHEN max({}) > min({}) THEN stddev_samp({}) WHEN count({}) > 1 THEN 0D END"
)


def percentage(part: Column, total: Column) -> Column:
    """Return 100 * part / total, unrounded."""
    return F.try_divide(part * 100.0, total)


def rounded_percentage(part: Column, total: Column) -> Column:
    """Return a percentage rounded half up to two decimals using integer arithmetic, so 201 of 20000 is 1.01."""
    return (
        F.call_function("div", part * 20_000 + total, F.nullif(total * 2, F.lit(0)))
        / 100.0
    )


def sample_variance(value: Column) -> Column:
    """Return the sample variance of a group: exactly 0 if all values are equal, null if there are fewer than two.

    `var_samp` alone can return a tiny non-zero variance for a constant such as 100.3 when merging partial aggregates.
    """
    return F.when(F.max(value) > F.min(value), F.var_samp(value)).when(
        F.count(value) > 1, 0.0
    )


def correlation(x: Column, y: Column) -> Column:
    """Return Pearson's r over a group's rows where both values are non-null, or null if either is constant there."""
    x, y = F.when(y.isNotNull(), x), F.when(x.isNotNull(), y)
    return F.try_divide(
        F.covar_samp(x, y), F.sqrt(sample_variance(x)) * F.sqrt(sample_variance(y))
    )


def round_for_ranking(statistic: Column) -> Column:
    """Round a statistic to twelve significant digits for stable ranking.

    The low-order bits of a distributed sum depend on task completion order. Without rounding, a true tie, such as
    between a sensor and its duplicate, would be broken non-deterministically.
    """
    return F.when(
        statistic.isNotNull(), F.format_string("%.11e", statistic).cast("double")
    )


def zero_if_negligible(statistic: Column, tolerance: float = 1e-9) -> Column:
    """Replace values within `tolerance` of zero with 0 to suppress floating-point noise."""
    return F.when(F.abs(statistic) < tolerance, 0.0).otherwise(statistic)
