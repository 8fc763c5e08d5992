"""Aggregate expressions that stay exact on constant columns.

Merging partial moments introduces floating-point error, so a constant column can have a standard
deviation of 1e-17, making later divisions unstable. These versions compare min and max first.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def has_multiple_values(value: Column) -> Column:
    """Return whether there are at least two distinct values, or null if there are no values."""
    return F.min(value) < F.max(value)


def mean(value: Column) -> Column:
    return (
        F.when(has_multiple_values(value), F.avg(value))
        .otherwise(F.min(value))
        .cast("double")
    )


def sample_stddev(value: Column) -> Column:
    """Return the sample standard deviation (divisor n - 1), or null for fewer than two values."""
    return F.when(has_multiple_values(value), F.stddev_samp(value)).when(
        F.count(value) > 1, 0.0
    )


def sample_skewness(value: Column) -> Column:
    """Return bias-corrected skewness; null for fewer than three values, 0 if all are equal."""
    n = F.count(value).cast("double")
    corrected = F.try_divide(F.skewness(value) * F.sqrt(n * (n - 1)), n - 2)
    return F.when(n >= 3, F.when(has_multiple_values(value), corrected).otherwise(0.0))


def correlation(a: Column, b: Column) -> Column:
    """Return the Pearson correlation over non-null pairs, or null if either column is constant."""
    is_defined = has_multiple_values(F.when(b.isNotNull(), a)) & has_multiple_values(
        F.when(a.isNotNull(), b)
    )
    denominator = F.sqrt(F.regr_sxx(a, b)) * F.sqrt(F.regr_syy(a, b))
    corr = F.try_divide(F.regr_sxy(a, b), denominator)
    return F.when(is_defined, F.when(F.abs(corr) > 1, F.signum(corr)).otherwise(corr))
