"""Helpers for building column expressions."""

import math
import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def col(name: str) -> Column:
    """Reference a column by its exact name, even if it contains dots, spaces or backticks."""
    return F.expr("`" + name.replace("`", "``") + "`")


def cols(names: Iterable[str]) -> list[Column]:
    return [col(name) for name in names]


def finite(value: Column) -> Column:
    """Replace NaN and infinite values with null (Spark sorts NaN above infinity)."""
    return F.when(F.abs(value) < math.inf, value)


def total(terms: Iterable[Column]) -> Column:
    """Return the row-wise sum of the expressions."""
    return reduce(operator.add, terms, F.lit(0))


def count_true(conditions: Iterable[Column]) -> Column:
    """Count the true conditions in each row, treating null as false."""
    return total(F.when(condition, 1).otherwise(0) for condition in conditions)


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.and_, conditions, F.lit(True))


def first_match(cases: Iterable[tuple[Column, object]]) -> Column:
    """Build a CASE WHEN expression from ``(condition, result)`` pairs, defaulting to null."""
    expr = None
    for condition, result in cases:
        expr = (
            F.when(condition, result) if expr is None else expr.when(condition, result)
        )
    return F.lit(None) if expr is None else expr


def select_elements(array_column: str, indices: Iterable[int]) -> Column:
    """Return a new array of the array column's elements at the given indices."""
    return F.expr(
        f"array({', '.join(f'`{array_column}`[{index}]' for index in indices)})"
    )


def double_array(values: Iterable[float]) -> Column:
    """Build a constant array of finite doubles, sent to the JVM in one call regardless of size."""
    serialized = ",".join(repr(float(value)) for value in values)
    return (F.split(F.lit(serialized), ",") if serialized else F.array()).cast(
        "array<double>"
    )
