"""Range filters and data quality rules."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dialworth.functions.columns import col, cols, finite, first_match, total
from dialworth.operators.shape import (
    explode_records,
    normalize_missing_values,
    require_columns,
)

_CLOSED_ENDS = ("both", "left", "right", "neither")


def in_range(
    value: Column,
    low: float | None = None,
    high: float | None = None,
    closed: str = "both",
) -> Column:
    """Check whether the value is within the bounds. ``closed`` sets which bounds are inclusive."""
    if closed not in _CLOSED_ENDS:
        raise ValueError(
            f"closed must be one of {', '.join(_CLOSED_ENDS)}, not {closed!r}"
        )
    condition = F.lit(True)
    if low is not None:
        condition &= value >= low if closed in ("both", "left") else value > low
    if high is not None:
        condition &= value <= high if closed in ("both", "right") else value < high
    return condition


def filter_range(
    df: DataFrame,
    column: str,
    low: float | None = None,
    high: float | None = None,
    closed: str = "both",
) -> DataFrame:
    """Keep rows with a finite value within the bounds. The bounds support predicate pushdown."""
    require_columns(df, [column])
    return df.filter(
        in_range(col(column), low, high, closed) & finite(col(column)).isNotNull()
    )


@dataclass(frozen=True)
class RangeRule:
    """An inclusive range constraint on ``column`` where ``group_column`` equals ``group``."""

    name: str
    group_column: str
    group: object
    column: str
    low: float | None = None
    high: float | None = None

    def broken(self) -> Column:
        """Check whether a row violates the rule. A missing group or value gives false, not null."""
        out_of_range = ~in_range(finite(col(self.column)), self.low, self.high)
        return F.coalesce(
            (col(self.group_column) == self.group) & out_of_range, F.lit(False)
        )


def first_violated_rule(rules: Sequence[RangeRule]) -> Column:
    """Return the name of the first rule the row violates, or null if it passes all rules."""
    return first_match((rule.broken(), rule.name) for rule in rules).cast("string")


def find_rule_violations(
    df: DataFrame, rules: Sequence[RangeRule], keep: Sequence[str]
) -> DataFrame:
    """Return one row per violation: the ``keep`` columns, ``rule_name`` and ``measured_value``."""
    violation_exprs = {
        rule.name: {
            "measured_value": F.when(rule.broken(), col(rule.column).cast("double"))
        }
        for rule in rules
    }
    return (
        df.filter(first_violated_rule(rules).isNotNull())
        .select(*cols(keep), explode_records(violation_exprs, "rule_name"))
        .filter("measured_value IS NOT NULL")
    )


def drop_violations(df: DataFrame, rules: Sequence[RangeRule]) -> DataFrame:
    """Drop rows that violate any rule, and replace NaN and infinite values with null."""
    return normalize_missing_values(df.filter(first_violated_rule(rules).isNull()))


def rule_funnel(df: DataFrame, rules: Sequence[RangeRule]) -> DataFrame:
    """Report the input, removed and remaining row counts as each rule is applied in order."""
    rule_names = [rule.name for rule in rules]
    counts_df = df.select(first_violated_rule(rules).alias("rule")).agg(
        F.count("*").alias("_rows"),
        *(F.count_if(col("rule") == name).alias(name) for name in rule_names),
    )
    steps = {
        name: {
            "step_no": index + 1,
            "n_before": col("_rows") - total(cols(rule_names[:index])),
            "n_removed": col(name),
        }
        for index, name in enumerate(rule_names)
    }
    return counts_df.select(explode_records(steps, "rule_name")).selectExpr(
        "step_no",
        "rule_name",
        "n_before",
        "n_removed",
        "n_before - n_removed AS n_after",
    )
