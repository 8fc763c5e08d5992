"""User input validation: blank fields, unparseable numbers, numeric limits and allowed values."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dialworth.functions.columns import col, cols, count_true, first_match
from dialworth.functions.numbers import off_step, parse_decimal
from dialworth.operators.joins import LookupTable, lookup_join
from dialworth.operators.shape import (
    explode_records,
    compute_once,
    non_finite_to_null,
    require_columns,
    unpivot_text,
)


def is_blank(text: Column) -> Column:
    """Check whether the text is null or empty. Whitespace and "0" are not blank."""
    return text.isNull() | (text == "")


def first_blank(fields: Sequence[str]) -> Column:
    """Return the name of the first blank field, or null if all are populated."""
    return first_match((is_blank(col(name)), name) for name in fields)


def check_blank(df: DataFrame, fields: Sequence[str], keep: Sequence[str]) -> DataFrame:
    """Return the ``keep`` columns, ``first_blank`` and ``n_blank`` for rows with a blank field."""
    require_columns(df, fields)
    return df.select(
        *cols(keep),
        first_blank(fields).alias("first_blank"),
        count_true(is_blank(text) for text in cols(fields)).alias("n_blank"),
    ).filter("n_blank > 0")


def coerce_numbers(df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Parse string fields as doubles. Failures become null and are counted in ``n_unreadable``."""
    require_columns(df, fields)
    parse_exprs = {name: parse_decimal(col(name)) for name in fields}
    n_blank = count_true(is_blank(text) for text in cols(fields))
    passthrough_columns = [name for name in df.columns if name not in parse_exprs]
    n_null = count_true(number.isNull() for number in cols(fields))
    return compute_once(
        df, passthrough_columns, {**parse_exprs, "_n_blank": n_blank}
    ).select(*cols(df.columns), (n_null - col("_n_blank")).alias("n_unreadable"))


@dataclass(frozen=True)
class NumberLimits:
    """Numeric field constraints: inclusive bounds, steps from ``low``, or allowed values."""

    low: float | None = None
    high: float | None = None
    step: float | None = None
    choices: tuple[float, ...] | None = None

    def problem(self, value: Column) -> Column:
        """Return the first failed check's error code, or null if the value is valid or missing."""
        checks = []
        if self.choices is not None:
            checks.append((~value.isin(*self.choices), "not_offered"))
        if self.low is not None:
            checks.append((value < self.low, "below_min"))
        if self.high is not None:
            checks.append((value > self.high, "above_max"))
        if self.step is not None:
            checks.append((off_step(value, self.step, self.low or 0.0), "off_step"))
        return first_match(checks).cast("string")


def check_limits(
    df: DataFrame, limits: Mapping[str, NumberLimits], keep: Sequence[str]
) -> DataFrame:
    """Return one row per value that violates its field's limits.

    The output has the ``keep`` columns, ``field_name``, ``field_value`` and ``problem``.
    """
    require_columns(df, limits)
    violation_exprs = {
        name: {
            "field_value": col(name).cast("double"),
            "problem": limit.problem(non_finite_to_null(df, name)),
        }
        for name, limit in limits.items()
    }
    return df.select(
        *cols(keep), explode_records(violation_exprs, "field_name")
    ).filter("problem IS NOT NULL")


def unpivot_fields(
    df: DataFrame, fields: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot text fields to ``keep``, ``field_name`` and ``field_value``, dropping null values."""
    unpivoted_df = unpivot_text(df, fields, keep).filter("value IS NOT NULL")
    return unpivoted_df.toDF(*keep, "field_name", "field_value")


def check_options(
    df: DataFrame, fields: Sequence[str], options_df: DataFrame, keep: Sequence[str]
) -> DataFrame:
    """Return :func:`unpivot_fields` rows not in ``options_df`` (``field_name, option_text``)."""
    lookup = LookupTable.measured(
        options_df.selectExpr("field_name", "option_text AS field_value")
    )
    return lookup_join(
        unpivot_fields(df, fields, keep), lookup, lookup.rows.columns, "left_anti"
    )


def validate_form(
    df: DataFrame,
    text_fields: Sequence[str],
    options_df: DataFrame,
    limits: Mapping[str, NumberLimits],
    keep: Sequence[str],
) -> DataFrame:
    """Run all checks on raw string fields and return ``keep``, ``field_name`` and ``warning``.

    Each invalid field gets the first applicable warning: "blank", then "not_offered" (text
    fields) or "unreadable" (numeric fields), then a limit violation.
    """
    unpivoted_df = unpivot_text(df, [*text_fields, *limits], keep).toDF(
        *keep, "field_name", "option_text"
    )
    text = col("option_text")
    allowed_df = options_df.filter(
        col("field_name").isin(*text_fields) & ~is_blank(text)
    )
    allowed_df = allowed_df.select("field_name", "option_text")
    unmatched_df = lookup_join(
        unpivoted_df, LookupTable.measured(allowed_df), allowed_df.columns, "left_anti"
    )

    limit_violation = first_match(
        (col("field_name") == name, limit.problem(col("number")))
        for name, limit in limits.items()
    )
    warning = (
        F.when(is_blank(text), "blank")
        .when(col("field_name").isin(*text_fields), "not_offered")
        .when(col("number").isNull(), "unreadable")
        .otherwise(limit_violation)
    )
    return (
        compute_once(
            unmatched_df, unmatched_df.columns, {"number": parse_decimal(text)}
        )
        .select(*cols(keep), "field_name", warning.alias("warning"))
        .filter("warning IS NOT NULL")
    )


def reconcile_options(
    df: DataFrame, fields: Sequence[str], options_df: DataFrame, forms: Sequence[str]
) -> DataFrame:
    """Reconcile values in the data with the options of several forms (``options_df.form_name``).

    Return one row per field and value in either source, with ``n_rows`` and ``in_<form>`` flags.
    """
    values_df = unpivot_fields(df, fields).selectExpr(
        "field_name", "field_value AS option_text", "CAST(NULL AS STRING) AS form_name"
    )
    form_options_df = options_df.filter(
        col("form_name").isin(*forms) & col("field_name").isin(*fields)
    )
    return (
        values_df.unionByName(form_options_df.select(values_df.columns))
        .groupBy("field_name", "option_text")
        .agg(
            F.count_if(col("form_name").isNull()).alias("n_rows"),
            *(
                (F.count_if(col("form_name") == form) > 0).alias(f"in_{form}")
                for form in forms
            ),
        )
    )
