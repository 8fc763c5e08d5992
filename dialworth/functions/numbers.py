"""Expressions for parsing, validating and formatting numbers."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from dialworth.functions.columns import finite

_DECIMAL_PATTERN = (
    r"\A *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"
)
_INTEGER_PATTERN = r"\A *+[+-]?[0-9]++ *+\z"
_STEP_TOLERANCE = 1e-6


def parse_decimal(text: Column) -> Column:
    """Parse a finite ASCII decimal as a double, returning null for any other text.

    A plain cast is too lenient: it also accepts ``42d``, ``0x1p3`` and ``Infinity``.
    """
    return F.when(text.rlike(_DECIMAL_PATTERN), finite(text.try_cast("double")))


def parse_whole_number(text: Column) -> Column:
    """Parse a 64-bit integer with no decimal point or exponent, returning null otherwise."""
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast("bigint"))


def off_step(value: Column, step: float, origin: float = 0.0) -> Column:
    """Check if the value is off the grid ``origin + k * step`` beyond floating-point tolerance."""
    steps = (value - origin) / step
    return F.nanvl(F.abs(steps - F.rint(steps)), F.lit(0.0)) > _STEP_TOLERANCE


def format_fixed_point(value: Column, decimal_places: int) -> Column:
    """Format the value with a fixed number of decimal places, rounding half to even."""
    return F.replace(F.format_number(value, decimal_places), F.lit(","))


def dollar_text(amount: Column) -> Column:
    """Format the amount as a currency string, such as ``$1,234.50``."""
    return F.concat(F.lit("$"), F.format_number(amount, 2))
