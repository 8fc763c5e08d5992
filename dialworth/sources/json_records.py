"""Parse and serialize flat JSON records, and validate their required keys."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dialworth.functions.columns import col, cols
from dialworth.operators.shape import compute_once

# Error messages returned to callers for invalid records.
NO_JSON = "Missing JSON data."
MISSING_KEYS_PREFIX = "Missing data for: "

_STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}
# Captures the text before the next unquoted number, then the number if it is a complete value.
_NEXT_NUMBER = (
    r'\G((?:[^"0-9-]++|"(?:[^"\\]++|\\.)*+")*+)'
    r"(-?+(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?+[0-9]++)?+)(?=\s*+[,\]}])"
)


def parse_json_object(body: Column) -> Column:
    """Parse a JSON object's top-level entries into a string map, or null if not strictly valid.

    ``from_json`` stops after the first value and would accept ``{} junk``. To reject trailing
    content, the body is parsed as the middle element of an array, between two sentinels derived
    from its hash. Both sentinels stay in position only if the body is exactly one value.

    ``from_json`` also reformats numbers, e.g. ``0.0001`` as ``1.0E-4``. To preserve their format,
    numbers are wrapped in sentinels and quotes, which are stripped after parsing.
    """
    sentinel = F.concat(F.lit("#"), F.hex(F.xxhash64(body)), F.lit(";"))
    # Transforming a single-element array evaluates an expression once, however often it is used.
    return F.transform(
        F.array(sentinel), lambda sentinel: _parse_with_sentinel(body, sentinel)
    )[0]


def _parse_with_sentinel(body: Column, sentinel: Column) -> Column:
    prefix = F.concat(F.lit('"'), sentinel)
    suffix = F.concat(sentinel, F.lit('"'))
    replacement = F.concat(F.lit("$1"), prefix, F.lit("$2"), suffix)
    body = F.regexp_replace(body, F.lit(_NEXT_NUMBER), replacement)
    parts = [
        '{"items":[{"seal":"',
        sentinel,
        '"},',
        body,
        ',{"seal":"',
        sentinel,
        '"}]}',
    ]
    envelope = F.concat(*map(F.lit, parts))
    parsed = F.from_json(
        envelope, "items ARRAY<MAP<STRING, STRING>>, corrupt STRING", _STRICT_JSON
    )

    def strip_sentinels(_: Column, value: Column) -> Column:
        stripped = F.replace(F.replace(F.replace(value, prefix), suffix), sentinel)
        return F.when(value.contains(sentinel), stripped).otherwise(value)

    def extract_entries(result: Column) -> Column:
        items = result["items"]
        is_intact = (F.get(items, 0)["seal"] == sentinel) & (
            F.get(items, 2)["seal"] == sentinel
        )
        entries = F.transform_values(F.get(items, 1), strip_sentinels)
        return F.when(result["corrupt"].isNull() & is_intact, entries)

    return F.transform(F.array(parsed), extract_entries)[0]


def parse_records(
    df: DataFrame, body_col: str, json_keys: Mapping[str, str]
) -> DataFrame:
    """Replace ``body_col`` with one string column per key, plus ``missing_fields`` and ``error``.

    ``json_keys`` maps column names to JSON keys, all of which are required. A key with a null
    value counts as present. Duplicate keys use the last value, and extra keys are ignored. Strings
    are decoded; other values are returned as compact JSON, with numbers in their original format.
    """
    other_cols = [name for name in df.columns if name != body_col]
    entries_df = compute_once(
        df, other_cols, {"_entries": parse_json_object(col(body_col))}
    )
    reversed_df = entries_df.select(
        *cols(other_cols),
        F.when(F.size("_entries") > 0, F.reverse(F.map_keys("_entries"))).alias(
            "_keys"
        ),
        F.reverse(F.map_values("_entries")).alias("_values"),
    )
    values = [
        F.get("_values", F.array_position("_keys", key).cast("int") - 1).alias(name)
        for name, key in json_keys.items()
    ]
    missing_keys = F.array_except(F.lit(list(json_keys.values())), "_keys")
    parsed_df = reversed_df.select(
        *cols(other_cols), *values, missing_keys.alias("missing_fields")
    )
    return parsed_df.withColumn(
        "error",
        F.when(col("missing_fields").isNull(), NO_JSON).when(
            F.size("missing_fields") > 0,
            F.concat(F.lit(MISSING_KEYS_PREFIX), F.array_join("missing_fields", ", ")),
        ),
    )


def to_json_body(json_keys: Mapping[str, str]) -> Column:
    """Serialize the mapped columns as a JSON object. The inverse of :func:`parse_records`."""
    fields = [col(name).alias(key) for name, key in json_keys.items()]
    return F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})
