"""DuckDB SQL fragments shared across queries.

Rules and thresholds are deliberately duplicated here rather than imported from the presets, so
that comparing a query with its reference SQL also validates the presets.
"""

from collections.abc import Iterable

from dialworth.schemas import FEATURE_LABELS, FEATURES, MEASURES, NUMERIC_COLUMNS, PRICE

VALUE_COLUMNS = (*FEATURES, PRICE)


def render_per_column(
    template: str, columns: Iterable[str], separator: str = ", "
) -> str:
    """Render the template per column, with ``{c}`` as its name and ``{i}`` its 1-based index."""
    return separator.join(
        template.format(c=name, i=i) for i, name in enumerate(columns, start=1)
    )


def unpivot_sql(table: str, columns: Iterable[str], id_columns: str = "") -> str:
    """Build a subquery that unpivots columns into ``column_name, column_pos, value`` rows."""
    projection = "'{c}' AS column_name, {i} AS column_pos, {c} AS value"
    return (
        "("
        + render_per_column(
            f"SELECT {projection}, {id_columns} FROM {table}", columns, " UNION ALL "
        )
        + ")"
    )


def non_finite_to_null_sql(table: str, columns: Iterable[str]) -> str:
    """Build a subquery that replaces NaN and infinite values in ``columns`` with null."""
    return f"(SELECT * REPLACE ({render_per_column('if(isfinite({c}), {c}, NULL) AS {c}', columns)}) FROM {table})"


def decimal(text_expr: str) -> str:
    pattern = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"
    cast_expr = f"TRY_CAST(trim({text_expr}) AS DOUBLE)"
    return f"if(regexp_full_match({text_expr}, '{pattern}') AND isfinite({cast_expr}), {cast_expr}, NULL)"


def group_median_fill_sql(column: str, group_keys: str, predicate: str = "true") -> str:
    """Build an expression that fills nulls with the group median of rows matching ``predicate``."""
    keys_not_null = render_per_column(
        "{c} IS NOT NULL", group_keys.split(", "), " AND "
    )
    median_expr = (
        f"median(if({predicate}, {column}, NULL)) OVER (PARTITION BY {group_keys})"
    )
    return f"coalesce({column}, if({keys_not_null}, {median_expr}, NULL))"


def research_segment(price: str) -> str:
    return f"""CASE WHEN {price} > 10000 THEN 'Premium Luxury' WHEN {price} > 2500 THEN 'Luxury'
                    WHEN {price} > 500 THEN 'Mid' WHEN {price} >= 0 THEN 'Budget' END"""


LISTINGS = non_finite_to_null_sql("listings", NUMERIC_COLUMNS)
ENTRIES = non_finite_to_null_sql("app_entries", MEASURES)
NUMERIC_VALUES = unpivot_sql(LISTINGS, NUMERIC_COLUMNS, "listing_id")

RULES = """(FROM (VALUES
    (1, 'female_diameter', 'Female', 'case_diameter', NULL, 40),
    (2, 'unisex_diameter', 'Unisex', 'case_diameter', 36, 44),
    (3, 'male_diameter', 'Male', 'case_diameter', NULL, 50),
    (4, 'female_weight', 'Female', 'weight_g', 20, 150),
    (5, 'male_weight', 'Male', 'weight_g', 40, 250),
    (6, 'unisex_weight', 'Unisex', 'weight_g', 30, 200)
) AS rules(step_no, rule_name, gender, column_name, low, high))"""

VIOLATIONS = f"""(
    SELECT listing_id, step_no, rule_name, value AS measured_value
    FROM {unpivot_sql(LISTINGS, ["case_diameter", "weight_g"], "listing_id, gender")}
    JOIN {RULES} USING (gender, column_name)
    WHERE value < low OR value > high
)"""

PLAUSIBLE_LISTINGS = f"(FROM {LISTINGS} ANTI JOIN {VIOLATIONS} USING (listing_id))"

SPLIT = "if(('0x' || md5('42:' || listing_id)[:8])::BIGINT / 2 ** 32 < 0.2, 'test', 'train')"

DEFAULT_TEXT_FILLS = """coalesce(additional_feature, 'No') AS additional_feature,
    coalesce(strap_color, 'Unknown') AS strap_color, coalesce(mechanism, 'Unknown') AS mechanism"""

PRICED_LISTINGS = f"""(
    SELECT *, price_usd IS NULL AND price IS NOT NULL AS price_filled,
           ln(if(price > -1, 1 + price, NULL)) AS log_price
    FROM (SELECT *, {group_median_fill_sql("price_usd", "gender, case_material, brand")} AS price
          FROM {PLAUSIBLE_LISTINGS})
)"""

TRAINING_SET = f"""(
    SELECT listing_id, {render_per_column("{c}", FEATURES)}, log_price, price_filled, {SPLIT} AS split
    FROM {PRICED_LISTINGS} WHERE log_price IS NOT NULL
)"""

RESEARCH_TABLE = f"""(
    SELECT * EXCLUDE (price_usd, price) REPLACE (
               {group_median_fill_sql("case_diameter", "gender")} AS case_diameter,
               {group_median_fill_sql("weight_g", "gender, case_material")} AS weight_g,
               {DEFAULT_TEXT_FILLS}),
           {research_segment("price")} AS price_segment
    FROM {PRICED_LISTINGS}
)"""

_REQUEST_TEXTS = ", ".join(
    f"texts[list_position(keys, '{label}')] AS {name}"
    for name, label in FEATURE_LABELS.items()
)

# Deduplicated requests with features as text. Lists are reversed to keep the last duplicate key.
REQUESTS = f"""(
    SELECT request_id, sent_at, {_REQUEST_TEXTS},
           if(len(keys) > 0,
              list_filter({list(FEATURE_LABELS.values())}, lambda k: NOT list_contains(keys, k)),
              NULL) AS missing_fields,
           CASE WHEN missing_fields IS NULL THEN 'Missing JSON data.'
                WHEN len(missing_fields) > 0
                THEN 'Missing data for: ' || array_to_string(missing_fields, ', ') END AS error
    FROM (SELECT *, list_reverse(json_keys(body)) AS keys,
                 list_reverse(json_extract_string(body, '$.*')) AS texts
          FROM (SELECT DISTINCT request_id, sent_at,
                       if(json_valid(request_body), request_body, NULL) AS body
                FROM price_requests))
)"""

REQUEST_FEATURES = f"""(
    SELECT * REPLACE ({render_per_column(decimal("{c}") + " AS {c}", MEASURES)})
    FROM {REQUESTS} WHERE error IS NULL
)"""
