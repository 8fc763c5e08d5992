"""Watch column definitions and table schemas."""

from collections.abc import Iterable

from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Feature columns in table order, mapped to the labels used in CSV headers and JSON requests.
FEATURE_LABELS = {
    "brand": "Brand",
    "model": "Model",
    "gender": "Gender",
    "case_diameter": "Case Diameter",
    "water_resistance": "Water Resistance",
    "case_color": "Case Color",
    "glass_shape": "Glass Shape",
    "origin": "Origin",
    "case_material": "Case Material",
    "additional_feature": "Additional Feature",
    "strap_color": "Strap Color",
    "warranty_years": "Warranty (Years)",
    "strap_material": "Strap Material",
    "mechanism": "Mechanism",
    "glass_type": "Glass Type",
    "dial_color": "Dial Color",
    "weight_g": "Weight (g)",
}
FEATURES = tuple(FEATURE_LABELS)
MEASURES = ("case_diameter", "water_resistance", "warranty_years", "weight_g")
TEXT_FEATURES = tuple(name for name in FEATURES if name not in MEASURES)
KEY = "listing_id"
PRICE = "price_usd"
LABEL = "log_price"
NUMERIC_COLUMNS = (*MEASURES, PRICE)
WEB_FORM_FIELDS = (*TEXT_FEATURES, *MEASURES)


def _column_types(columns: Iterable[str]) -> dict[str, DataType]:
    return {
        name: DoubleType() if name in NUMERIC_COLUMNS else StringType()
        for name in columns
    }


def _string_types(*columns: str) -> dict[str, DataType]:
    return dict.fromkeys(columns, StringType())


def _build_schema(**types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


EXPORT_LABELS = FEATURE_LABELS | {PRICE: "Price (USD)"}
EXPORT_SCHEMA = _build_schema(**_column_types(EXPORT_LABELS))

TABLE_SCHEMAS = {
    "listings": _build_schema(
        listing_id=LongType(), **_column_types((*FEATURES, PRICE))
    ),
    "listing_lines": _build_schema(
        line_id=LongType(),
        file_name=StringType(),
        line_no=LongType(),
        line_text=StringType(),
    ),
    "price_requests": _build_schema(
        request_id=LongType(), sent_at=TimestampType(), request_body=StringType()
    ),
    "web_forms": _build_schema(
        submission_id=LongType(),
        submitted_at=TimestampType(),
        **_string_types(*WEB_FORM_FIELDS),
    ),
    "app_entries": _build_schema(
        entry_id=LongType(), entered_at=TimestampType(), **_column_types(FEATURES)
    ),
    "form_options": _build_schema(
        option_id=LongType(), **_string_types("form_name", "field_name", "option_text")
    ),
    "brand_catalog": _build_schema(
        card_id=LongType(),
        **_string_types(
            "brand_name", "category_id", "category_name", "image_path", "story"
        ),
    ),
    "brand_categories": _build_schema(
        category_id=StringType(),
        category_pos=IntegerType(),
        **_string_types("category_name", "description"),
    ),
}
