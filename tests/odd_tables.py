"""Small test tables of edge-case rows. All data, including the malformed text, is synthetic."""

import csv
import io
import json
import math
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from dialworth.schemas import (
    FEATURE_LABELS,
    FEATURES,
    MEASURES,
    TABLE_SCHEMAS,
    TEXT_FEATURES,
)

START = datetime(2026, 1, 1, tzinfo=UTC)
HEADER = ",".join([*FEATURE_LABELS.values(), "Price (USD)"])
BRAND_PRICES = {
    "Alba": 90,
    "alba": 400,
    "Ré Mi": 2000,
    "Re\N{COMBINING ACUTE ACCENT}\N{NO-BREAK SPACE}Mi": 7000,
    "𝒵ed (1)": 30000,
}

_TEXTS = ["Red", "Red", "Blue", "red ", "", "None", 'a,"b"', "100% +", "～", "😀", None]
_MISSING_VALUES = [None, math.nan, math.inf, -math.inf]
_NUMBER_TEXTS = ["42", " 4.2e1 ", "+.5", "7.", "0", "-3"]
_NUMBER_TEXTS += ["", " ", "42d", "41,5", "1e999", "４２", None]


def make_watch(**overrides) -> dict:
    """Return the features of a typical valid watch, with optional overrides."""
    measures = dict(zip(MEASURES, [40.0, 50.0, 2.0, 90.0]))
    defaults = (
        dict.fromkeys(FEATURES, "Red") | measures | {"brand": "Alba", "gender": "Male"}
    )
    return defaults | overrides


def request_body(**overrides) -> str:
    return json.dumps(
        {FEATURE_LABELS[name]: value for name, value in make_watch(**overrides).items()}
    )


def csv_line(values: dict, quoting: int = csv.QUOTE_MINIMAL) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting, lineterminator="").writerow(values.values())
    return buffer.getvalue()


def make_edge_case_watch(rng: random.Random) -> dict:
    def sample_number(*choices):
        return (
            rng.choice(_MISSING_VALUES)
            if rng.random() < 0.15
            else float(rng.choice(choices))
        )

    return make_watch(
        **{name: rng.choice(_TEXTS) for name in TEXT_FEATURES}
        | {
            "brand": rng.choice([*BRAND_PRICES, "Alba", "Alba", "Unpriced", None]),
            "gender": rng.choice(["Female", "Male", "Male", "Unisex", "male", None]),
            "case_material": rng.choice(["Steel", "Steel", "Alloy", "", None]),
            "case_diameter": sample_number(
                27.9, 35.9, 36, 38, 38.25, 40, 40, 40.1, 44, 50, 50.1, 700
            ),
            "water_resistance": sample_number(0, 3, 50, 50, 200, 7),
            "warranty_years": sample_number(2),
            "weight_g": sample_number(
                19, 20, 46.7, 80, 80, 95.5, 120, 150, 151, 250, 501
            ),
        }
    )


def make_edge_case_listing(rng: random.Random) -> dict:
    features = make_edge_case_watch(rng)
    price = round(BRAND_PRICES.get(features["brand"], 1000) * rng.uniform(0.8, 1.2), 2)
    if rng.random() < 0.25:
        price = rng.choice(
            [*_MISSING_VALUES, -1.0, -0.5, 0.0, 0.125, 500.0, 2500.0, 10000.0]
        )
    return features | {"price_usd": None if features["brand"] == "Unpriced" else price}


def _make_lines(rng: random.Random) -> list[tuple]:
    valid_line = csv_line(
        make_watch(case_diameter=40, water_resistance=" 5", price_usd=99)
    )
    malformed = [
        "",
        None,
        " ",
        ",",
        '"',
        '"a"b,c',
        'a"b,"NA",""',
        HEADER,
        valid_line + ",",
        valid_line + ',"x',
    ]
    files = {
        "plain.csv": [
            HEADER,
            *(csv_line(make_edge_case_listing(rng)) for _ in range(150)),
        ],
        "quoted.csv": [
            HEADER,
            *(csv_line(make_edge_case_listing(rng), csv.QUOTE_ALL) for _ in range(50)),
        ],
        "broken.csv": ['"Brand,Model', *malformed, valid_line.replace("99", "9" * 19)],
        "whole.csv": ['"Bra""nd",,NA', valid_line, valid_line],
        "empty.csv": [HEADER],
    }
    lines = [
        (name, *line)
        for name, texts in files.items()
        for line in enumerate(texts, start=1)
    ]
    return [
        *lines,
        ("whole.csv", 1, "a,second,header"),
        ("headless.csv", 7, valid_line),
    ]


def _make_requests(rng: random.Random) -> list[tuple]:
    bodies = [
        None,
        "",
        "{}",
        "[]",
        "7",
        "null",
        '{"Brand": null}',
        '{"watch": {"Brand": "x"}}',
    ]
    valid = request_body()
    bodies += [
        valid[:-1],
        valid + " x",
        f"{valid},{valid}",
        f"[{valid}]",
        valid.replace('"', "'"),
    ]
    bodies += [
        f"\n{valid}\n",
        valid[:-1] + ', "Brand": "Last", "Extra": [1]}',
        valid.lower(),
    ]
    for value in [*_NUMBER_TEXTS, 12, True, [1, 2], {"about": 4}]:
        bodies.append(
            request_body(model=value, weight_g=value, origin=rng.choice(_TEXTS))
        )
    rows = [
        (n, START + timedelta(minutes=17 * n), body) for n, body in enumerate(bodies)
    ]
    return rows + rows[::3] + rows[-1:] * 20


def _with_ids(rows: list) -> list[tuple]:
    return [(7 * index - 40, *row) for index, row in enumerate(rows)]


def write_table(path: Path, name: str, rows: list[tuple]) -> None:
    schema = to_arrow_schema(TABLE_SCHEMAS[name])
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write_all(folder: Path) -> str:
    rng = random.Random(7)
    forms = [
        [
            START,
            *rng.choices(_TEXTS + ["Red"] * 40, k=13),
            *rng.choices(_NUMBER_TEXTS, k=4),
        ]
        for _ in range(60)
    ]
    options = [
        (form, field, text)
        for form in ("app", "web", "kiosk")
        for field in (*TEXT_FEATURES[1:], "weight_g")
        for text in rng.choices([*_TEXTS[:-1], "42d"], k=5)
    ]
    brands = [
        ("Alba", "a"),
        ("Ré Mi", "a"),
        ("Alba", "a"),
        ("Alba", "b"),
        ("𝒵ed (1)", "b"),
    ]
    brands += [("No \t Listings!", "c"), ("alba", None), ("alba", "unknown")]
    tables = {
        "listings": _with_ids(
            [make_edge_case_listing(rng).values() for _ in range(400)]
        ),
        "listing_lines": _with_ids(_make_lines(rng)),
        "price_requests": _make_requests(rng),
        "web_forms": _with_ids(forms),
        "app_entries": _with_ids(
            [(START, *make_edge_case_watch(rng).values()) for _ in range(60)]
        ),
        "form_options": _with_ids(options),
        "brand_catalog": _with_ids(
            [(*brand, "Outdated", None, "") for brand in brands]
        )[::-1],
        "brand_categories": [
            (key, index, key.upper(), None) for index, key in enumerate("dcba")
        ],
    }
    for name, rows in tables.items():
        write_table(folder / f"{name}.parquet", name, rows)
    return str(folder)
