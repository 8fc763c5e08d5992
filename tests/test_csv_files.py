"""These tests use synthetic CSV files, many of them deliberately malformed."""

import random

import pyarrow as pa
from dialworth.streaming.exports import (
    read_loaded_listings,
    read_quarantined_records,
    start_loading,
)
from tests.comparison import rows
from tests.odd_tables import HEADER, csv_line, make_watch

LISTING = make_watch(price_usd=9.0)
LINE = csv_line(LISTING)
VALUES = tuple(LISTING.values())
REVERSED_COLUMN_LINES = ",".join(reversed(HEADER.split(","))), csv_line(
    dict(reversed(LISTING.items()))
)
NOTE = f'a ""b""\r\n\n{LINE}\r'

FILES = {
    "1 %41.csv": f"\ufeff\r\n{HEADER}\r\n{LINE}\r\r{LINE.replace('Alba', f'"{NOTE}"')}",
    "2.csv": f",brand,{REVERSED_COLUMN_LINES[0]},Brand\rx,y,{REVERSED_COLUMN_LINES[1]},z\rx,y,{REVERSED_COLUMN_LINES[1]},z,\r,,NA\r",
    "3.csv": f'{HEADER}\n{HEADER}\n"a"b"\n{LINE.replace("90.0", "900")}\n"open\n{LINE}\n',
    "4.csv": f"{HEADER.replace('Origin', 'origin')}\n{LINE}\n{LINE}",
    "5.csv": f'"{HEADER}\n{LINE}',
    "6.csv": HEADER,
    "7.csv": "\n\r\n",
    "8.csv": "",
}
PLAUSIBLE_RECORDS = [
    ("1 %41.csv", 1, *VALUES),
    ("1 %41.csv", 2, NOTE.replace('""', '"'), *VALUES[1:]),
    ("2.csv", 1, *VALUES),
    ("2.csv", 3, *[None] * 18),
]
MALFORMED_RECORDS = [
    ("2.csv", 2, "too_many_fields"),
    ("3.csv", 1, "bad_number"),
    ("3.csv", 2, "bad_quoting"),
    ("3.csv", 4, "bad_quoting"),
]


def write_files(directory, files: dict[str, str]) -> str:
    directory.mkdir(exist_ok=True)
    for name, content in files.items():
        (directory / name).write_bytes(content.encode())
    return str(directory)


def reference_split_records(content: str) -> list[str]:
    records, state = [""], "field start"
    for char in content.removeprefix("\ufeff"):
        if state == "quoted":
            state = "closed" if char == '"' else state
        elif char in ",\r\n":
            state = "field start"
        else:
            state = "quoted" if char == '"' and state != "plain" else "plain"
        if char in "\r\n" and state != "quoted":
            records.append("")
        else:
            records[-1] += char
    return [record for record in records if record]


def test_landing_files_are_loaded_once_across_restarts(spark, tmp_path):
    output_dir = str(tmp_path / "out")
    checkpoint_dir = tmp_path / "progress"
    files = list(FILES.items())
    for batch_id in range(2):
        landing_dir = write_files(tmp_path / "inbox", dict(files[batch_id::2]))
        start_loading(
            spark, landing_dir, output_dir, str(checkpoint_dir)
        ).awaitTermination()
        if batch_id == 0:
            # Simulate a crash after the batch is written but before it is committed.
            for commit_file in ("0", ".0.crc"):
                (checkpoint_dir / "commits" / commit_file).unlink()
    assert rows(read_loaded_listings(spark, output_dir)) == PLAUSIBLE_RECORDS
    other_rejects = [
        ("3.csv", 3, "male_weight"),
        ("4.csv", 0, "bad_header"),
        ("5.csv", 0, "bad_header"),
    ]
    quarantined_df = read_quarantined_records(spark, output_dir).select(
        "file_name", "record_no", "reason"
    )
    assert rows(quarantined_df) == sorted(MALFORMED_RECORDS + other_rejects)
