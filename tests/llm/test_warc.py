"""The archives in these tests are synthetic, and some are intentionally corrupt."""

import base64
import gzip
import hashlib
import random
from itertools import accumulate, pairwise

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from dialworth.llm import queries
from dialworth.llm.warc.members import GZIP_MAGIC, Archive
from dialworth.llm.warc.pages import restore_pages
from dialworth.llm.warc.reader import read_warc
from dialworth.llm.warc.records import format_record
from dialworth.llm.warc.writer import write_warc
from tests.comparison import rows
from tests.llm.corpora import read_rows, with_clashing_columns

PAGE_SCHEMA = "page_id BIGINT, url STRING, html STRING"


def make_gzip_member(block: bytes, level: int = 6) -> bytes:
    return gzip.compress(
        format_record({"WARC-Type": "resource"}, block), level, mtime=0
    )


def digest(html: str | None) -> str:
    return base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode()


RANDOM_BYTES = random.Random(8).randbytes(90_000)
# Uncompressed blocks (level=0) embed false gzip headers, and even whole records, verbatim.
EDGE_CASE_MEMBERS = [
    make_gzip_member(b""),
    make_gzip_member(GZIP_MAGIC * 50 + gzip.compress(b"no record"), level=0),
    make_gzip_member(
        b"".join(make_gzip_member(RANDOM_BYTES[n : n + 900]) for n in range(200)),
        level=0,
    ),
    make_gzip_member(RANDOM_BYTES),
    *(make_gzip_member(b"small %d" % n) for n in range(30)),
    make_gzip_member(make_gzip_member(b"inner"), level=0),
]
CORRUPT_MEMBERS = [
    *EDGE_CASE_MEMBERS[3:9],
    make_gzip_member(RANDOM_BYTES[:5000])[:-300],
    *EDGE_CASE_MEMBERS[9:20],
    b"junk",
    make_gzip_member(b"last"),
]


@pytest.mark.parametrize(
    "parts", [EDGE_CASE_MEMBERS, CORRUPT_MEMBERS], ids=["tricky", "damaged"]
)
@settings(deadline=None, max_examples=60)
@given(data=st.data())
def test_arbitrary_splits_yield_each_member_exactly_once(parts, data):
    content = b"".join(parts)
    starts = [0, *accumulate(map(len, parts))]
    near_boundaries = st.sampled_from(
        [start + step for start in starts[1:-1] for step in (-1, 0, 1)]
    )
    split_offsets = data.draw(
        st.sets(st.integers(0, len(content)) | near_boundaries, max_size=6)
    )
    actual = [
        (member.start, member.end)
        for start, end in pairwise(sorted({0, *split_offsets, len(content)}))
        for member in Archive(pa.BufferReader(content), len(content)).members(
            start, end
        )
    ]
    assert actual == list(pairwise(starts))


def test_reader_reports_corrupt_records_and_continues(spark, tmp_path):
    (tmp_path / "a.warc.gz").write_bytes(
        make_gzip_member(b"one") + b"junk" + make_gzip_member(b"two")[:-2]
    )
    (tmp_path / "b.warc.gz").write_bytes(b"junk" + make_gzip_member(b"three"))
    (tmp_path / "empty.warc.gz").write_bytes(b"")
    records = read_warc(spark, str(tmp_path), split_bytes=30).orderBy("path", "offset")
    assert [(row.record_type, row.payload) for row in records.collect()] == [
        ("resource", b"one"),
        ("damaged", None),
        ("damaged", None),
        ("resource", b"three"),
    ]


def test_edge_case_pages_round_trip(spark, table, tmp_path, either_size):
    payloads = [
        "é\r\n\r\nWARC/1.1",
        None,
        "",
        RANDOM_BYTES.hex() * 9,
        "é\r\n\r\nWARC/1.1",
        "ab",
        "ab",
    ]
    urls = ["http://a.example/ b\r\nWARC-Type: x", None, "", *["http://é.example/"] * 4]
    records = list(zip(range(7), urls, payloads, strict=True))
    pages = with_clashing_columns(
        table(PAGE_SCHEMA, [*records, records[0], (None, None, "no id")])
    )
    folder = tmp_path / "odd name %41 100%"
    archives = write_warc(pages, str(folder), min_revisit_bytes=3)
    assert sum(row.n_records for row in archives.collect()) == 7

    actual = read_warc(spark, str(folder), split_bytes=50_000).collect()
    actual.sort(key=lambda row: int(row.headers["page-id"]))
    assert [row.record_type for row in actual] == ["response"] * 4 + ["revisit"] + [
        "response"
    ] * 2
    assert actual[4].headers["warc-refers-to"] == actual[0].headers["warc-record-id"]
    assert [row.target_uri for row in actual[1:]] == urls[1:]
    for row, html in zip(actual, payloads, strict=True):
        payload = (html or "").encode()
        assert (row.payload_bytes, row.payload_digest) == (len(payload), digest(html))
        assert row.payload == (None if row.record_type == "revisit" else payload)

    decompressed = b"".join(
        gzip.decompress(file.read_bytes()) for file in folder.glob("*.warc.gz")
    )
    assert decompressed.count(b"\r\nWARC-Type: ") == 7
    with pytest.raises(FileExistsError):
        write_warc(pages, str(folder))


def test_empty_table_writes_no_records(spark, table, tmp_path):
    assert rows(write_warc(table(PAGE_SCHEMA, []), str(tmp_path))) == []
    assert read_warc(spark, str(tmp_path)).count() == 0


def test_archived_pages_links_revisits_to_original_responses(
    spark, table, small_folder, tmp_path
):
    pages = [tuple(page.values()) for page in read_rows(small_folder, "pages")]
    pages += [(-1, None, pages[3][2]), (10**12, None, None), (10**12 + 1, None, "")]
    table(PAGE_SCHEMA, pages).write.parquet(str(tmp_path / "pages.parquet"))
    first_id_by_html, expected = {}, []
    for page_id, _, html in sorted(pages):
        original_id = first_id_by_html.setdefault(html or "", page_id)
        type_and_ref = (
            ("response", None) if original_id == page_id else ("revisit", original_id)
        )
        expected.append(
            (page_id, len((html or "").encode()), digest(html), *type_and_ref)
        )
    assert rows(queries.archived_pages(spark, str(tmp_path))) == expected


def test_restores_pages_from_responses_and_revisits(
    spark, table, tmp_path, either_size
):
    bodies = ["<p>é😀</p>", "", None, "long " * 100_000, *["<p>same</p>"] * 40]
    records = [
        (n, f"http://example.org/{n}" if n else None, html)
        for n, html in enumerate(bodies)
    ]
    write_warc(table(PAGE_SCHEMA, records), str(tmp_path / "archives"))
    restored = restore_pages(read_warc(spark, str(tmp_path / "archives")))
    assert rows(restored) == [(n, url, html or "") for n, url, html in records]


def test_third_party_revisits_are_matched_by_digest(spark, tmp_path):
    def make_record(
        kind: str, uri: str, block: bytes = b"", same_as: str | None = None
    ) -> bytes:
        payload_digest = same_as and f"sha1:{digest(same_as)}"
        headers = {
            "WARC-Type": kind,
            "WARC-Target-URI": uri,
            "WARC-Payload-Digest": payload_digest,
        }
        return gzip.compress(format_record(headers, block))

    parts = [
        make_record("request", "a"),
        make_record("response", "a", b"first"),
        make_record("response", "b", b"first"),
        make_record("revisit", "c", same_as="first"),
        b"junk",
        make_record("revisit", "d", same_as="archived elsewhere"),
        make_record("response", "e", b"bad \xff byte"),
    ]
    (tmp_path / "crawl.warc.gz").write_bytes(b"".join(parts))
    restored = restore_pages(read_warc(spark, str(tmp_path))).collect()
    assert len({page.page_id for page in restored}) == len(restored) == 5
    expected = {
        "a": "first",
        "b": "first",
        "c": "first",
        "d": None,
        "e": "bad \ufffd byte",
    }
    assert {page.url: page.html for page in restored} == expected
