"""WARC record serialization and parsing."""

import base64
import hashlib
from collections.abc import Mapping

from dialworth.session import register_module_by_value

register_module_by_value(__name__)

RESPONSE, REVISIT = "response", "revisit"
VERSION_PREFIX = b"WARC/1."

_BLANK_LINE = b"\r\n\r\n"


def base32(digest: bytes) -> str:
    return base64.b32encode(digest).decode()


def payload_digest(payload: bytes) -> str:
    return base32(hashlib.sha1(payload).digest())


def format_head(start_line: str, fields: Mapping[str, object]) -> bytes:
    """Serialize a WARC or HTTP header, omitting fields whose value is ``None``."""
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    return "\r\n".join([start_line, *lines]).encode() + _BLANK_LINE


def format_record(fields: Mapping[str, object], block: bytes) -> bytes:
    return (
        format_head("WARC/1.1", {**fields, "Content-Length": len(block)})
        + block
        + _BLANK_LINE
    )


def split_head(message: bytes) -> tuple[dict[str, str], bytes]:
    """Split a WARC or HTTP message into its header fields, keyed by lowercase name, and body."""
    header, _, body = message.partition(_BLANK_LINE)
    pairs = (
        line.partition(":")
        for line in header.decode(errors="replace").split("\r\n")[1:]
    )
    return {name.strip().lower(): value.strip(" \t") for name, _, value in pairs}, body


def parse_record(record: bytes) -> tuple[dict[str, str], bytes] | None:
    """Return the header fields and content block, or ``None`` if not exactly one valid record."""
    fields, body = split_head(record)
    length = parse_header_int(fields.get("content-length"))
    if length is None or "warc-type" not in fields or body[length:] != _BLANK_LINE:
        return None
    return fields, body[:length]


def parse_header_int(value: str | None) -> int | None:
    """Parse a header value as a non-negative integer, or return ``None`` if it is invalid."""
    return (
        int(value)
        if value and value.isascii() and value.isdigit() and len(value) < 19
        else None
    )
