"""Parse and serialize WARC 1.1 records (ISO 28500): header fields, a blank line and a block of the declared length."""

import base64
import hashlib
import re
from collections.abc import Iterator, Mapping
from typing import BinaryIO

from borrowdesk.llm.archives.streams import read_exactly

HTTP_RESPONSE = "application/http;msgtype=response"
# Standard profile URI for a revisit record whose payload is stored in another record.
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)

_EMPTY_LINE = re.compile(rb"\n\r?\n")
_HEADER_CONTINUATION = re.compile(r"\r?\n[ \t]+")


def digest(content: bytes) -> str:
    """Return the SHA-1 digest in the conventional ``sha1:<base32>`` format."""
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def digest_as_hex(labelled_digest: str) -> str:
    """Strip the algorithm prefix and return the digest in lowercase, converting Base32 SHA-1 to hexadecimal."""
    algorithm, _, value = labelled_digest.partition(":")
    return (
        base64.b32decode(value, casefold=True).hex()
        if algorithm == "sha1" and len(value) == 32
        else value.lower()
    )


def split_http(block: bytes) -> tuple[bytes, bytes]:
    """Split an HTTP message into its header section, including the trailing blank line, and its payload."""
    match = _EMPTY_LINE.search(block)
    return (block[: match.end()], block[match.end() :]) if match else (block, b"")


def parse_header_fields(header: bytes) -> dict[str, str]:
    """Parse WARC or HTTP headers after the first line, keyed by lowercase name. Duplicates keep the last value."""
    lines = _HEADER_CONTINUATION.sub(" ", header.decode(errors="replace")).split("\n")[
        1:
    ]
    return {
        name.lower(): value.strip()
        for name, colon, value in (line.partition(":") for line in lines)
        if colon
    }


def build_warc_record(fields: Mapping[str, str | None], block: bytes) -> bytes:
    """Serialize a record, adding the block digest and content length. Fields set to None are omitted."""
    all_fields = {
        **fields,
        "WARC-Block-Digest": digest(block),
        "Content-Length": len(block),
    }
    header = "".join(
        f"{name}: {value}\r\n"
        for name, value in all_fields.items()
        if value is not None
    )
    return b"".join(
        (b"WARC/1.1\r\n", header.encode(errors="replace"), b"\r\n", block, b"\r\n\r\n")
    )


def warc_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each record's fields and block. Raises ``ValueError`` on truncation or a SHA-1 block digest mismatch."""
    for first_line in stream:
        if first_line.isspace():
            continue
        header_lines = [first_line]
        while (line := stream.readline()).strip(b"\r\n"):
            header_lines.append(line)
        fields = parse_header_fields(b"".join(header_lines))
        if (
            not first_line.startswith(b"WARC/")
            or not fields.get("content-length", "").isdigit()
        ):
            raise ValueError(f"no record begins at {first_line[:40]!r}")
        block = read_exactly(stream, int(fields["content-length"]))
        declared_digest = fields.get("warc-block-digest", "")
        if (
            declared_digest.startswith("sha1:")
            and digest_as_hex(declared_digest) != hashlib.sha1(block).hexdigest()
        ):
            raise ValueError(
                f"record {fields.get('warc-record-id')} does not match its digest"
            )
        yield fields, block
