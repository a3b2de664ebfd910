"""Parser for ARC versions 1 and 2. Each record is a header line ending in a length, followed by that many bytes."""

import datetime
import re
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple

from borrowdesk.llm.archives.streams import read_exactly

# Old crawlers left spaces in URLs and content types, so the pattern anchors on the IP address and date.
_COMMON_FIELDS = (
    rb"(?P<url>.*?) (?P<ip>[0-9A-Fa-f.:]+|-) (?P<date>\d{14}|\d{12}) (?P<type>.*?) "
)
_HEADER_PATTERNS = {
    b"1": re.compile(_COMMON_FIELDS + rb"(?P<length>\d+)\r?\n"),
    # Version 2 adds the result code, checksum, redirect location, offset and file name.
    b"2": re.compile(
        _COMMON_FIELDS + rb"(?:\d+|-) \S+ \S+ (?:\d+|-) \S+ (?P<length>\d+)\r?\n"
    ),
}
_FILE_HEADER = b"filedesc://"
_MAX_LINE_BYTES = 1 << 26


class ArcRecord(NamedTuple):
    """A parsed ARC record. ``offset`` is the byte offset of its header line in the uncompressed file."""

    offset: int
    url: str
    ip: str | None
    date: datetime.datetime
    content_type: str
    content: bytes

    @property
    def describes_file(self) -> bool:
        return self.url.startswith(_FILE_HEADER.decode())


def arc_records(stream: BinaryIO) -> Iterator[ArcRecord]:
    """Yield records in order, including file headers. Each file header sets the version for itself and later records.

    Records are delimited only by their declared lengths, so content may contain arbitrary bytes. Raises ``ValueError``
    if the file is corrupt.
    """
    header_pattern, offset = None, 0
    while line := stream.readline(_MAX_LINE_BYTES):
        start, offset = offset, offset + len(line)
        if line.isspace():
            continue
        length = line.rsplit(None, 1)[-1]
        if not length.isdigit():
            raise ValueError(f"the line at byte {start} declares no length")
        content = read_exactly(stream, int(length))
        offset += len(content)
        if line.startswith(_FILE_HEADER):
            header_pattern = _HEADER_PATTERNS.get(content.partition(b" ")[0])
        if header_pattern is None:
            raise ValueError(f"no file header of version 1 or 2 covers byte {start}")
        if not (fields := header_pattern.fullmatch(line)):
            raise ValueError(
                f"the line at byte {start} does not fit the file's version"
            )
        ip = fields["ip"].decode()
        date = datetime.datetime.fromisoformat(
            f"{fields['date'][:8].decode()}T{fields['date'][8:].decode()}Z"
        )
        url, content_type = (
            fields[name].decode(errors="surrogateescape") for name in ("url", "type")
        )
        yield ArcRecord(
            start, url, ip if ip.strip("0.-") else None, date, content_type, content
        )
