"""Archive files as byte streams inside a task, on any file system that Arrow can open."""

import io
import posixpath
import re
import uuid
import zlib
from collections.abc import Iterable
from typing import BinaryIO
from urllib.parse import quote

from pyarrow import fs

_BUFFER_BYTES = 1 << 20
_GZIP_WBITS = 31


def open_archive(path: str) -> BinaryIO:
    """The file's content, decompressed if its name ends in ``.gz``."""
    system, location = _resolve_filesystem(path)
    return io.BufferedReader(system.open_input_stream(location), _BUFFER_BYTES)


def write_archive(path: str, records: Iterable[bytes], level: int = 1) -> int:
    """Write each record as a gzip member of its own, so that readers can seek to it, and return their number.

    The file takes its name only when it is complete. An attempt that dies leaves a hidden file that nothing reads.
    """
    system, location = _resolve_filesystem(path)
    folder = posixpath.dirname(location)
    system.create_dir(folder)
    unfinished = f"{folder}/.{uuid.uuid4().hex}.open"
    written = 0
    with system.open_output_stream(
        unfinished, compression=None, buffer_size=_BUFFER_BYTES
    ) as stream:
        for written, record in enumerate(records, 1):
            stream.write(zlib.compress(record, level, _GZIP_WBITS))
    system.move(unfinished, location)
    return written


def read_exactly(stream: BinaryIO, length: int) -> bytes:
    """Read in steps, so that a false length costs no more memory than the file has bytes."""
    parts, missing = [], length
    while missing and (part := stream.read(min(missing, _BUFFER_BYTES))):
        parts.append(part)
        missing -= len(part)
    if missing:
        raise ValueError(
            f"a record declares {length} bytes, but the file ends after {length - missing}"
        )
    return b"".join(parts)


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Arrow's view of a path that Hadoop has qualified with its scheme."""
    return fs.FileSystem.from_uri(quote(re.sub("^s3[an]:", "s3:", path), safe="/:@"))
