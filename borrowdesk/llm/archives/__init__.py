"""Convert legacy ARC web archives to deduplicated WARC files, and read WARC files into DataFrames."""

from borrowdesk.llm.archives.jobs import (
    archive_files,
    convert_arc,
    convert_archives,
    read_warc,
    resolve_revisits,
)

__all__ = [
    "archive_files",
    "convert_arc",
    "convert_archives",
    "read_warc",
    "resolve_revisits",
]
