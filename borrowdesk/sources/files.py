"""File operations that Spark has no API for, on any Hadoop-compatible file system."""

import re
import uuid
from collections.abc import Iterator

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

# Name prefixes that identify a directory entry as job output.
_OUTPUT_PREFIXES = (
    "part-",
    ".part-",
    "date=",
    "desk_key=",
    "_",
    "._",
    ".spark-staging-",
)

# Codec for Parquet tables that grow with the panel. Spark's default compresses numeric columns poorly.
TABLE_CODEC = "zstd"


def get_fs_and_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted names of the directory's entries, or an empty list if it does not exist."""
    fs, hadoop_path = get_fs_and_path(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def iter_non_empty_files(spark: SparkSession, directory: str) -> Iterator[str]:
    """Recursively yield the ``plain_path`` of every non-empty file in the directory, including hidden files."""
    fs, hadoop_path = get_fs_and_path(spark, directory)
    pending_dirs = [hadoop_path]
    while pending_dirs:
        for status in fs.listStatus(pending_dirs.pop()):
            if status.isDirectory():
                pending_dirs.append(status.getPath())
            elif status.getLen():
                yield status.getPath().toUri().getPath()


def get_folder_size(spark: SparkSession, directory: str) -> int:
    """Return the total size in bytes of all files in the directory and its subdirectories."""
    fs, hadoop_path = get_fs_and_path(spark, directory)
    return fs.getContentSummary(hadoop_path).getLength()


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether the path is a directory. Raise ``FileNotFoundError`` if it does not exist."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        raise FileNotFoundError(path)
    return fs.getFileStatus(hadoop_path).isDirectory()


def modified_at(spark: SparkSession, path: str) -> int | None:
    """Return the file's modification time in epoch milliseconds, or None if it does not exist."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return (
        fs.getFileStatus(hadoop_path).getModificationTime()
        if fs.exists(hadoop_path)
        else None
    )


def completed_at(spark: SparkSession, directory: str) -> int | None:
    """Return the modification time of the directory's ``_SUCCESS`` marker, or None if there is no marker."""
    return modified_at(spark, f"{directory}/_SUCCESS")


def mark_completed(spark: SparkSession, directory: str) -> None:
    """Write the directory's ``_SUCCESS`` marker, setting its ``completed_at`` to the current time."""
    write_text(spark, f"{directory}/_SUCCESS", "")


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path with its scheme, such as ``file:/data/out``."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def plain_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path without scheme, host or percent-encoding."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().getPath()


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark's readers treat the path literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", str(path))


def read_text(spark: SparkSession, path: str) -> str | None:
    """Return the contents of a small UTF-8 file, or None if it does not exist."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode("utf-8")
    finally:
        stream.close()


def create_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small UTF-8 file. Raise ``FileExistsError`` if it already exists."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    temp_path = f"{hadoop_path.getParent()}/.{uuid.uuid4().hex}.open"
    write_text(spark, temp_path, text)
    if fs.exists(hadoop_path) or not fs.rename(
        get_fs_and_path(spark, temp_path)[1], hadoop_path
    ):
        raise FileExistsError(path)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a single small UTF-8 file at exactly ``path``, overwriting any existing file."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(text.encode("utf-8"))
    finally:
        stream.close()


def success_marker_writer(df: DataFrame) -> DataFrameWriter:
    """Return a writer that creates the ``_SUCCESS`` marker for ``completed_at``, even if the cluster disables it."""
    return df.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")


def safe_overwrite_writer(df: DataFrame, directory: str) -> DataFrameWriter:
    """Return a writer that fully overwrites previous job output. Raise if the directory contains anything else."""
    unexpected = [
        name
        for name in list_names(df.sparkSession, directory)
        if not name.startswith(_OUTPUT_PREFIXES)
    ]
    if unexpected:
        raise FileExistsError(
            f"{directory} holds {unexpected[0]!r}, which is not job output; choose another folder"
        )
    return (
        success_marker_writer(df)
        .mode("overwrite")
        .option("partitionOverwriteMode", "static")
    )
