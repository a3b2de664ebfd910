"""Intermediate results, materialized in the cluster's shared directory so that they survive executor loss."""

import atexit
import re
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from borrowdesk.sources.files import get_fs_and_path

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def runs_locally(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may do without one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir is None:
        if not runs_locally(spark):
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="borrowdesk-")
        atexit.register(shutil.rmtree, checkpoint_dir, ignore_errors=True)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def new_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{shared_folder(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create an empty directory under the shared directory. It is deleted when the application exits."""
    scratch_dir = new_folder(spark, prefix)
    fs, hadoop_path = get_fs_and_path(spark, scratch_dir)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return scratch_dir


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame, for plans that read it more than once."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


def scratch_table(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame as Parquet files that are kept until the application exits.

    Unlike a checkpoint, the result has accurate size statistics. Spark therefore broadcasts it in a join exactly
    when it is under ``spark.sql.autoBroadcastJoinThreshold``, and shuffles it otherwise.
    """
    return _save(rows, f"{scratch_folder(rows.sparkSession, 'scratch')}/rows")


@contextmanager
def temporary_table(rows: DataFrame) -> Iterator[DataFrame]:
    """Like ``scratch_table``, but delete the files on leaving the context so long-running jobs do not leak them."""
    temp_dir = new_folder(rows.sparkSession, "temporary")
    try:
        yield _save(rows, temp_dir)
    finally:
        fs, hadoop_path = get_fs_and_path(rows.sparkSession, temp_dir)
        fs.delete(hadoop_path, True)


def _save(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
