"""Upserts on plain Parquet, for jobs that apply small incremental changes to a large table."""

import datetime
import json
import math
import uuid
from collections.abc import Collection, Iterable, Iterator, Mapping, Sequence
from functools import reduce
from itertools import batched, takewhile
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, collect_set, desc, lit
from pyspark.sql.types import StructType

from borrowdesk.functions.dates import is_in_dates, week_start
from borrowdesk.functions.numeric import ColumnOrName, as_column
from borrowdesk.operators.prefilter import split_by_bloom_filter
from borrowdesk.operators.ranking import first_per_key
from borrowdesk.schemas import BOOLEAN, LONG, schema
from borrowdesk.sources import files

NO_VERSION = -1

_NULL_DATE_PARTITION = "none"

# About a million wide rows, which a task can sort in memory.
_BYTES_PER_TASK = 2**26

type Days = Collection[datetime.date]


class _Commit(NamedTuple):
    """A commit log entry: a version's changed directories and active layers, both by week, plus caller metadata."""

    version: int
    changed: Mapping[str, str]
    layers: Mapping[str, list[str]]
    note: dict | None


_EMPTY_COMMIT = _Commit(NO_VERSION, {}, {}, None)


class KeyedTable:
    """A merge-on-read table with one row per key, partitioned by the week of ``day``. A key's day must never change.

    A single writer commits numbered versions. Each version writes only its changed rows, as a delta layer on the
    affected partitions, and becomes visible once a small commit file references them. Interrupted writes are
    therefore invisible, and rewriting a version after a restart is idempotent. A partition with more than
    ``most_layers`` layers is compacted into one; others are never rewritten. Reads by day use partition pruning.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        table_schema: StructType,
        keys: Sequence[str],
        day: ColumnOrName | None = None,
        most_layers: int = 8,
    ) -> None:
        self.spark = spark
        self.path = path
        self.columns = table_schema.names
        self.keys = list(keys)
        self._day = lit(None).cast("date") if day is None else as_column(day)
        self._stored = schema(table_schema, _deleted=BOOLEAN, _version=LONG)
        self._most_layers = most_layers
        self._commits_seen = sum(
            name.endswith(".json")
            for name in files.list_names(spark, f"{path}/commits")
        )

    def version(self) -> int:
        """Return the latest version, or ``NO_VERSION`` if the table has no commits."""
        return self._as_of(None).version

    def note(self) -> dict | None:
        """Return the metadata saved by the last ``overwrite``."""
        return self._as_of(None).note

    def read(
        self,
        version: int | None = None,
        days: Days | None = None,
        gathered: bool = False,
    ) -> DataFrame:
        """Read the snapshot as of ``version`` (default: latest), optionally filtered to ``days``.

        ``gathered`` coalesces each week into as few tasks as its size allows, so it can be written by day directly.
        """
        layers = self._as_of(version).layers
        if days is None:
            return self._merged(layers.values(), gathered)
        weeks = {f"_week={day - datetime.timedelta(day.weekday())}" for day in days}
        return self._merged(
            [layers[week] for week in weeks & layers.keys()], gathered
        ).filter(is_in_dates(self._day, days))

    def days_of(self, df: DataFrame) -> Days:
        """Collect the distinct ``day`` values of ``df``. The result size is bounded by the number of calendar days."""
        return df.agg(collect_set(self._day)).first()[0]

    def changed_keys(self, after: int) -> DataFrame:
        """Return the keys upserted or deleted since version ``after``, once per version that changed them."""
        return self._scan(
            subdir for subdirs in self._written_since(after) for subdir in subdirs
        ).select(*self.keys)

    def changed_rows(self, after: int) -> DataFrame:
        """Return the current rows that were written since version ``after``."""
        version_dirs = self._written_since(after)
        df = self._scan(subdir for subdirs in version_dirs for subdir in subdirs)
        return self._without_deleted(self._newest(df) if len(version_dirs) > 1 else df)

    def upsert(self, version: int, df: DataFrame) -> None:
        """Insert or update the rows of ``df``, which must be unique by key."""
        self._commit(
            version, df.withColumn("_deleted", lit(False)), self._as_of(version - 1)
        )

    def replace(self, version: int, old_df: DataFrame, new_df: DataFrame) -> None:
        """Replace ``old_df``, a subset of the table, with ``new_df``. Only the differences are written."""
        value_cols = [name for name in self.columns if name not in self.keys]
        struct_expr = f"struct({', '.join(value_cols)})"
        before_df = old_df.selectExpr(*self.keys, f"{struct_expr} AS before")
        after_df = new_df.selectExpr(*self.keys, f"{struct_expr} AS after")
        diff_df = after_df.join(before_df, self.keys, "full").filter(
            "NOT after <=> before"
        )
        changes_df = diff_df.selectExpr(
            *self.keys, "after.*", "after IS NULL AS _deleted"
        )
        self._commit(version, changes_df, self._as_of(version - 1))

    def overwrite(self, version: int, df: DataFrame, note: dict | None = None) -> None:
        """Overwrite the table with ``df``. ``note`` is saved in the same commit and inherited by later versions.

        The data is not shuffled: each task writes one file per week that it contains.
        """
        self._commit(
            version,
            df.withColumn("_deleted", lit(False)),
            _EMPTY_COMMIT._replace(note=note),
            rebalance=False,
        )

    def superseded_folders(self, oldest_needed: int) -> list[str]:
        """List directories unreferenced by version ``oldest_needed`` or later. Deleting them is up to the caller."""
        min_retained_version = self._as_of(oldest_needed).version
        old_dirs, retained_dirs = set(), set()
        for commit in self._commits():
            subdirs = (
                retained_dirs if commit.version >= min_retained_version else old_dirs
            )
            subdirs.update(commit.changed.values(), *commit.layers.values())
        return [f"{self.path}/{subdir}" for subdir in sorted(old_dirs - retained_dirs)]

    def _commit(
        self, version: int, changes_df: DataFrame, base: _Commit, rebalance: bool = True
    ) -> None:
        if version < self.version():
            raise ValueError(f"{self.path} is already past version {version}")
        commit_number = self._commit_count()
        changed_dirs = self._write(version, changes_df, rebalance)
        layers = base.layers | {
            week: [*base.layers.get(week, []), subdir]
            for week, subdir in changed_dirs.items()
        }
        if to_compact := [
            layers.pop(week)
            for week in changed_dirs
            if len(layers[week]) > self._most_layers
        ]:
            compacted_dirs = self._write(
                version, self._merged(to_compact).withColumn("_deleted", lit(False))
            )
            layers |= {week: [subdir] for week, subdir in compacted_dirs.items()}
        commit = _Commit(version, changed_dirs, layers, base.note)
        files.create_text(
            self.spark, self._commit_file(commit_number), json.dumps(commit._asdict())
        )

    def _write(
        self, version: int, df: DataFrame, rebalance: bool = True
    ) -> dict[str, str]:
        """Write ``df`` to a new directory and return the subdirectory of each week partition."""
        version_dir = f"{version:010d}-{uuid.uuid4().hex}"
        week = coalesce(
            week_start(self._day).cast("string"), lit(_NULL_DATE_PARTITION)
        ).alias("_week")
        output_df = df.select(
            *self.columns, "_deleted", lit(version).cast(LONG).alias("_version"), week
        )
        # Rebalancing avoids small files while still splitting large weeks. Sorting enables data skipping by day.
        sorted_df = (
            output_df.hint("rebalance", "_week") if rebalance else output_df
        ).sortWithinPartitions("_week", *self.keys)
        sorted_df.write.partitionBy("_week").parquet(
            f"{self.path}/{version_dir}", compression=files.TABLE_CODEC
        )
        names = files.list_names(self.spark, f"{self.path}/{version_dir}")
        return {
            name: f"{version_dir}/{name}" for name in names if name.startswith("_week=")
        }

    def _commit_file(self, commit_number: int) -> str:
        return f"{self.path}/commits/{commit_number:010d}.json"

    def _commit_count(self) -> int:
        """Count the commits. Their numbers are contiguous, so new ones are found without a directory listing."""
        count = self._commits_seen
        while files.modified_at(self.spark, self._commit_file(count)) is not None:
            count += 1
        self._commits_seen = count
        return count

    def _commits(self) -> Iterator[_Commit]:
        """Lazily read commits from newest to oldest."""
        for commit_number in reversed(range(self._commit_count())):
            yield _Commit(
                **json.loads(
                    files.read_text(self.spark, self._commit_file(commit_number))
                )
            )

    def _as_of(self, version: int | None) -> _Commit:
        return next(
            (
                commit
                for commit in self._commits()
                if version is None or commit.version <= version
            ),
            _EMPTY_COMMIT,
        )

    def _written_since(self, after: int) -> list[Iterable[str]]:
        """Return the changed directories of each version since ``after``, using only each version's last attempt."""
        newer_commits = list(
            takewhile(lambda commit: commit.version > after, self._commits())
        )
        return list(
            {
                commit.version: commit.changed.values()
                for commit in reversed(newer_commits)
            }.values()
        )

    def _merged(
        self, partition_layers: Iterable[list[str]], gathered: bool = False
    ) -> DataFrame:
        """Merge each partition's base and delta layers. Base rows are shuffled only if they may have changed."""
        base_only_dirs = []
        base_dirs_to_merge = []
        delta_dirs = []
        for base_layer, *delta_layers in partition_layers:
            (base_dirs_to_merge if delta_layers else base_only_dirs).append(base_layer)
            delta_dirs += delta_layers
        scan = self._scan_gathered if gathered else self._scan
        df = scan(base_only_dirs)
        if delta_dirs:
            delta_df = self._scan(delta_dirs)
            candidate_df, unchanged_df = split_by_bloom_filter(
                scan(base_dirs_to_merge), delta_df, self.keys
            )
            # Use a left join because Spark would push an anti join below the Bloom filter.
            joined_df = candidate_df.join(
                delta_df.select(*self.keys, lit(True).alias("_changed")),
                self.keys,
                "left",
            )
            latest_df = self._newest(delta_df).unionByName(
                joined_df.filter("_changed IS NULL").drop("_changed")
            )
            if gathered:
                latest_df = (
                    latest_df.withColumn("_day", self._day)
                    .hint("rebalance", "_day")
                    .drop("_day")
                )
            df = df.unionByName(unchanged_df).unionByName(latest_df)
        return self._without_deleted(df)

    def _newest(self, df: DataFrame) -> DataFrame:
        return first_per_key(df, self.keys, desc("_version"))

    def _without_deleted(self, df: DataFrame) -> DataFrame:
        return df.filter("NOT _deleted").selectExpr(*self.columns)

    def _scan_gathered(self, subdirs: Iterable[str]) -> DataFrame:
        """Scan directories, coalescing each into no more tasks than its size requires. Small ones share tasks."""
        sizes = {
            subdir: files.get_folder_size(self.spark, f"{self.path}/{subdir}")
            for subdir in subdirs
        }
        if not sizes:
            return self._scan([])
        num_tasks = max(
            sum(sizes.values()) / _BYTES_PER_TASK,
            self.spark.sparkContext.defaultParallelism,
        )
        # Never coalesce to one partition: Spark would run a union of single-partition scans in a single task.
        scans = (
            self._scan(group).coalesce(
                max(2, sum(map(sizes.get, group)) // _BYTES_PER_TASK + 1)
            )
            for group in batched(sizes, math.ceil(2 * len(sizes) / num_tasks))
        )
        return reduce(DataFrame.unionByName, scans)

    def _scan(self, subdirs: Iterable[str]) -> DataFrame:
        if paths := [files.escape_glob(f"{self.path}/{subdir}") for subdir in subdirs]:
            return self.spark.read.schema(self._stored).parquet(*paths)
        # limit(0) tells the optimizer that the relation is empty, so it can eliminate joins against it.
        return self.spark.createDataFrame([], self._stored).limit(0)
