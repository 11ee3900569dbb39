"""Parquet tables: read-only inputs, append-only tables and versioned tables.

A table is either a single Parquet file or all Parquet files under a directory, recursively. Stored rows
are never overwritten or deleted, and each table assumes a single writer at a time.
"""

import posixpath
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from touchline import schemas
from touchline.operators.keys import last_per_key, look_up, bloom_prefilter, unseen
from touchline.runtime import (
    estimate_size_bytes,
    limit_page_scan_batch_size,
    materialize,
    materialize_and_count,
)
from touchline.sources import files

# Up to this size, a full table scan is cheaper than building a Bloom filter.
SMALL_TABLE_BYTES = 32 * 1024 * 1024


def get_table_path(folder: str, name: str) -> str:
    """Return the path of the named table in a data directory or store."""
    return f"{folder}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table with the schema declared in ``schemas.TABLE_SCHEMAS``."""
    return _read_with_partition_discovery(
        spark, schemas.TABLE_SCHEMAS[name], get_table_path(folder, name)
    )


def read_tables(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    """Read several tables from the same directory."""
    return [read_table(spark, folder, name) for name in names]


def _read(spark: SparkSession, schema: StructType, *paths: str) -> DataFrame:
    if not paths:
        return spark.createDataFrame([], schema).limit(0)
    return spark.read.schema(schema).option("recursiveFileLookup", True).parquet(*paths)


def _read_with_partition_discovery(
    spark: SparkSession, schema: StructType, path: str
) -> DataFrame:
    """Read a table that an external writer may have partitioned by some of its columns."""
    limit_page_scan_batch_size(spark, schema)
    if set(_discover_partition_columns(spark, path)) & set(schema.names):
        return spark.read.schema(schema).parquet(path).select(*schema.names)
    return _read(spark, schema, path)


def _discover_partition_columns(spark: SparkSession, path: str) -> list[str]:
    """Infer the partition columns from a table's Hive-style ``name=value`` directories."""
    partition_dir = next(files.glob_paths(spark, path, "[!_.]*=*"), None)
    return (
        [
            partition_dir.partition("=")[0],
            *_discover_partition_columns(spark, f"{path}/{partition_dir}"),
        ]
        if partition_dir
        else []
    )


@dataclass(frozen=True)
class AppendOnlyTable:
    """A table that only inserts rows whose ``key`` is not yet stored, which makes appends idempotent.

    Appends are written to a hidden staging directory and then moved into the table's partition layout,
    so any Parquet reader sees both existing and new rows. A single-file table is converted to a directory.

    With ``origin`` set, this is a shallow clone of that table. Stored rows are immutable, so the clone
    shares the origin's files and writes its own appends under ``path``. Set ``may_repeat_keys`` if other
    loaders may have written duplicate keys. Disable ``resizes_parts`` when the input partitions are already
    well sized, such as from a full table scan; rows are then shuffled only if the layout requires it.
    """

    spark: SparkSession
    path: str
    schema: StructType
    key: Sequence[str] = ("id",)
    origin: str | None = None
    may_repeat_keys: bool = False
    resizes_parts: bool = True

    WRITE_OPTIONS = {}

    def read(self) -> DataFrame:
        """Read a snapshot of all stored rows. A missing table reads as empty; an unreadable one raises an error."""
        return self._read_all(self.origin, self._location())

    def inherited(self) -> DataFrame:
        """Read the rows inherited from ``origin``."""
        return self._read_all(self.origin)

    def appended(self) -> DataFrame:
        """Read the rows appended since the table was created or cloned."""
        return self._read_all(self._location())

    def around(self, keys: DataFrame) -> DataFrame:
        """Return a superset of the stored rows matching ``keys``. Large tables are pruned with a Bloom filter."""
        existing_rows = self.read()
        return (
            bloom_prefilter(existing_rows, keys, keys.columns)
            if _is_large(existing_rows)
            else existing_rows
        )

    def unseen(self, rows: DataFrame) -> DataFrame:
        """Return the ``rows`` whose key is not yet stored. A small input never triggers a shuffle of a large table."""
        existing_rows = self.read()
        if not estimate_size_bytes(existing_rows):
            return rows
        if _is_large(existing_rows):
            rows = materialize(rows)
            existing_rows = bloom_prefilter(existing_rows, rows, self.key)
        existing_keys = existing_rows.select(*self.key)
        return look_up(
            rows,
            existing_keys.distinct() if self.may_repeat_keys else existing_keys,
            self.key,
            "left_anti",
        )

    def prepare(self, rows: DataFrame) -> Callable[[], int]:
        """Stage the ``rows`` with new keys. Return a callback that commits them and returns the row count."""
        return self.prepare_unseen(self.unseen(rows.select(*self.schema.names)))

    def prepare_unseen(self, rows: DataFrame) -> Callable[[], int]:
        """Like ``prepare``, for rows that the caller has just verified are new."""
        staging = files.StagingDirectory(
            self.spark, posixpath.dirname(self.path) or "."
        )
        observation = Observation()
        partition_cols = _discover_partition_columns(self.spark, self.path)
        synthetic_cols = {
            name: lit(uuid.uuid4().hex)
            for name in partition_cols
            if name not in self.schema.names
        }
        new_rows = self._in_files(rows.select(*self.schema.names)).observe(
            observation, F.count("*").alias("rows")
        )
        # Add these columns last so that Spark detects the constant ones and drops them from the sort.
        new_rows = new_rows.withColumns(
            synthetic_cols | {"prefix": self._file_prefix()}
        )
        writer = new_rows.sortWithinPartitions(
            *partition_cols, "prefix", *self._row_order()
        ).write.options(**self.WRITE_OPTIONS)
        writer.partitionBy(*partition_cols, "prefix").parquet(staging.path)

        def commit() -> int:
            part_files = list(
                files.glob_paths(
                    self.spark,
                    staging.path,
                    "*/" * len(partition_cols) + "prefix=*/part-*",
                )
            )
            if part_files:
                self._move_in(staging, part_files)
            staging.discard()
            return observation.get["rows"] if part_files else 0

        return commit

    def append_new(self, rows: DataFrame) -> int:
        """Append the ``rows`` with new keys and return their count. If there are none, the table is unchanged."""
        return self.prepare(rows)()

    def _move_in(self, staging: files.StagingDirectory, part_files: list[str]) -> None:
        """Move each staged file into its table partition, prepending its prefix to the file name."""
        self._become_folder()
        for part_file in part_files:
            *partition_dirs, prefix, name = part_file.split("/")
            target_dir = "/".join([self.path, *partition_dirs])
            files.make_dirs(self.spark, target_dir)
            files.move(
                self.spark,
                f"{staging.path}/{part_file}",
                f"{target_dir}/{prefix.partition('=')[2]}-{name}",
            )

    def _become_folder(self) -> None:
        """Convert a single-file table to a directory at the same path, resuming an interrupted conversion."""
        if files.is_file(self.spark, self.path):
            files.make_dirs(self.spark, self._interim)
            files.move(self.spark, self.path, f"{self._interim}/part-first.parquet")
        if self._location() == self._interim:
            files.move(self.spark, self._interim, self.path)

    @property
    def _interim(self) -> str:
        return f"{self.path}.becoming-folder"

    def _location(self) -> str | None:
        return next(
            (
                path
                for path in (self.path, self._interim)
                if files.exists(self.spark, path)
            ),
            None,
        )

    def _read_all(
        self, *paths: str | None, in_files: Column | str = "true"
    ) -> DataFrame:
        existing_paths = (
            path for path in paths if path and files.exists(self.spark, path)
        )
        dfs = [
            _read_with_partition_discovery(self.spark, self.schema, path).where(
                in_files
            )
            for path in existing_paths
        ]
        return (
            reduce(DataFrame.unionByName, dfs)
            if dfs
            else _read(self.spark, self.schema)
        )

    def _in_files(self, rows: DataFrame) -> DataFrame:
        """Rebalance ``rows`` into well-sized output files, regardless of the number of input partitions."""
        return rows.hint("rebalance") if self.resizes_parts else rows

    def _file_prefix(self) -> Column:
        """Return each row's file name prefix, which lets readers prune files."""
        return lit("rows")

    def _row_order(self) -> list[str]:
        """Return the sort columns within each file, which let readers skip row groups."""
        return []


class CatalogTable(AppendOnlyTable):
    """An append-only table whose ``path`` is a table name in the session catalog. The catalog controls its layout."""

    def read(self) -> DataFrame:
        if not self.spark.catalog.tableExists(self.path):
            return _read(self.spark, self.schema)
        self.spark.catalog.refreshTable(self.path)
        return self.spark.table(self.path).select(*self.schema.names)

    def prepare_unseen(self, rows: DataFrame) -> Callable[[], int]:
        new_rows, count = materialize_and_count(
            self._in_files(rows.select(*self.schema.names))
        )

        def commit() -> int:
            if count and self.spark.catalog.tableExists(self.path):
                new_rows.select(*self.spark.table(self.path).columns).write.insertInto(
                    self.path
                )
            elif count:
                new_rows.write.saveAsTable(self.path)
            return count

        return commit


def _is_large(df: DataFrame) -> bool:
    return estimate_size_bytes(df) > SMALL_TABLE_BYTES


@dataclass(frozen=True)
class VersionedTable:
    """A table with atomic, versioned writes.

    Each write goes to a new directory and is committed once its marker file exists.
    """

    spark: SparkSession
    path: str
    schema: StructType
    key: Sequence[str] = ("id",)
    max_change_sets: int = 16

    MARKER = "_COMPLETE"

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return bool(self._versions())

    def read(self) -> DataFrame:
        """Read the latest full snapshot, merged with all later change sets."""
        snapshot, change_sets = self._current()
        if not change_sets:
            return self._read(*snapshot)
        change_dfs = (
            self._read(name).withColumn("_version", lit(name)) for name in change_sets
        )
        latest_changes = last_per_key(
            reduce(DataFrame.unionByName, change_dfs), self.key, ["_version"]
        ).drop("_version")
        return unseen(
            self._read(*snapshot), self._read(*change_sets), self.key
        ).unionByName(latest_changes)

    def replace(self, rows: DataFrame) -> None:
        """Replace the table's contents by writing ``rows`` as a full snapshot."""
        self._write(rows, "whole")

    def upsert(self, changes: DataFrame) -> None:
        """Upsert rows by key. Writes only a change set, and compacts into a full snapshot at ``max_change_sets``."""
        self._write(changes, "changes")
        if len(self._current()[1]) >= self.max_change_sets:
            self.replace(self.read())

    def _versions(self) -> list[str]:
        return files.list_dirs_with_marker(self.spark, self.path, self.MARKER)

    def _current(self) -> tuple[list[str], list[str]]:
        """Return the version names of the latest full snapshot, if any, and of the change sets after it."""
        versions = self._versions()
        snapshot = [name for name in versions if name.endswith("whole")][-1:]
        return snapshot, [
            name for name in versions if not snapshot or name > snapshot[0]
        ]

    def _read(self, *versions: str) -> DataFrame:
        return _read(
            self.spark, self.schema, *(f"{self.path}/{version}" for version in versions)
        )

    def _write(self, rows: DataFrame, kind: str) -> None:
        next_version = (
            max((int(name.partition("-")[0]) for name in self._versions()), default=0)
            + 1
        )
        version_dir = f"{self.path}/{next_version:010d}-{uuid.uuid4().hex[:8]}-{kind}"
        rows.select(*self.schema.names).write.parquet(version_dir)
        files.touch(self.spark, f"{version_dir}/{self.MARKER}")
