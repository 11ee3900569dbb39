"""Hadoop file system operations that Spark's readers and writers do not provide."""

import re
import uuid
from collections.abc import Iterator, Sequence
from contextlib import closing

from pyspark.sql import SparkSession


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``. Errors other than a missing path are raised."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` exists and is a regular file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.isFile(hadoop_path)


def glob_paths(spark: SparkSession, folder: str, pattern: str) -> Iterator[str]:
    """Yield the paths that match a glob pattern, relative to ``folder``."""
    fs, hadoop_path = _get_fs_and_path(
        spark, re.sub(r"([][*?{}\\])", r"\\\1", folder) + f"/{pattern}"
    )
    for status in fs.globStatus(hadoop_path) or []:
        yield "/".join(
            status.getPath().toString().split("/")[-pattern.count("/") - 1 :]
        )


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI, with the scheme that Spark would use for it."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toString()


def list_dirs_with_marker(spark: SparkSession, parent: str, marker: str) -> list[str]:
    """Return the sorted names of the directories in ``parent`` that contain a file named ``marker``."""
    return sorted(
        path.partition("/")[0] for path in glob_paths(spark, parent, f"*/{marker}")
    )


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file. The path must not already exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.create(hadoop_path, False).close()


def make_dirs(spark: SparkSession, path: str) -> None:
    """Create a directory and any missing parents."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def move(spark: SparkSession, path: str, new_path: str) -> None:
    """Move a file or directory within the same file system. ``new_path`` must not already exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.rename(hadoop_path, _get_fs_and_path(spark, new_path)[1]):
        raise OSError(f"Could not move {path} to {new_path}")


def copy(spark: SparkSession, path: str, new_path: str) -> None:
    """Copy a file, possibly across file systems. ``new_path`` must not already exist."""
    file_util = spark._jvm.org.apache.hadoop.fs.FileUtil
    hadoop_conf = spark._jsc.hadoopConfiguration()
    delete_source = overwrite = False
    if not file_util.copy(
        *_get_fs_and_path(spark, path),
        *_get_fs_and_path(spark, new_path),
        delete_source,
        overwrite,
        hadoop_conf,
    ):
        raise OSError(f"Could not copy {path} to {new_path}")


def concat_parquet_files(
    spark: SparkSession, paths: Sequence[str], new_path: str
) -> None:
    """Concatenate Parquet files with the same schema into a new file, copying row groups without decoding them."""
    parquet = spark._jvm.org.apache.parquet.hadoop
    hadoop_conf = spark._jsc.hadoopConfiguration()
    sources = [_get_fs_and_path(spark, path)[1] for path in paths]
    target = _get_fs_and_path(spark, new_path)[1]
    options = parquet.rewrite.RewriteOptions.Builder(
        hadoop_conf, sources, target
    ).build()
    with closing(parquet.rewrite.ParquetRewriter(options)) as rewriter:
        rewriter.processBlocks()


class StagingDirectory:
    """A unique hidden directory under ``parent`` that holds files until they are complete and moved into place."""

    def __init__(self, spark: SparkSession, parent: str):
        self._spark = spark
        self.path = f"{parent}/_staging-{uuid.uuid4().hex}"

    def discard(self) -> None:
        """Delete the directory and any remaining contents."""
        fs, hadoop_path = _get_fs_and_path(self._spark, self.path)
        fs.delete(hadoop_path, True)
