"""Helpers for persisting intermediate results to shared storage and for tuning batch sizes and parallelism."""

import re
import tempfile
import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import Any
from urllib.parse import urlparse

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, spark_partition_id
from pyspark.sql.types import StructType

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"
ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
PYTHON_BATCH_BYTES = 4 * 1024 * 1024
SCAN_BATCH_ROWS_CONF = "spark.sql.parquet.columnarReaderBatchSize"
PAGES_PER_SCAN_BATCH = 512
ROW_GROUP_BYTES = 128 * 1024 * 1024
MIN_SPLIT_BYTES = 4 * 1024 * 1024


def get_shared_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. It must be configured unless the session is local."""
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_DIR_CONF, None) or sc.getCheckpointDir()
    if not shared_dir:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_CONF} to a folder that all executors share."
            )
        shared_dir = tempfile.mkdtemp(prefix="touchline-")
    current_checkpoint_dir = sc.getCheckpointDir()
    if (
        current_checkpoint_dir is None
        or urlparse(shared_dir).path not in current_checkpoint_dir
    ):
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_scratch_dir(spark: SparkSession, purpose: str) -> str:
    """Return a unique scratch directory path on shared storage, without creating it."""
    return f"{get_shared_dir(spark)}/touchline/{purpose}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to shared storage.

    The result survives executor loss and is unaffected by later appends to its source tables.
    """
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize_and_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Checkpoint ``rows`` with ``materialize`` and count them in the same pass."""
    return _persist_and_count(materialize, rows)


def written(rows: DataFrame, *partition_by: str) -> DataFrame:
    """Write ``rows`` to Parquet on shared storage and read them back, for use in iterative algorithms.

    A checkpoint retains Spark's size estimate, which every join multiplies. After a few dozen iterations,
    computing that estimate would dominate optimizer time. Reading from Parquet resets it to the actual size.
    """
    path = new_scratch_dir(rows.sparkSession, "table")
    rows.write.partitionBy(*partition_by).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def write_and_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Persist ``rows`` to Parquet with ``written`` and count them in the same pass."""
    return _persist_and_count(written, rows)


def _persist_and_count(
    keep: Callable[[DataFrame], DataFrame], rows: DataFrame
) -> tuple[DataFrame, int]:
    observation = Observation()
    return (
        keep(rows.observe(observation, count("*").alias("rows"))),
        observation.get["rows"],
    )


def create_summary_df(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    """Create a small DataFrame of a job's summary counts that can be collected without launching tasks."""
    return spark.createDataFrame(pa.Table.from_pylist(list(rows)))


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate for ``rows`` without running a job."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def count_input_files(rows: DataFrame) -> int:
    """Count the input files of ``rows`` without fetching their names from the JVM."""
    return len(rows._jdf.inputFiles())


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to a few megabytes, unless the session already sets a limit.

    Every running task holds several off-heap copies of a batch, which is costly at the default of 64 MB.
    """
    if spark.conf.get(ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(ARROW_BATCH_BYTES_CONF, PYTHON_BATCH_BYTES)


def limit_page_scan_batch_size(spark: SparkSession, schema: StructType) -> None:
    """Limit Parquet scan batches to a few hundred rows if ``schema`` has an ``html`` column and no limit is set.

    By default Spark decodes 4,096 pages into one array regardless of size, so a few tasks can exhaust the heap.
    """
    if "html" in schema.names and spark.conf.get(SCAN_BATCH_ROWS_CONF, None) is None:
        spark.conf.set(SCAN_BATCH_ROWS_CONF, PAGES_PER_SCAN_BATCH)


def repartition_if_needed(rows: DataFrame, key: str) -> DataFrame:
    """Repartition ``rows`` by ``key`` across all cores if the scan would leave most of them idle.

    An input that already saturates the cluster is not shuffled. The size estimate can be inconclusive because
    a file may be a single row group; in that case a count that reads no columns checks for partition skew.
    """
    if rows.isStreaming:
        return rows
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    size_bytes = estimate_size_bytes(rows)
    if size_bytes >= num_cores * ROW_GROUP_BYTES:
        return rows
    if 2 * size_bytes >= num_cores * MIN_SPLIT_BYTES:
        partition_counts = rows.groupBy(spark_partition_id()).count()
        if partition_counts.agg(
            F.max("count") <= 1.5 * F.sum("count") / num_cores
        ).first()[0]:
            return rows
    return rows.repartition(num_cores, key)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
