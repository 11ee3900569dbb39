"""Parquet file stream sources, and utilities for replaying static tables as file streams."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial, reduce
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, isnotnull, lit, percentile_approx, struct
from pyspark.sql.types import StructType
from pyspark.sql.streaming import StreamingQuery

from touchline.runtime import (
    estimate_size_bytes,
    limit_page_scan_batch_size,
    new_scratch_dir,
    repartition_if_needed,
)
from touchline.sources import files

INCREMENTS = 3
SHUFFLE_PARTITIONS_CONF = "spark.sql.shuffle.partitions"
BYTES_PER_STATE_PARTITION = 2 * 1024 * 1024
# Keep row groups small: a task buffers a whole one when reading or writing, and they cannot be split across tasks.
WRITE_OPTIONS = {"parquet.block.size": 16 * 1024 * 1024}


def read_file_stream(
    spark: SparkSession,
    source_dir: str,
    schema: StructType,
    max_bytes: int | None = None,
) -> DataFrame:
    """Stream Parquet files from ``source_dir`` and its subdirectories, up to ``max_bytes`` per micro-batch."""
    limit_page_scan_batch_size(spark, schema)
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", True)
    return (
        reader.option("maxBytesPerTrigger", max_bytes) if max_bytes else reader
    ).parquet(source_dir)


def merged(**streams: DataFrame) -> DataFrame:
    """Union streams into one with a struct column per input. Exactly one struct is non-null in each row."""
    struct_dfs = (df.select(struct("*").alias(name)) for name, df in streams.items())
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), struct_dfs)


def split_merged_batch(batch_df: DataFrame) -> list[DataFrame]:
    """Split a micro-batch from ``merged`` into one DataFrame per input stream."""
    return [
        batch_df.where(isnotnull(name)).select(f"{name}.*") for name in batch_df.columns
    ]


@dataclass(frozen=True)
class Replay:
    """Replays a table's ``rows`` unchanged as a file stream, in increments of roughly equal size."""

    rows: DataFrame
    increments: int
    folder: str

    @classmethod
    def of(
        cls, df: DataFrame, order_expr: str, num_increments: int = INCREMENTS
    ) -> "Replay":
        """Split ``df`` into increments by ascending value of the numeric SQL expression ``order_expr``.

        Each increment is written separately because a partitioned write makes every task buffer and sort all its rows.
        """
        order_col = expr(order_expr)
        replay_dir = new_scratch_dir(df.sparkSession, "replay")
        quantiles = [index / num_increments for index in range(1, num_increments + 1)]
        upper_bounds = (
            df.agg(percentile_approx(order_col, quantiles, 100)).first()[0] or []
        )
        bound_conditions = [
            lit(True),
            *(order_col > bound for bound in upper_bounds[:-1]),
            lit(False),
        ]
        # A file stream runs one task per file, and HTML pages are expensive enough to justify one task per core.
        partitioned_df = (
            repartition_if_needed(df, "page_id") if "html" in df.columns else df
        )
        for index, (above_lower, above_upper) in enumerate(pairwise(bound_conditions)):
            if not df.where(above_lower & ~above_upper).isEmpty():
                writer = partitioned_df.where(above_lower & ~above_upper).write.options(
                    **WRITE_OPTIONS
                )
                writer.parquet(f"{replay_dir}/due/increment={index}")
        files.make_dirs(df.sparkSession, f"{replay_dir}/feed")
        return cls(df, num_increments, replay_dir)

    def deliver(self, index: int) -> None:
        """Move one whole increment into the stream's source directory. Empty increments have no directory to move."""
        pending_path, feed_path = (
            f"{self.folder}/{subdir}/increment={index}" for subdir in ("due", "feed")
        )
        if files.exists(self.rows.sparkSession, pending_path):
            files.move(self.rows.sparkSession, pending_path, feed_path)

    def stream(self) -> DataFrame:
        """Return a streaming DataFrame that reads increments as they are delivered."""
        return read_file_stream(
            self.rows.sparkSession, f"{self.folder}/feed", self.rows.schema
        )


def run_replays(
    start_query: Callable[..., StreamingQuery], replays: Sequence[Replay]
) -> None:
    """Deliver each increment in turn, then start the query on the replay streams and wait for it to finish."""
    spark = replays[0].rows.sparkSession
    total_bytes = sum(estimate_size_bytes(replay.rows) for replay in replays)
    for index in range(max(replay.increments for replay in replays)):
        for replay in replays:
            replay.deliver(index)
        with _limit_shuffle_partitions(
            spark, 2 + total_bytes // BYTES_PER_STATE_PARTITION
        ):
            query = start_query(*(replay.stream() for replay in replays))
        query.awaitTermination()


@contextmanager
def _limit_shuffle_partitions(spark: SparkSession, most: int) -> Iterator[None]:
    """Temporarily cap the number of shuffle partitions at ``most``.

    Spark never coalesces a stream's small partitions, and each one writes state files in every micro-batch.
    A query keeps the partition count that was set when it started.
    """
    original_partitions = spark.conf.get(SHUFFLE_PARTITIONS_CONF)
    spark.conf.set(SHUFFLE_PARTITIONS_CONF, min(int(original_partitions), most))
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_PARTITIONS_CONF, original_partitions)
