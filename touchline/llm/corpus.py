"""Spark helpers shared by the operators: chunked text processing, id deduplication and filtering, and sampling."""

import uuid
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    desc,
    explode,
    greatest,
    isnotnull,
    lit,
    make_valid_utf8,
    shiftrightunsigned,
    substr,
    transform,
    xxhash64,
)

from touchline.llm.arrays import get_binary_buffers, iter_chunk_ranges
from touchline.operators.keys import first_per_key
from touchline.runtime import written

# Maximum text per chunk, whose working arrays need about 50x as much memory. A longer text gets its own chunk.
PORTION_BYTES = 1 << 20


def readable(text: str | Column) -> Column:
    """Sanitize a text column, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return coalesce(make_valid_utf8(text), lit(""))


def split_batches(
    batches: Iterable[pa.RecordBatch], text: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks of at most ``PORTION_BYTES`` of text. A longer text gets its own chunk."""
    for batch in batches:
        for start, end in iter_chunk_ranges(
            get_binary_buffers(batch[text])[1], PORTION_BYTES
        ):
            yield batch[start:end]


def apply_text_udf(
    func: Callable[[pa.Array], pa.Array], result_type: str, text: str | Column
) -> Column:
    """Apply ``func`` as an Arrow UDF to chunks of text sanitized by ``readable``, giving one result per text."""

    def process_chunks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for start, end in iter_chunk_ranges(
                get_binary_buffers(texts)[1], PORTION_BYTES
            ):
                yield func(texts[start:end])

    return arrow_udf(process_chunks, result_type)(readable(text))


def expand_struct(rows: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of ``struct`` as top-level columns, replacing any with the same names.

    The struct goes through ``explode``, since Spark would otherwise recompute it for every filter on one of its fields.
    """
    temp_col = _temp_column_name()
    struct_df = rows.withColumn(temp_col, explode(array(struct)))
    return (
        struct_df.drop(*struct_df.schema[temp_col].dataType.names)
        .select("*", f"{temp_col}.*")
        .drop(temp_col)
    )


def deduplicate_by_id(
    rows: DataFrame, id_column: str, content_column: str
) -> DataFrame:
    """Drop rows with a null id and keep the row with the greatest ``content_column`` for each id.

    The ids are checked for duplicates first, which avoids shuffling the content when they are already unique.
    """
    rows = rows.where(isnotnull(id_column))
    if rows.groupBy(col(id_column).alias("id")).count().where("count > 1").isEmpty():
        return rows
    temp_col = _temp_column_name()
    row_number = F.row_number().over(
        Window.partitionBy(id_column).orderBy(desc(content_column))
    )
    return (
        rows.withColumn(temp_col, row_number).where(col(temp_col) == 1).drop(temp_col)
    )


def exclude_ids(rows: DataFrame, id_column: str, excluded_df: DataFrame) -> DataFrame:
    """Drop rows whose id is in the first column of ``excluded_df``, using a null-safe anti join.

    The ids are materialized first, so that Spark knows their size and broadcasts them only if the set is small.
    """
    temp_col = _temp_column_name()
    ids_df = written(excluded_df.select(excluded_df[0].alias(temp_col)).distinct())
    return rows.join(ids_df, col(id_column).eqNullSafe(col(temp_col)), "left_anti")


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once no matter how often ``func`` references it."""
    return transform(array(value), func)[0]


def chance(*columns: str | Column) -> Column:
    """Hash the columns to a pseudorandom number in [0, 1) that is deterministic across runs and retries."""
    return shiftrightunsigned(xxhash64(*columns), 11) / 2**53


def sample(
    rows: DataFrame, size: int, key: str, share: Column | None = None
) -> DataFrame:
    """Sample at most ``size`` rows with distinct ``key`` values, independently of how ``rows`` is partitioned.

    ``share`` is the approximate sampling fraction, applied during the scan. It defaults to the fraction that yields
    ``size`` rows. If too many rows are sampled, all fractions are scaled down by the same factor.
    """
    share = lit(size / max(rows.count(), 1)) if share is None else share
    sampled_df = first_per_key(rows.where(chance(key) < share), [key], rows.columns)
    return sampled_df.orderBy(chance(key) / share, chance(key), key).limit(size)


def sample_excerpt(text: str | Column, length: int) -> Column:
    """Extract up to ``length`` characters at a pseudorandom offset, to limit the size of a training example."""
    text = readable(text)
    return substr(
        text,
        (chance(text) * greatest(F.length(text) - length, lit(0))).cast("int") + 1,
        lit(length),
    )


def _temp_column_name() -> str:
    return f"_{uuid.uuid4().hex}"
