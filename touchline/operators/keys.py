"""Skew-tolerant deduplication, joins and filtering by key."""

from collections.abc import Iterable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, broadcast, desc, expr, isnotnull, lit, xxhash64

from touchline import settings
from touchline.runtime import count_input_files


def first_per_key(
    rows: DataFrame, key: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return the first row for each key, ordered by ``order_cols``."""
    return _top_per_key(rows, key, map(asc, order_cols))


def last_per_key(
    rows: DataFrame, key: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return the last row for each key, ordered by ``order_cols``."""
    return _top_per_key(rows, key, map(desc, order_cols))


def _top_per_key(
    rows: DataFrame, key: Sequence[str], sort_exprs: Iterable[Column]
) -> DataFrame:
    """Return the top row per key. Spark also applies the limit before the shuffle, so each task emits one row per key."""
    row_number = F.row_number().over(Window.partitionBy(*key).orderBy(*sort_exprs))
    return rows.withColumn("_nth", row_number).where("_nth = 1").drop("_nth")


def look_up(
    rows: DataFrame, entries: DataFrame, key: Sequence[str], how: str = "left"
) -> DataFrame:
    """Null-safe join of ``rows``, which may be heavily skewed, to ``entries``, which has few rows per key.

    Spark splits a hot key across tasks only when both join sides come directly from a shuffle, which a side
    just aggregated by that key does not. The null-safe comparison forces a separate shuffle for each side.
    A left join also prevents Spark from broadcasting ``rows``, which would leave a hot key in a single task.
    """
    key_aliases = {name: f"_entry_{name}" for name in key}
    join_condition = expr(
        " AND ".join(f"{name} <=> {alias}" for name, alias in key_aliases.items())
    )
    return rows.join(entries.withColumnsRenamed(key_aliases), join_condition, how).drop(
        *key_aliases.values()
    )


def unseen(
    rows: DataFrame, reference: DataFrame, key: Sequence[str] = ("id",)
) -> DataFrame:
    """Return the ``rows`` whose key is not in ``reference`` (anti join). Duplicates are preserved."""
    return look_up(rows, reference.select(*key).distinct(), key, "left_anti")


def semi_join(
    rows: DataFrame, reference: DataFrame, key: Sequence[str] = ("id",)
) -> DataFrame:
    """Return the ``rows`` whose key is in ``reference``."""
    return look_up(rows, reference.select(*key).distinct(), key, "left_semi")


def with_presence(rows: DataFrame, other: DataFrame, flag: str) -> DataFrame:
    """Add a boolean ``flag`` column indicating whether the row has a match in ``other`` on all of ``other``'s columns."""
    flagged_keys = other.distinct().withColumn(flag, lit(True))
    return look_up(rows, flagged_keys, other.columns).withColumn(flag, isnotnull(flag))


def bloom_prefilter(
    rows: DataFrame, filter_keys: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Drop nearly all ``rows`` whose key is not in ``filter_keys`` during the scan, ahead of an exact join.

    Each key sets three bits in one word of a Bloom filter. The filter has at most ``settings.get_key_filter_words``
    rows regardless of key count, so it can always be broadcast; more keys only raise the false positive rate.
    """
    return _join_bloom_filter(rows, filter_keys, key, "left_semi")


def bloom_exclude(
    rows: DataFrame, filter_keys: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return exactly the ``rows`` that ``bloom_prefilter`` drops. None of their keys is in ``filter_keys``."""
    return _join_bloom_filter(rows, filter_keys, key, "left_anti")


def _join_bloom_filter(
    rows: DataFrame, filter_keys: DataFrame, key: Sequence[str], how: str
) -> DataFrame:
    key_hash = f"xxhash64({', '.join(key)})"
    word_index = (
        f"pmod({key_hash} >> 18, {settings.get_key_filter_words(rows.sparkSession)})"
    )
    bitmask = " | ".join(
        f"shiftleft(1L, int(({key_hash} >> {shift}) & 63))" for shift in (0, 6, 12)
    )
    bloom_filter = filter_keys.groupBy(expr(f"{word_index} AS _word")).agg(
        expr(f"bit_or({bitmask}) AS _bits")
    )
    return rows.join(
        broadcast(bloom_filter),
        expr(f"{word_index} = _word AND (({bitmask}) & ~_bits) = 0"),
        how,
    )


def prune_files_by_key(
    rows: DataFrame, filter_keys: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Apply ``bloom_prefilter`` to wide rows read directly from files, skipping files that have no matching key.

    A key-only scan finds the matching files. The driver already holds the file listing, so collecting them is safe.
    """
    if (
        count_input_files(rows) > 1
        and (file_hash := _source_file_hash(rows)) is not None
    ):
        candidate_keys = bloom_prefilter(
            rows.select(*key, file_hash.alias("_file")), filter_keys, key
        )
        matching_files = (
            semi_join(candidate_keys, filter_keys, key)
            .select("_file")
            .distinct()
            .toArrow()["_file"]
        )
        hash_literals = "".join(
            f", {hash_value}L" for hash_value in matching_files.to_pylist()
        )
        rows = rows.where(f"xxhash64(_metadata.file_path) IN (NULL{hash_literals})")
    return bloom_prefilter(rows, filter_keys, key)


def _source_file_hash(rows: DataFrame) -> Column | None:
    try:
        return xxhash64(rows.metadataColumn("_metadata")["file_path"])
    except AnalysisException:
        return None
