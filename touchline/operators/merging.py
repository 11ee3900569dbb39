"""Upsert corrections into a table and deduplicate a table by id."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_count, bit_or, col, count, expr, lit, when

from touchline import schemas
from touchline.functions.values import fingerprint
from touchline.operators.keys import (
    bloom_exclude,
    first_per_key,
    bloom_prefilter,
    semi_join,
    unseen,
)
from touchline.runtime import materialize, written

TOLERANCE = 1e-9


def upsert(stored: DataFrame, source: DataFrame) -> DataFrame:
    """Upsert ``source``, which has one row per id: replace all stored rows with a matching id and insert new ids.

    ``action`` records the outcome: inserted, updated, unchanged, or kept for a row with no match in ``source``.
    ``changed_columns`` counts the columns in which any stored row for the id differed from the source row.
    """
    source_rows = source.join(_changed_columns(stored, source), "id", "left")
    changed_count = col("changed_columns")
    action = (
        when(changed_count.isNull(), "inserted")
        .when(changed_count == 0, "unchanged")
        .otherwise("updated")
    )
    upserted = source_rows.select(
        *stored.columns, action.alias("action"), changed_count
    )
    unmatched = unseen(stored, source).withColumn("action", lit("kept"))
    return upserted.unionByName(unmatched, allowMissingColumns=True).fillna(
        0, "changed_columns"
    )


def _changed_columns(stored: DataFrame, source: DataFrame) -> DataFrame:
    """Count the changed columns per id. A bitmask per stored row lets duplicate ids be aggregated map-side."""

    def equality_sql(name: str) -> str:
        if stored.schema[name].dataType == schemas.DECIMAL:
            return f"old.{name} <=> new.{name} OR abs(old.{name} - new.{name}) <= {TOLERANCE}"
        return f"old.{name} <=> new.{name}"

    bitmask = " | ".join(
        f"IF({equality_sql(name)}, 0L, {1 << bit}L)"
        for bit, name in enumerate(stored.columns)
    )
    joined = stored.alias("old").join(source.alias("new"), expr("old.id = new.id"))
    differences = joined.selectExpr("new.id", f"{bitmask} AS bits")
    return differences.groupBy("id").agg(
        bit_count(bit_or("bits")).cast("bigint").alias("changed_columns")
    )


def versions(table: DataFrame, *kept: str) -> DataFrame:
    """Return the ``id``, ``kept`` columns, fingerprint and number of ``copies`` of each distinct row."""
    return table.groupBy("id", *kept, fingerprint(table.columns).alias("mark")).agg(
        count("*").alias("copies")
    )


def split_duplicate_candidates(table: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split a table into rows with a guaranteed unique id and duplicate candidates. Only ids are shuffled.

    The candidates are all rows with a duplicate id plus a few false positives. They are written out for cheap reuse.
    """
    duplicate_ids = materialize(table.groupBy("id").count().where("count > 1"))
    return bloom_exclude(table, duplicate_ids, ["id"]), written(
        bloom_prefilter(table, duplicate_ids, ["id"])
    )


def split_conflicts(
    table: DataFrame, conflicting_ids: DataFrame, prefer_smallest: str | None = None
) -> tuple[DataFrame, DataFrame]:
    """Split the distinct rows of a table into accepted and rejected rows.

    For each conflicting id, the row with the smallest value in ``prefer_smallest`` is accepted.
    Without that column the conflict cannot be resolved, so all rows for the id are rejected.
    """
    non_conflicting = _deduplicate_rows(unseen(table, conflicting_ids))
    conflicting = _deduplicate_rows(semi_join(table, conflicting_ids))
    if prefer_smallest is None:
        return non_conflicting, conflicting
    resolved = first_per_key(conflicting, ["id"], [prefer_smallest])
    return non_conflicting.unionByName(resolved), unseen(
        conflicting, resolved, table.columns
    )


def _deduplicate_rows(rows: DataFrame) -> DataFrame:
    """Drop exact duplicates, rebalancing first so that no task holds all rows of an input file or a hot id."""
    return (
        rows.withColumn("_mark", fingerprint(rows.columns))
        .hint("rebalance", "_mark")
        .drop("_mark")
        .distinct()
    )
