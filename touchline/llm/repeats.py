"""Exact substring deduplication (Lee et al., ACL 2022), using a suffix array built one bucket at a time.

A *window* is a substring of the configured length. Its *anchor* (minimizer) is its n-gram with the lowest hash, so
equal windows have equal anchors, and a few dozen consecutive windows share the same one.

1. Count the anchors. Windows whose anchor occurs once cannot be duplicates, so they are not shuffled to a bucket.
2. Shuffle consecutive windows that share a duplicate anchor to its bucket as one *segment*. Hot anchors are split
   across more, longer keys to limit skew.
3. Sort the suffixes in each bucket with deep-shallow sorting. Of equal windows, all but the earliest are duplicates.
4. Remove the spans covered by duplicate windows from the documents.

Hashes only determine the bucket in which a suffix is sorted. Duplicates are always confirmed by comparing bytes.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_list, lit, struct, when

from touchline.llm import corpus
from touchline.llm.arrays import (
    RollingHash,
    binary_array,
    lengths_to_offsets,
    get_binary_buffers,
    run_start_mask,
    hash_columns,
    list_array,
    mix64,
    segment_ids,
    iter_chunk_ranges,
    concat_ranges,
    run_offsets,
    struct_array,
)
from touchline.llm.suffix_sort import SHALLOW_SORT_BYTES, compute_suffix_ranks
from touchline.operators.keys import look_up
from touchline.runtime import written

ANCHOR_SCHEMA = "anchor bigint, id bigint, ordinal int, stands_for int"
SEGMENT_SCHEMA = (
    "bucket bigint, id bigint, start int, windows int, lead int, bytes binary"
)
DEDUPLICATED_SCHEMA = "id bigint, n_bytes bigint, removed array<struct<start: bigint, end: bigint>>, kept binary"
SORTED_AT_ONCE = 1 << 17


@dataclass(frozen=True)
class WindowConfig:
    """The window ``length`` in bytes, plus skew settings that affect performance but never the result.

    If an anchor occurs more than ``crowded`` times, its windows are bucketed by the bytes common to ``narrow``
    consecutive windows. If it occurs more than ``packed`` times, each window is bucketed by all of its bytes. This
    caps the number of distinct segments per bucket.
    """

    length: int = 100
    crowded: int = 1024
    packed: int = 65_536
    narrow: int = 16

    def __post_init__(self):
        if self.length < SHALLOW_SORT_BYTES:
            raise ValueError(f"Repeats must have at least {SHALLOW_SORT_BYTES} bytes.")

    @property
    def gram(self) -> int:
        """The length of an anchor n-gram in bytes."""
        return self.length // 3

    @property
    def grams(self) -> int:
        """The number of n-grams in a window."""
        return self.length - self.gram + 1


def remove_duplicate_substrings(
    docs: DataFrame,
    id_column: str = "doc_id",
    text: str = "text",
    windows: WindowConfig = WindowConfig(),
) -> DataFrame:
    """Remove duplicate substrings from documents, keeping the first occurrence.

    Returns one row per document: its integer id, ``n_bytes``, the maximal ``removed`` spans and the ``kept`` bytes.

    A byte of the UTF-8 text is removed if it is covered by a window that also occurs earlier, either in a document
    with a lower id or at a lower offset in the same document. Windows are compared on the original input, may overlap
    and never cross document boundaries. ``kept`` is binary because a span boundary can split a multi-byte character.

    Null texts are treated as empty, and texts are never truncated. Rows with a null id are dropped, and rows are
    deduplicated by id, keeping the greatest text. Other columns are ignored.
    """
    texts = corpus.deduplicate_by_id(docs, id_column, text).select(
        col(id_column).cast("bigint").alias("id"),
        coalesce(text, lit("")).cast("binary").alias("text"),
    )
    candidate_docs = texts.join(_find_duplicate_anchors(texts, windows), "id")
    segments = _sort_deterministically(candidate_docs).mapInArrow(
        partial(_extract_segments, windows), SEGMENT_SCHEMA
    )
    bucketed = segments.repartition("bucket").sortWithinPartitions(
        "bucket", "id", "start"
    )
    duplicates = bucketed.mapInArrow(
        partial(_find_duplicate_windows, windows), "id bigint, start int, windows int"
    )
    duplicates_by_doc = duplicates.groupBy("id").agg(
        collect_list(struct("start", "windows")).alias("repeats")
    )
    deduplicated = texts.join(duplicates_by_doc, "id", "left").mapInArrow(
        partial(_remove_duplicate_spans, windows), DEDUPLICATED_SCHEMA
    )
    return deduplicated.withColumnRenamed("id", id_column)


def _sort_deterministically(texts: DataFrame) -> DataFrame:
    """Sort each partition by id so that a retried task sees the same batches.

    This is required because a row's shuffle key depends on the other rows in its batch.
    """
    return texts.sortWithinPartitions("id")


def _find_duplicate_anchors(texts: DataFrame, windows: WindowConfig) -> DataFrame:
    """Return ``marks`` for each document with duplicate anchors: their ordinals, plus total counts for hot anchors.

    Counts are pre-aggregated onto an anchor's first occurrence in each batch. Its other occurrences are known
    duplicates and are salted by document id, so a hot anchor cannot overload a single task.
    """
    anchors = _sort_deterministically(texts).mapInArrow(
        partial(_emit_distinct_anchors, windows), ANCHOR_SCHEMA
    )
    window_spec = Window.partitionBy("anchor", when(col("stands_for") == 0, col("id")))
    total = F.sum("stands_for").over(window_spec).alias("total")
    duplicate_anchors = written(
        anchors.select("anchor", "id", "ordinal", total).where("total != 1")
    )
    hot_anchors = (
        duplicate_anchors.where(col("total") > windows.crowded)
        .select("anchor", "total")
        .distinct()
    )
    marks = look_up(
        duplicate_anchors.drop("total"), written(hot_anchors), ["anchor"]
    ).fillna({"total": 2})
    return marks.groupBy("id").agg(
        collect_list(struct("ordinal", "total")).alias("marks")
    )


class _Anchors:
    """The anchors of a batch of texts, in order.

    The anchor at byte offset ``place`` is shared by ``count`` consecutive windows, starting at offset ``first``.
    """

    def __init__(self, texts: pa.Array, windows: WindowConfig):
        self.data, self.text_bounds = get_binary_buffers(texts)
        self.slices = RollingHash(self.data)
        num_grams = max(len(self.data) - windows.gram + 1, 0)
        hashes = self.slices.of(
            slice(0, num_grams), slice(windows.gram, windows.gram + num_grams)
        )
        minimizers = hashes & np.uint64(0xFFFFFFFF << 32) | np.arange(
            num_grams, dtype=np.uint64
        )
        span = 1
        while span < windows.grams:
            step = min(span, windows.grams - span)
            minimizers = np.minimum(minimizers[:-step], minimizers[step:])
            span = span + step
        starts = concat_ranges(
            self.text_bounds[:-1],
            np.maximum(np.diff(self.text_bounds) - windows.length + 1, 0),
        )
        run_bounds = run_offsets(minimizers[starts])
        self.first = starts[run_bounds[:-1]]
        self.count = np.diff(run_bounds)
        self.place = (minimizers[self.first] & np.uint64(0xFFFFFFFF)).view(np.int64)
        self.hashes = mix64(hashes[self.place]).view(np.int64)
        self.bounds = np.searchsorted(self.first, self.text_bounds)
        self.text = segment_ids(self.bounds)


class _Pieces(NamedTuple):
    """Segments of ``windows`` consecutive windows, each at offset ``first``, ``lead`` bytes before its bucket key."""

    bucket: np.ndarray
    first: np.ndarray
    windows: np.ndarray
    lead: np.ndarray

    def take(self, indices: np.ndarray) -> "_Pieces":
        return _Pieces(*(column[indices] for column in self))

    def repeated(self, data: np.ndarray, length: int) -> np.ndarray:
        """Return a mask of the windows that duplicate one in an earlier segment. Segments must be sorted by bucket.

        Suffixes can only be equal if they start at the same distance before the key, which subdivides each bucket.
        """
        starts = concat_ranges(self.first, self.windows)
        segment_idx = segment_ids(lengths_to_offsets(self.windows))
        sub_buckets = (
            np.cumsum(run_start_mask(self.bucket)) * length + self.first + self.lead
        )[segment_idx] - starts
        order = np.argsort(sub_buckets, kind="stable")
        ranks = compute_suffix_ranks(
            data, starts[order], run_offsets(sub_buckets[order]), length
        )
        first_occurrence = np.full(len(order), len(order))
        np.minimum.at(first_occurrence, ranks, order)
        is_duplicate = np.empty(len(order), bool)
        is_duplicate[order] = first_occurrence[ranks] != order
        return is_duplicate

    def with_news(self, is_duplicate: np.ndarray) -> np.ndarray:
        """Return a mask of the segments that contain at least one non-duplicate window."""
        return ~np.logical_and.reduceat(
            is_duplicate, lengths_to_offsets(self.windows)[:-1]
        )


def _emit_distinct_anchors(
    windows: WindowConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the distinct anchors of each text, with their ordinals within that text."""
    for batch in corpus.split_batches(batches):
        anchors = _Anchors(batch["text"], windows)
        _, first_idx, anchor_codes, counts = np.unique_all(anchors.hashes)
        partial_counts = np.zeros(len(anchor_codes), np.int32)
        partial_counts[first_idx] = counts
        _, distinct_idx = np.unique(
            anchors.text << 32 | anchor_codes, return_index=True
        )
        text_idx = anchors.text[distinct_idx]
        ordinals = (distinct_idx - anchors.bounds[text_idx]).astype(np.int32)
        columns = [
            anchors.hashes[distinct_idx],
            batch["id"].take(text_idx),
            ordinals,
            partial_counts[distinct_idx],
        ]
        yield pa.record_batch(columns, ["anchor", "id", "ordinal", "stands_for"])


def _extract_segments(
    windows: WindowConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the segments around the duplicate anchors listed in ``marks``.

    Segments that share a bucket within a batch are first deduplicated map-side, and those made up entirely of
    duplicates are emitted without their bytes. A passage shared by millions of documents is thus shuffled only once
    per batch.
    """
    for batch in corpus.split_batches(batches):
        anchors = _Anchors(batch["text"], windows)
        marks = batch["marks"]
        anchor_codes, unique_hashes = pd.factorize(anchors.hashes)
        marked_idx = (
            np.repeat(anchors.bounds[:-1], marks.value_lengths())
            + marks.flatten().field("ordinal").to_numpy()
        )
        totals = np.ones(len(unique_hashes), np.int64)
        totals[anchor_codes[marked_idx]] = marks.flatten().field("total")
        anchor_idx, segments = _build_anchor_segments(
            anchors, totals[anchor_codes], windows
        )

        is_pending = np.ones(len(anchor_idx), bool)
        colliding_idx = np.flatnonzero(pd.Index(segments.bucket).duplicated(keep=False))
        colliding_idx = colliding_idx[
            np.argsort(segments.bucket[colliding_idx], kind="stable")
        ]
        for start, end in iter_chunk_ranges(
            lengths_to_offsets(segments.windows[colliding_idx]), SORTED_AT_ONCE
        ):
            chunk = segments.take(colliding_idx[start:end])
            is_pending[colliding_idx[start:end]] = chunk.with_news(
                chunk.repeated(anchors.data, windows.length)
            )
        yield _rows(
            segments,
            is_pending,
            anchors,
            anchors.text[anchor_idx],
            batch["id"].to_numpy(),
            windows,
        )


def _build_anchor_segments(
    anchors: _Anchors, totals: np.ndarray, windows: WindowConfig
) -> tuple[np.ndarray, _Pieces]:
    """Build the segments of all duplicate anchors, in order, and return their anchor indices and the segments.

    Windows are grouped into bands by distance from the anchor. A band's key is the bytes common to all its windows.
    """
    duplicate_idx = np.flatnonzero(totals > 1)
    width = np.select(
        [totals > windows.packed, totals > windows.crowded],
        [1, windows.narrow],
        windows.grams,
    )
    max_dist = anchors.place - anchors.first
    min_dist = max_dist - anchors.count + 1
    band_counts = (max_dist // width - min_dist // width + 1)[duplicate_idx]
    anchor_idx = np.repeat(duplicate_idx, band_counts)
    position, width, max_dist, min_dist = (
        column[anchor_idx] for column in (anchors.place, width, max_dist, min_dist)
    )
    band_min = (max_dist // width - concat_ranges(0, band_counts)) * width
    band_max = np.minimum(band_min + width, windows.grams) - 1
    bucket = mix64(
        anchors.slices.of(position - band_min, position - band_max + windows.length)
    ).view(np.int64)
    band_max = np.minimum(band_max, max_dist)
    return anchor_idx, _Pieces(
        bucket,
        position - band_max,
        band_max - np.maximum(band_min, min_dist) + 1,
        band_max - band_min,
    )


def _rows(
    segments: _Pieces,
    is_pending: np.ndarray,
    anchors: _Anchors,
    text: np.ndarray,
    ids: np.ndarray,
    windows: WindowConfig,
) -> pa.RecordBatch:
    """Build a ``SEGMENT_SCHEMA`` batch. Known duplicates are merged where adjacent and spread across all buckets."""
    extends_prev = (
        ~is_pending
        & np.roll(~is_pending, 1)
        & (segments.first == np.roll(segments.first + segments.windows, 1))
    )
    run_starts = np.flatnonzero(~extends_prev)
    counts = np.diff(
        lengths_to_offsets(segments.windows)[np.append(run_starts, len(extends_prev))]
    )
    segments = segments.take(run_starts)
    is_pending = is_pending[run_starts]
    text = text[run_starts]
    starts = segments.first - anchors.text_bounds[text]
    sizes = (counts + windows.length - 1) * is_pending
    return pa.record_batch(
        {
            "bucket": np.where(
                is_pending,
                segments.bucket,
                hash_columns(ids[text], starts).view(np.int64),
            ),
            "id": ids[text],
            "start": starts.astype(np.int32),
            "windows": counts.astype(np.int32),
            "lead": segments.lead.astype(np.int32),
            "bytes": binary_array(
                anchors.data[concat_ranges(segments.first, sizes)],
                lengths_to_offsets(sizes),
            ),
        }
    )


def _find_duplicate_windows(
    windows: WindowConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield runs of duplicate windows.

    A bucket can continue into the next chunk, so its segments that contain a non-duplicate window are carried over.
    """
    carryover = []
    for batch in batches:
        is_known_duplicate = np.diff(get_binary_buffers(batch["bytes"])[1]) == 0
        yield batch.select(["id", "start", "windows"]).filter(is_known_duplicate)
        batch = batch.filter(~is_known_duplicate)
        for chunk_start, chunk_end in iter_chunk_ranges(
            lengths_to_offsets(batch["windows"].to_numpy()), SORTED_AT_ONCE
        ):
            chunk = pa.concat_batches([*carryover, batch[chunk_start:chunk_end]])
            data, bounds = get_binary_buffers(chunk["bytes"])
            bucket, counts, lead, start = (
                chunk[name].to_numpy()
                for name in ("bucket", "windows", "lead", "start")
            )
            segments = _Pieces(bucket, bounds[:-1], counts, lead)
            is_duplicate = segments.repeated(data, windows.length)
            carryover = [
                chunk.filter((bucket == bucket[-1]) & segments.with_news(is_duplicate))
            ]

            segment_idx = segment_ids(lengths_to_offsets(counts))
            run_bounds = run_offsets(segment_idx, is_duplicate)
            run_starts, lengths = (
                arr[is_duplicate[run_bounds[:-1]]]
                for arr in (run_bounds[:-1], np.diff(run_bounds))
            )
            offsets = (
                run_starts
                - lengths_to_offsets(counts)[segment_idx[run_starts]]
                + start[segment_idx[run_starts]]
            )
            columns = [
                chunk["id"].take(segment_idx[run_starts]),
                offsets.astype(np.int32),
                lengths.astype(np.int32),
            ]
            yield pa.record_batch(columns, ["id", "start", "windows"])


def _remove_duplicate_spans(
    windows: WindowConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in corpus.split_batches(batches):
        data, bounds = get_binary_buffers(batch["text"])
        duplicates = batch["repeats"].flatten()
        text_idx = segment_ids(
            lengths_to_offsets(batch["repeats"].value_lengths().fill_null(0).to_numpy())
        )
        starts = bounds[text_idx] + duplicates.field("start").to_numpy()
        order = np.argsort(starts)
        max_end = np.maximum.accumulate(
            (starts + duplicates.field("windows").to_numpy() + windows.length - 1)[
                order
            ]
        )
        is_span_start = run_start_mask(text_idx) | (starts[order] > np.roll(max_end, 1))
        text_idx = text_idx[is_span_start]
        starts = starts[order][is_span_start]
        ends = max_end[np.roll(is_span_start, -1)]

        cut_points = np.concatenate(
            [[0], np.column_stack([starts, ends]).ravel(), [len(data)]]
        )
        retained_bytes = data[
            np.repeat(np.arange(len(cut_points) - 1) % 2 == 0, np.diff(cut_points))
        ]
        span_bounds = np.searchsorted(text_idx, np.arange(len(bounds)))
        yield pa.record_batch(
            {
                "id": batch["id"],
                "n_bytes": np.diff(bounds),
                "removed": list_array(
                    struct_array(
                        start=starts - bounds[text_idx], end=ends - bounds[text_idx]
                    ),
                    span_bounds,
                ),
                "kept": binary_array(
                    retained_bytes,
                    bounds - lengths_to_offsets(ends - starts)[span_bounds],
                ),
            }
        )
