"""Latent semantic analysis of passages: TF-IDF weights reduced by a distributed randomised SVD.

The decomposition follows Halko, Martinsson and Tropp (SIAM Review 2011). The passage-term matrix is kept in sparse
form on shared storage. Each task multiplies by its own rows, and Spark sums the partial products.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from touchline.llm import corpus
from touchline.llm.arrays import (
    RollingHash,
    lengths_to_offsets,
    get_binary_buffers,
    run_start_mask,
    list_array,
    segment_ids,
    iter_chunk_ranges,
    concat_ranges,
    run_offsets,
)
from touchline.llm.words import TokenizedTexts
from touchline.runtime import materialize

# Passages are sliding windows of 2 * STRIDE words, starting every STRIDE words.
STRIDE = 16
# Terms beyond this limit share columns, which bounds the size of every matrix collected or sent to executors.
MAX_COLUMNS = 1 << 15
OVERSAMPLING = 8
# Texts and matrices are processed in chunks that fit in the CPU cache.
BATCH_BYTES = 1 << 18
BATCH_ROWS = 512
BUNDLE_SIZE = 8
STRIPE_SIZE = 1 << 12


class Counts:
    """A sparse term count matrix with one row per passage.

    ``column`` holds the column index of every in-vocabulary word, ``sizes`` the number of such words in each stride,
    and ``opens`` whether each stride starts a passage.
    """

    PARTS = {
        "column": np.min_scalar_type(MAX_COLUMNS),
        "sizes": np.uint8,
        "opens": bool,
    }

    def __init__(self, column: np.ndarray, sizes: np.ndarray, opens: np.ndarray):
        self._column, self._sizes, self._opens = map(
            np.asarray, (column, sizes, opens), self.PARTS.values()
        )
        self._stride = segment_ids(lengths_to_offsets(sizes))
        self._first = np.flatnonzero(opens)

    def __len__(self) -> int:
        return len(self._first)

    def packed(self) -> dict[str, bytes]:
        """Serialise the arrays in ``PARTS`` to a row of binary values."""
        return {
            name: array.tobytes()
            for name, array in zip(self.PARTS, (self._column, self._sizes, self._opens))
        }

    @staticmethod
    def unpacked(row: dict[str, bytes]) -> "Counts":
        """Deserialise a row produced by ``packed``."""
        return Counts(
            *(np.frombuffer(row[name], dtype) for name, dtype in Counts.PARTS.items())
        )

    def frequencies(self, num_columns: int) -> np.ndarray:
        """Return each column's document frequency: the number of passages that contain its term."""
        order = np.argsort(self._column, kind="stable")
        column = self._column.take(order)
        stride = self._stride.take(order)
        # A word counts for the passages that start and end at its stride, unless an earlier occurrence already did.
        gap = np.where(run_start_mask(column), 2, np.diff(stride, prepend=0))
        new_in_current = (gap > 0) & self._opens.take(stride)
        new_in_previous = (gap > 1) & self._opens.take(stride - 1)
        return np.bincount(column[new_in_current], minlength=num_columns) + np.bincount(
            column[new_in_previous], minlength=num_columns
        )

    def times(self, matrix: np.ndarray) -> np.ndarray:
        """Return ``counts @ matrix``, with one row per passage."""
        return self._by_opening_stride(matrix).take(self._first, axis=0)

    def transposed_times(self, matrix: np.ndarray, num_columns: int) -> np.ndarray:
        """Return ``counts.T @ matrix``, with one row per term column."""
        stride_rows = np.zeros((len(self._opens), matrix.shape[1]), matrix.dtype)
        stride_rows[self._first] = matrix
        return self._by_column(stride_rows, num_columns)

    def gram_times(self, matrix: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Return ``counts.T @ diag(weights) @ counts @ matrix``, given one weight per passage."""
        scale = np.zeros((len(self._opens), 1), matrix.dtype)
        scale[self._first, 0] = weights
        stride_rows = self._by_opening_stride(matrix)
        stride_rows *= scale
        return self._by_column(stride_rows, len(matrix))

    def _by_opening_stride(self, matrix: np.ndarray) -> np.ndarray:
        """For each stride, sum the ``matrix`` rows for the words in that stride and the next."""
        return _add_next_row_in_place(
            _sum_row_groups(matrix, self._column, self._sizes)
        )

    def _by_column(self, stride_rows: np.ndarray, num_columns: int) -> np.ndarray:
        """Compute the transposed product, overwriting ``stride_rows``.

        ``stride_rows`` holds the row of the passage starting at each stride, or zeros if none starts there. Each
        column's occurrences are summed by tree reduction, in bundles of at most ``BUNDLE_SIZE``.
        """
        sums = _add_next_row_in_place(stride_rows[::-1])[::-1]
        rows = self._stride.take(np.argsort(self._column, kind="stable"))
        counts = np.bincount(self._column, minlength=num_columns)
        product = np.zeros((num_columns, sums.shape[1]), sums.dtype)
        while len(rows):
            bundle_counts = -(-counts // BUNDLE_SIZE)
            offsets = lengths_to_offsets(bundle_counts)
            sums = _sum_row_groups(
                sums,
                rows,
                np.minimum(
                    np.repeat(counts, bundle_counts)
                    - concat_ranges(0, bundle_counts) * BUNDLE_SIZE,
                    BUNDLE_SIZE,
                ),
            )
            product[bundle_counts == 1] = sums[offsets[:-1][bundle_counts == 1]]
            counts = np.where(bundle_counts > 1, bundle_counts, 0)
            rows = concat_ranges(offsets[:-1], counts)
        return product


class Passages(Counts):
    """The overlapping passages of a batch of texts.

    ``term`` is each word's vocabulary index, or -1 if unknown, and ``word_bounds`` holds the word offsets of the texts.
    For each passage, ``text`` is the index of its source text and ``start`` is its word offset within that text.
    """

    def __init__(self, texts: pa.Array, vocabulary: pd.Index):
        self.term, lengths = _terms(texts, vocabulary)
        self.word_bounds = lengths_to_offsets(lengths)
        self._hashes = vocabulary.to_numpy()
        passage_counts = np.maximum(-(-lengths // STRIDE), 2) - 1
        self._bounds = lengths_to_offsets(passage_counts)
        self.text = segment_ids(self._bounds)
        self.start = concat_ranges(0, passage_counts) * STRIDE
        stride_bounds = lengths_to_offsets(passage_counts + 1)
        opens = np.ones(stride_bounds[-1], bool)
        opens[stride_bounds[1:] - 1] = False
        self._known = np.flatnonzero(self.term >= 0)
        shifts = stride_bounds[:-1] * STRIDE - self.word_bounds[:-1]
        stride = (
            self._known
            + np.repeat(shifts, np.diff(np.searchsorted(self._known, self.word_bounds)))
        ) // STRIDE
        super().__init__(
            self.term.take(self._known) % MAX_COLUMNS,
            np.bincount(stride, minlength=len(opens)),
            opens,
        )

    def phrases(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hash of every n-gram of ``length`` in-vocabulary words, and the last passage it starts in.

        N-grams are returned in order and never cross text boundaries.
        """
        last = self._known[length - 1 :]
        first = np.flatnonzero(last - self._known[: len(last)] == length - 1)
        text_ids = segment_ids(np.searchsorted(self._known[first], self.word_bounds))
        within_text = last[first] < self.word_bounds[text_ids + 1]
        first = first[within_text]
        text_ids = text_ids[within_text]
        passage_ids = (
            self._bounds[text_ids]
            + (self._known[first] - self.word_bounds[text_ids]) // STRIDE
        )
        hashes = RollingHash(self._hashes.take(self.term.take(self._known))).of(
            first, first + length
        )
        return hashes, np.minimum(passage_ids, self._bounds[text_ids + 1] - 1)

    def regions(
        self, text_ids: np.ndarray, start: np.ndarray, width: int
    ) -> np.ndarray:
        """Return a row of ``width`` term indices from ``start`` for each text, padded with -1 outside the text."""
        offsets = np.arange(width)
        lengths = self.word_bounds[text_ids + 1] - self.word_bounds[text_ids]
        regions = self.term.take(
            (self.word_bounds[text_ids] + start)[:, None] + offsets, mode="clip"
        )
        padded_rows = np.flatnonzero((start < 0) | (start + width > lengths))
        out_of_bounds = (offsets < -start[padded_rows, None]) | (
            offsets >= (lengths - start)[padded_rows, None]
        )
        regions[padded_rows] = np.where(out_of_bounds, -1, regions[padded_rows])
        return regions


def _terms(texts: pa.Array, vocabulary: pd.Index) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's vocabulary index (-1 if unknown) and each text's word count."""
    terms = [np.zeros(0, np.int32)]
    lengths = np.zeros(len(texts), np.int64)
    for start, end in iter_chunk_ranges(get_binary_buffers(texts)[1], BATCH_BYTES):
        words = TokenizedTexts(texts[start:end])
        terms.append(vocabulary.get_indexer(words.hashes).astype(np.int32))
        lengths[start:end] = np.diff(words.bounds)
    return np.concatenate(terms), lengths


def _sum_row_groups(
    matrix: np.ndarray, rows: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    """Sum the given ``rows`` of a matrix in consecutive groups of ``sizes``, which must be below 256.

    Groups of equal size are batched together.
    """
    sums = np.empty((len(sizes), matrix.shape[1]), matrix.dtype)
    offsets = lengths_to_offsets(sizes)
    order = np.argsort(sizes.astype(np.uint8), kind="stable")
    for start, end in pairwise(run_offsets(sizes[order]).tolist()):
        groups = order[start:end]
        size = int(sizes[order[start]])
        row_indices = rows.take(offsets[groups] + np.arange(size)[:, None])
        step = BATCH_ROWS // max(size, 1)
        for i in range(0, len(groups), step):
            sums[groups[i : i + step]] = np.add.reduce(
                matrix.take(row_indices[:, i : i + step], axis=0)
            )
    return sums


def _add_next_row_in_place(matrix: np.ndarray) -> np.ndarray:
    """Add the next row to each row in place, working in chunks to avoid copying the matrix."""
    for start in range(0, len(matrix), BATCH_ROWS):
        chunk = matrix[start : start + BATCH_ROWS + 1]
        chunk[:-1] = chunk[:-1] + chunk[1:]
    return matrix


@dataclass(frozen=True)
class LatentSpace:
    """A fitted model: word hashes, each column's IDF, and the IDF-weighted right singular vectors."""

    vocabulary: pd.Index
    idf: np.ndarray
    projection: np.ndarray

    def embed(self, passages: Passages) -> np.ndarray:
        """Return a unit vector for each passage, or zeros if it has no in-vocabulary words."""
        vectors = passages.times(self.projection)
        vectors /= np.maximum(np.sqrt(np.einsum("ij,ij->i", vectors, vectors)), 1e-9)[
            :, None
        ]
        return vectors

    def weights(self, terms: np.ndarray) -> np.ndarray:
        """Return the inverse document frequency of in-vocabulary terms."""
        return self.idf[terms % MAX_COLUMNS]


def fit_space(
    vocabulary: pd.Index,
    texts: DataFrame,
    examples: DataFrame,
    rank: int,
    passes: int = 2,
) -> LatentSpace:
    """Compute IDF over all ``texts`` and fit the SVD on the passages of ``examples``, which needs a ``weight`` column.

    The examples are tokenised once and reused for every pass, and also for IDF if both are the same DataFrame.
    """
    num_columns = min(len(vocabulary), MAX_COLUMNS)
    example_counts = materialize(_build_term_counts(examples, vocabulary))
    corpus_counts = (
        example_counts
        if texts is examples
        else _build_term_counts(texts.withColumn("weight", lit(1.0)), vocabulary)
    )

    def count_frequencies(counts: Counts, _: np.ndarray) -> np.ndarray:
        return np.append(counts.frequencies(num_columns), len(counts))

    totals = _distributed_sum(corpus_counts, count_frequencies, (num_columns + 1,))
    idf = np.log((totals[-1] + 2) / (totals[:-1] + 1))[:, None]

    def multiply_by_gram(basis: np.ndarray) -> np.ndarray:
        weighted_basis = (idf * basis).astype(np.float32)
        return idf * _distributed_sum(
            example_counts,
            lambda counts, weights: counts.gram_times(weighted_basis, weights),
            basis.shape,
        )

    sketch = np.random.default_rng(0).standard_normal(
        (num_columns, rank + OVERSAMPLING)
    )
    for _ in range(passes):
        basis = np.linalg.qr(sketch).Q
        sketch = multiply_by_gram(basis)
    rotation = np.linalg.eigh(basis.T @ sketch).eigenvectors[:, ::-1]
    return LatentSpace(
        vocabulary, idf[:, 0], (idf * (basis @ rotation[:, :rank])).astype(np.float32)
    )


def _build_term_counts(texts: DataFrame, vocabulary: pd.Index) -> DataFrame:
    """Return one row per batch of texts, with its serialised ``Counts`` and passage ``weights``."""

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in corpus.split_batches(batches):
            passages = Passages(batch["text"], vocabulary)
            weights = batch["weight"].to_numpy().astype(np.float32)[passages.text]
            yield pa.RecordBatch.from_pylist(
                [passages.packed() | {"weights": weights.tobytes()}]
            )

    schema = ", ".join(f"`{name}` binary" for name in (*Counts.PARTS, "weights"))
    return texts.select("text", "weight").mapInArrow(count_terms, schema)


def _distributed_sum(
    term_counts: DataFrame,
    compute: Callable[[Counts, np.ndarray], np.ndarray],
    shape: tuple,
) -> np.ndarray:
    """Sum ``compute`` over all rows produced by ``_build_term_counts``.

    Each task computes a partial sum. These are split into stripes, and each stripe is reduced by a streaming sum.
    """
    size = int(np.prod(shape))
    stripe_bounds = np.append(np.arange(0, size, STRIPE_SIZE), size)

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape)
        for row in (row for batch in batches for row in batch.to_pylist()):
            total += compute(
                Counts.unpacked(row), np.frombuffer(row["weights"], np.float32)
            )
        stripes = np.arange(len(stripe_bounds) - 1)
        yield pa.record_batch(
            {"stripe": stripes, "values": list_array(total.ravel(), stripe_bounds)}
        )

    def sum_stripe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            total = total + batch["values"].flatten().to_numpy().reshape(
                len(batch), -1
            ).sum(axis=0)
        yield pa.record_batch(
            {
                "stripe": batch["stripe"][:1],
                "values": list_array(total, np.array([0, len(total)])),
            }
        )

    schema = "stripe bigint, values array<double>"
    stripes = (
        term_counts.mapInArrow(sum_partition, schema)
        .groupBy("stripe")
        .applyInArrow(sum_stripe, schema)
        .toArrow()
    )
    if not stripes.num_rows:
        return np.zeros(shape)
    return (
        stripes.sort_by("stripe")["values"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(shape)
    )
