"""Byte-level byte-pair encoding (BPE) and decoding with a given rank table, in one pass and without a shuffle."""

import base64
import heapq
from collections.abc import Iterator, Sequence
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from touchline.llm import corpus
from touchline.llm.arrays import (
    binary_array,
    lengths_to_offsets,
    get_binary_buffers,
    list_array,
    iter_chunk_ranges,
    concat_ranges,
    struct_array,
)
from touchline.llm.pretokenize import Pretokenizer

ENCODED_SCHEMA = "token_ids array<int>, token_ends array<int>"
ROUND_TRIP_SCHEMA = "n_tokens bigint, packed_ids binary, decoded binary"

MAX_CACHED_PIECES = 1 << 17
# Vectorized merging is quadratic in the length of the longest piece, so pieces above this size use a heap.
SHORT_PIECE_BYTES = 48
NO_MERGE = 2**31 - 1


class Vocabulary:
    """A BPE vocabulary ordered by rank. A token's rank is also its id."""

    def __init__(self, tokens: Sequence[bytes]):
        ranks = {token: rank for rank, token in enumerate(tokens)}
        if any(bytes([value]) not in ranks for value in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a token for each of the 256 bytes."
            )
        merges = {
            ranks[token[:split]] << 32 | ranks[token[split:]]: rank
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        }
        self.tokens = pa.array(tokens, pa.binary())
        self.sizes = pc.binary_length(self.tokens).to_numpy()
        self.of_byte = np.array([ranks[bytes([value])] for value in range(256)])
        self.pairs = pd.Index(list(merges), dtype=np.int64)
        self.merged = np.array([*merges.values(), NO_MERGE])

    @classmethod
    def read(cls, path: str | Path) -> "Vocabulary":
        """Load a rank file with one base64-encoded token and its rank per line. Only the driver needs the file."""
        lines = [
            line.split()
            for line in Path(path).read_bytes().splitlines()
            if line.strip()
        ]
        tokens = {int(rank): base64.b64decode(token) for token, rank in lines}
        if sorted(tokens) != list(range(len(lines))):
            raise ValueError(
                f"The ranks in {path} must count from 0 without gaps or repeats."
            )
        return cls([tokens[rank] for rank in range(len(tokens))])

    def joined(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merged token id for each pair of token ids, or ``NO_MERGE`` if there is none."""
        return self.merged[self.pairs.get_indexer(left << 32 | right)]

    def spelled(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Decode each sequence of token ids to bytes."""
        data, token_offsets = get_binary_buffers(self.tokens.take(ids))
        return binary_array(data, token_offsets[offsets])


def encode(docs: DataFrame, vocabulary: Vocabulary, text: str = "text") -> DataFrame:
    """Tokenize the text column and add these columns, replacing any with the same names:

    - ``token_ids``: the token ids of the full text, without special tokens. Empty for null or empty text.
    - ``token_ends``: each token's end offset in the text's UTF-8 bytes, for mapping token spans back to the text.

    Within a piece, the lowest-ranked pair is merged first, and ties go to the leftmost pair. Duplicate rows
    are preserved, and no other column is read.
    """
    return corpus.expand_struct(
        docs, corpus.apply_text_udf(_Encoder(vocabulary), ENCODED_SCHEMA, text)
    )


def decode_tokens(token_ids: str | Column, vocabulary: Vocabulary) -> Column:
    """Decode token ids to bytes. Null lists and null ids produce no bytes; an unknown id raises an error."""

    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for id_lists in batches:
            offsets = lengths_to_offsets(
                id_lists.value_lengths().fill_null(0).to_numpy()
            )
            for start, end in iter_chunk_ranges(offsets, corpus.PORTION_BYTES):
                ids = id_lists[start:end].flatten()
                valid_offsets = lengths_to_offsets(
                    ids.is_valid().to_numpy(zero_copy_only=False)
                )
                yield vocabulary.spelled(
                    ids.drop_null().to_numpy(),
                    valid_offsets[offsets[start : end + 1] - offsets[start]],
                )

    return arrow_udf(decode, "binary")(token_ids)


def round_trip(
    docs: DataFrame, vocabulary: Vocabulary, text: str = "text"
) -> DataFrame:
    """Encode and decode in a single UDF, which needs one Python worker per task instead of two.

    Adds ``n_tokens``, the ``decoded`` bytes, and ``packed_ids``: the ids as little-endian unsigned 32-bit integers,
    the format that training jobs memory-map. Nulls, duplicates and other columns are handled as in ``encode``.
    """
    encoder = _Encoder(vocabulary)

    def encode_and_decode(texts: pa.Array) -> pa.StructArray:
        tokens = encoder(texts).field("token_ids")
        ids = tokens.values.to_numpy().astype("<u4")
        offsets = tokens.offsets.to_numpy().astype(np.int64)
        packed = binary_array(ids.view(np.uint8), ids.itemsize * offsets)
        return struct_array(
            n_tokens=np.diff(offsets),
            packed_ids=packed,
            decoded=vocabulary.spelled(ids, offsets),
        )

    return corpus.expand_struct(
        docs, corpus.apply_text_udf(encode_and_decode, ROUND_TRIP_SCHEMA, text)
    )


class _Encoder:
    """A BPE encoder with a per-task cache of the first ``MAX_CACHED_PIECES`` pieces, which include the frequent ones.

    The cache is seeded with the vocabulary, since a piece that is already a token is never merged from its bytes.
    """

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self._splitter = Pretokenizer()
        self._pieces = vocabulary.tokens
        self._tokens = list_array(
            np.arange(len(self._pieces), dtype=np.int32),
            np.arange(len(self._pieces) + 1),
        )
        self._merges: dict[int, int] | None = None

    def __call__(self, texts: pa.Array) -> pa.StructArray:
        pieces, piece_offsets = self._splitter.split(texts)
        num_cached = len(self._pieces)
        dict_encoded = pa.concat_arrays([self._pieces, pieces]).dictionary_encode()
        piece_tokens = pa.concat_arrays(
            [self._tokens, self._merge(dict_encoded.dictionary[num_cached:])]
        )
        self._pieces, self._tokens = (
            arr[: max(num_cached, MAX_CACHED_PIECES)]
            for arr in (dict_encoded.dictionary, piece_tokens)
        )

        tokens = piece_tokens.take(dict_encoded.indices[num_cached:])
        ids = tokens.flatten().to_numpy()
        offsets = tokens.offsets.to_numpy()[piece_offsets]
        byte_offsets = lengths_to_offsets(self._vocabulary.sizes[ids])
        ends = byte_offsets[1:] - np.repeat(
            byte_offsets[offsets[:-1]], np.diff(offsets)
        )
        return struct_array(
            token_ids=list_array(ids, offsets),
            token_ends=list_array(ends.astype(np.int32), offsets),
        )

    def _merge(self, pieces: pa.Array) -> pa.ListArray:
        is_long = pc.binary_length(pieces).to_numpy() > SHORT_PIECE_BYTES
        short_tokens = self._merge_side_by_side(pieces.filter(~is_long))
        long_tokens = pa.array(
            map(self._merge_by_heap, pieces.filter(is_long).to_pylist()),
            short_tokens.type,
        )
        return pa.concat_arrays([short_tokens, long_tokens]).take(
            np.argsort(np.argsort(is_long, kind="stable"))
        )

    def _merge_side_by_side(self, pieces: pa.Array) -> pa.ListArray:
        """Merge all pieces in vectorized passes. Each pass merges the lowest-ranked remaining pair of every piece."""
        data, offsets = get_binary_buffers(pieces)
        ids = self._vocabulary.of_byte[data]
        is_active = np.ones(len(data), bool)
        ranks = self._vocabulary.joined(ids, np.roll(ids, -1))
        ranks[offsets[1:] - 1] = NO_MERGE
        positions = np.arange(len(ids))
        sizes = np.diff(offsets)
        while len(sizes):
            starts = lengths_to_offsets(sizes)[:-1]
            best_pairs = np.minimum.reduceat(
                ranks[positions] << 32 | np.arange(len(positions)), starts
            )
            can_merge = best_pairs >> 32 != NO_MERGE
            idx = best_pairs[can_merge] & 0xFFFFFFFF
            starts = starts[can_merge]
            sizes = sizes[can_merge]
            (
                ids[positions[idx]],
                ranks[positions[idx]],
                is_active[positions[idx + 1]],
            ) = (ranks[positions[idx]], NO_MERGE, False)
            with_prev = idx[idx > starts]
            with_next = idx[idx + 2 < starts + sizes]
            left = positions[np.append(with_prev - 1, with_next)]
            right = positions[np.append(with_prev, with_next + 2)]
            ranks[left] = self._vocabulary.joined(ids[left], ids[right])
            positions = positions[concat_ranges(starts, sizes)]
            positions = positions[is_active[positions]]
            sizes = sizes - 1
        return list_array(
            ids[is_active].astype(np.int32), lengths_to_offsets(is_active)[offsets]
        )

    def _merge_by_heap(self, piece: bytes) -> list[int]:
        """Merge one piece using a linked list of tokens and a min-heap of candidate pairs.

        A heap entry becomes stale once either of its tokens has been merged, and is skipped when popped.
        """
        if self._merges is None:
            self._merges = dict(
                zip(self._vocabulary.pairs.tolist(), self._vocabulary.merged.tolist())
            )
        ids = [
            *self._vocabulary.of_byte[np.frombuffer(piece, np.uint8)].tolist(),
            NO_MERGE,
        ]
        prev_pos = list(range(-1, len(piece)))
        next_pos = [*range(1, len(ids)), 0]

        def get_pair_rank(pos: int) -> int | None:
            return self._merges.get(ids[pos] << 32 | ids[next_pos[pos]])

        heap = [
            rank << 32 | pos
            for pos in range(len(piece))
            if (rank := get_pair_rank(pos)) is not None
        ]
        heapq.heapify(heap)
        while heap:
            rank, pos = divmod(heapq.heappop(heap), 1 << 32)
            if get_pair_rank(pos) != rank:
                continue
            ids[pos], ids[next_pos[pos]] = rank, NO_MERGE
            next_pos[pos] = next_pos[next_pos[pos]]
            prev_pos[next_pos[pos]] = pos
            for changed_pos in (prev_pos[pos], pos):
                if (rank := get_pair_rank(changed_pos)) is not None:
                    heapq.heappush(heap, rank << 32 | changed_pos)
        return [token for token in ids if token != NO_MERGE]
