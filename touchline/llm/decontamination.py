"""Detect verbatim and paraphrased benchmark items in a corpus.

Every document passage is embedded in a latent space and compared with the item passages by cosine similarity.
Passages that are similar or share an n-gram become candidates. The region around each candidate is verified using
its longest common subsequence (LCS) with the item and a search for the item's answer. A long verbatim run counts as
a leak on its own. The benchmark is sent to the tasks in blocks of bounded size, and corpus text is never shuffled.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, length, lit, octet_length, pmod, xxhash64

from touchline.llm import corpus
from touchline.llm.arrays import (
    get_binary_buffers,
    run_start_mask,
    iter_chunk_ranges,
    concat_ranges,
    run_offsets,
)
from touchline.llm.latent import STRIDE, LatentSpace, Passages, fit_space
from touchline.llm.words import TokenizedTexts
from touchline.runtime import written

MATCH_FIELDS = {
    "cosine": "double",
    "overlap": "double",
    "answer_found": "boolean",
    "start": "bigint",
    "end": "bigint",
}
# If an item has no answer, this many of its trailing words are used as the answer.
CLOSING_WORDS = 5
# Longer items are split into overlapping sections of this many words. A match on any section is a leak.
SECTION_WORDS = 96
COSINE_BATCH_SIZE = 1 << 20
# A section's candidates within this much text are verified together, to amortize the fixed cost of verification.
MAX_SEARCH_BATCH_BYTES = 5 << 20
CANDIDATE_BATCH_SIZE = 1 << 12


@dataclass(frozen=True)
class SearchConfig:
    """Parameters for the leak search.

    The latent space has ``rank`` dimensions. Its basis and term frequencies are fitted on every passage of the items
    and documents. In the basis, the total weight of the documents is capped at that of the items. A passage is a
    candidate if its cosine similarity reaches ``min_cosine`` or it shares ``phrase_words`` consecutive words with an
    item. An item that fills only a fraction of a passage is diluted by the other words, so its threshold is scaled
    by the square root of that fraction.

    A candidate is a leak if at least ``min_words`` of the item's words appear in order and cover ``min_overlap`` of
    the item by both count and weight, or ``min_overlap_with_answer`` if the answer is also present. Regardless of
    overlap, a verbatim run of ``min_run`` words is a leak, as is a run that covers half of a short item and has at
    least ``min_words`` words. Items are processed in blocks of about ``block_chars`` characters.
    """

    rank: int = 128
    min_cosine: float = 0.55
    min_words: int = 8
    min_overlap: float = 0.6
    min_overlap_with_answer: float = 0.4
    block_chars: int = 1_000_000
    min_run: int = 13
    phrase_words: int = 3


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    id_column: str = "doc_id",
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    answer: str | None = None,
    search: SearchConfig = SearchConfig(),
) -> DataFrame:
    """Return one row per document and benchmark item found in it, with ``doc_id``, ``item_id`` and ``MATCH_FIELDS``.

    The match fields describe the occurrence with the highest ``overlap``, with ties going to the earliest; ``start``
    and ``end`` are code point offsets. Texts are never truncated and are compared by word, ignoring case and
    punctuation. Null texts are treated as empty and never match, nor do items with fewer than ``min_words`` words.
    Items are deduplicated, duplicate documents each produce their own rows, and null ids are passed through. If
    either input is empty, so is the result. No other column is read.
    """
    docs = docs.select(
        col(id_column).alias("doc_id"), corpus.readable(text).alias("text")
    )
    items_df = benchmark.select(
        col(item_id).alias("item_id"),
        corpus.readable(item_text).alias("text"),
        corpus.readable(answer or lit("")).alias("answer"),
    ).distinct()
    id_types = {
        "doc_id": dict(docs.dtypes)["doc_id"],
        "item_id": dict(items_df.dtypes)["item_id"],
    }
    schema = ", ".join(
        f"`{name}` {data_type}" for name, data_type in (id_types | MATCH_FIELDS).items()
    )

    num_blocks = math.ceil(
        (items_df.agg(F.sum(length(concat("text", "answer")))).first()[0] or 0)
        / search.block_chars
    )
    leak_dfs = [docs.sparkSession.createDataFrame([], schema).limit(0)]
    for block_id in range(num_blocks):
        block_df = items_df.where(
            pmod(xxhash64(*items_df.columns), lit(num_blocks)) == block_id
        )
        if index := _build_index(docs, block_df, search):
            leak_dfs.append(written(docs.mapInArrow(index.leaks, schema)))
    return reduce(DataFrame.unionByName, leak_dfs)


def drop_leaks(
    docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", **options
) -> DataFrame:
    """Drop rows whose id is flagged by ``find_leaks``, keeping all columns. Null is treated like any other id."""
    return corpus.exclude_ids(
        docs, id_column, find_leaks(docs, benchmark, id_column, **options)
    )


def _build_index(
    docs: DataFrame, block_df: DataFrame, search: SearchConfig
) -> "_Index | None":
    """Build the search index for a block of items, or return None if they contain no words."""
    items = block_df.toArrow().sort_by(
        [(name, "ascending") for name in block_df.columns]
    )
    questions, answers = (items[name].combine_chunks() for name in ("text", "answer"))
    vocabulary = pd.Index(
        np.union1d(TokenizedTexts(questions).hashes, TokenizedTexts(answers).hashes)
    )
    if vocabulary.empty:
        return None
    # Cap the total weight of the documents at that of the items.
    corpus_bytes = docs.agg(F.sum(octet_length("text"))).first()[0] or 0
    doc_weight = lit(questions.nbytes / max(questions.nbytes, corpus_bytes))
    texts_df = docs.select("text", doc_weight.alias("weight")).unionByName(
        block_df.select("text", lit(1.0).alias("weight"))
    )
    space = fit_space(vocabulary, texts_df, texts_df, search.rank)
    return _Index(items["item_id"].combine_chunks(), questions, answers, space, search)


class _Index:
    """A search index over benchmark items, holding their passage embeddings and the term ids of each section."""

    def __init__(
        self,
        ids: pa.Array,
        questions: pa.Array,
        answers: pa.Array,
        space: LatentSpace,
        search: SearchConfig,
    ):
        self._ids = ids
        self._space = space
        self._search = search
        item_passages, answer_passages = (
            Passages(texts, space.vocabulary) for texts in (questions, answers)
        )
        item_terms, answer_terms = (
            np.split(p.term, p.word_bounds[1:-1])
            for p in (item_passages, answer_passages)
        )
        self._answers = [
            answer if len(answer) else words[-CLOSING_WORDS:]
            for answer, words in zip(answer_terms, item_terms)
        ]

        max_section_start = np.maximum(
            np.diff(item_passages.word_bounds) - SECTION_WORDS, 0
        )[item_passages.text]
        section_start = np.minimum(
            item_passages.start - item_passages.start % (SECTION_WORDS - 2 * STRIDE),
            max_section_start,
        )
        is_new_section = run_start_mask(item_passages.text, section_start)
        self._vectors = space.embed(item_passages)
        self._section = np.cumsum(is_new_section) - 1
        self._start = item_passages.start - section_start
        self._item = item_passages.text[is_new_section]
        self._terms = [
            item_terms[item][pos : pos + SECTION_WORDS]
            for item, pos in zip(self._item, section_start[is_new_section])
        ]
        self._min_runs = np.maximum(
            np.minimum(np.diff(item_passages.word_bounds) // 2, search.min_run),
            search.min_words,
        )

        fill_ratio = np.minimum(np.diff(item_passages.word_bounds) / (2 * STRIDE), 1)[
            item_passages.text
        ]
        self._min_cosines = np.where(
            fill_ratio > 0, search.min_cosine * np.sqrt(fill_ratio), np.inf
        ).astype(np.float32)
        self._phrase_words = min(search.phrase_words, search.min_words)
        hashes, passage_idx = item_passages.phrases(self._phrase_words)
        order = np.lexsort([passage_idx, hashes])
        order = order[run_start_mask(hashes[order], passage_idx[order])]
        self._holders = passage_idx[order]
        self._holder_bounds = run_offsets(hashes[order])
        self._phrases = pd.Index(hashes[order][self._holder_bounds[:-1]])

    def leaks(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _rebatch_by_bytes(batches):
            passages = Passages(batch["text"], self._space.vocabulary)
            results = (
                self._confirmed(
                    section[start],
                    passages,
                    *(column[start:end] for column in candidates),
                )
                for section, *candidates in (
                    self._candidates(passages, *pairs)
                    for pairs in self._pairs(passages)
                )
                for start, end in pairwise(
                    run_offsets(
                        section, np.arange(len(section)) // CANDIDATE_BATCH_SIZE
                    ).tolist()
                )
            )
            if matches := list(filter(None, results)):
                text, item, *match_values = map(np.concatenate, zip(*matches))
                fields = dict(zip(MATCH_FIELDS, match_values))
                best = np.lexsort(
                    [
                        -fields["cosine"],
                        -fields["end"],
                        fields["start"],
                        -fields["overlap"],
                        item,
                        text,
                    ]
                )
                best = best[run_start_mask(text[best], item[best])]
                text, item, fields = (
                    text[best],
                    item[best],
                    {name: values[best] for name, values in fields.items()},
                )
                fields["start"], fields["end"] = _get_char_spans(
                    batch["text"], text, fields["start"], fields["end"]
                )
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"].take(text),
                        "item_id": self._ids.take(item),
                        **fields,
                    }
                )

    def _pairs(self, passages: Passages) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield bounded batches of (document passage, item passage, cosine) for similar or n-gram-sharing pairs."""
        hashes, passage_idx = passages.phrases(self._phrase_words)
        phrase_idx = self._phrases.get_indexer(hashes)
        passage_idx = passage_idx[phrase_idx >= 0]
        phrase_idx = phrase_idx[phrase_idx >= 0]
        starts = self._holder_bounds[phrase_idx]
        counts = np.diff(self._holder_bounds)[phrase_idx]

        vectors = self._space.embed(passages)
        step = COSINE_BATCH_SIZE // len(self._vectors) + 1
        buffer = []
        num_buffered = 0
        for offset in range(0, len(vectors), step):
            cosines = vectors[offset : offset + step] @ self._vectors.T
            is_candidate = cosines >= self._min_cosines
            chunk = slice(*np.searchsorted(passage_idx, [offset, offset + step]))
            is_candidate[
                np.repeat(passage_idx[chunk] - offset, counts[chunk]),
                self._holders[concat_ranges(starts[chunk], counts[chunk])],
            ] = 1
            hits = np.flatnonzero(is_candidate)
            buffer.append(
                (
                    offset + hits // len(self._vectors),
                    hits % len(self._vectors),
                    cosines.take(hits),
                )
            )
            num_buffered += len(hits)
            if num_buffered >= COSINE_BATCH_SIZE or offset + step >= len(vectors):
                yield tuple(map(np.concatenate, zip(*buffer)))
                buffer, num_buffered = [], 0

    def _candidates(
        self,
        passages: Passages,
        doc_passage: np.ndarray,
        item_passage: np.ndarray,
        cosine: np.ndarray,
    ) -> tuple[np.ndarray, ...]:
        """Return distinct (section, text, aligned start word) candidates with their best cosine, sorted by section."""
        section = self._section[item_passage]
        text = passages.text[doc_passage]
        start = passages.start[doc_passage] - self._start[item_passage]
        order = np.lexsort([-cosine, start, text, section])
        order = order[run_start_mask(section[order], text[order], start[order])]
        return section[order], text[order], start[order], cosine[order]

    def _confirmed(
        self,
        section: int,
        passages: Passages,
        text: np.ndarray,
        start: np.ndarray,
        cosine: np.ndarray,
    ) -> tuple[np.ndarray, ...] | None:
        """Return the text, item and ``MATCH_FIELDS`` of each candidate that matches the section, or None if none do.

        The returned ``start`` and ``end`` are the indices of the first and last matched word in the text.
        """
        search, item = self._search, self._item[section]
        terms = self._terms[section]
        answer = self._answers[item]
        min_run = self._min_runs[item]
        if len(terms) < search.min_words:
            return None
        weights = self._space.weights(terms) / self._space.weights(terms).sum()
        padding = 2 * STRIDE + len(terms) // 4
        regions = passages.regions(
            text, start - padding, len(terms) + len(answer) + 2 * padding
        )

        # Prune with upper bounds: a subsequence cannot outweigh the region's bag-of-words overlap with the item, and
        # a verbatim run cannot be longer than the region's longest chain of the item's bigrams.
        min_weight = min(search.min_overlap, search.min_overlap_with_answer)
        shared_weight, has_chain = _compute_word_overlap(
            regions, terms, weights, min_run
        )
        candidates = np.flatnonzero((shared_weight >= min_weight - 1e-9) | has_chain)
        if not len(candidates):
            return None

        # Filter on LCS length first: it is far cheaper than the weighted LCS, and overlap is the minimum of the two.
        lcs_length = lcs_lengths(regions[candidates], terms)
        has_answer = _contains_phrase(regions[candidates], answer)
        threshold = np.where(
            has_answer, search.min_overlap_with_answer, search.min_overlap
        )
        keep = (
            (lcs_length >= search.min_words)
            & ((lcs_length / len(terms)).round(6) >= threshold)
        ) | has_chain[candidates]
        if not keep.any():
            return None
        candidates = candidates[keep]
        lcs_length = lcs_length[keep]
        has_answer = has_answer[keep]
        threshold = threshold[keep]
        regions = regions[candidates]
        region_start = start[candidates] - padding
        text = text[candidates]
        cosine = cosine[candidates]
        lcs_weights = common_subsequences(regions, terms, weights)
        overlap = np.minimum(lcs_length / len(terms), lcs_weights[:, -1]).round(6)
        is_lcs_match = (lcs_length >= search.min_words) & (overlap >= threshold)
        run_lengths = common_run_lengths(regions, terms)
        leak_idx = np.flatnonzero(is_lcs_match | (run_lengths.max(axis=1) >= min_run))
        if not len(leak_idx):
            return None

        last = lcs_weights[leak_idx].argmax(axis=1) - 1
        prefixes = np.where(
            np.arange(regions.shape[1]) <= last[:, None], regions[leak_idx], -1
        )
        first = regions.shape[1] - common_subsequences(
            prefixes[:, ::-1], terms[::-1], weights[::-1]
        ).argmax(axis=1)
        last = np.where(
            is_lcs_match[leak_idx], last, run_lengths[leak_idx].argmax(axis=1)
        )
        first = np.where(
            is_lcs_match[leak_idx], first, last + 1 - run_lengths[leak_idx].max(axis=1)
        )
        span = region_start[leak_idx] + first, region_start[leak_idx] + last
        match_values = (
            cosine[leak_idx].astype(float).round(3),
            overlap[leak_idx],
            has_answer[leak_idx],
            *span,
        )
        return text[leak_idx], np.full(len(leak_idx), item), *match_values


def _rebatch_by_bytes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches to hold at most ``MAX_SEARCH_BATCH_BYTES`` of text. A longer text gets its own batch."""
    for batch in batches:
        for start, end in iter_chunk_ranges(
            get_binary_buffers(batch["text"])[1], MAX_SEARCH_BATCH_BYTES
        ):
            yield batch[start:end]


def _get_char_spans(
    texts: pa.Array, text: np.ndarray, first: np.ndarray, last: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Convert the word indices ``first`` and ``last`` in each ``text`` to start and end code point offsets."""
    unique_text_idx, text = np.unique(text, return_inverse=True)
    words = TokenizedTexts(texts.take(unique_text_idx))
    word_offset = words.bounds[text]
    char_offset = words.text_bounds[text]
    return (
        words.starts[word_offset + first] - char_offset,
        words.ends[word_offset + last] - char_offset,
    )


def common_subsequences(
    regions: np.ndarray, terms: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Compute the maximum weight of a common subsequence of ``terms`` and each prefix of each row of ``regions``."""
    best = np.zeros((len(regions), regions.shape[1] + 1))
    for term, weight in zip(terms.tolist(), weights.tolist()):
        extended = np.maximum(best[:, 1:], best[:, :-1] + weight * (regions == term))
        np.maximum.accumulate(extended, axis=1, out=best[:, 1:])
    return best


def lcs_lengths(regions: np.ndarray, terms: np.ndarray) -> np.ndarray:
    """Compute the length of the longest common subsequence of ``terms`` and each row of ``regions``.

    Uses the bit-vector algorithm of Crochemore, Iliopoulos, Pinzon and Reid (IPL 2001). All rows are packed into one
    integer, with a guard bit after each row to absorb its carry.
    """
    valid_mask = np.zeros((len(regions), regions.shape[1] + 1), bool)
    valid_mask[:, :-1] = True
    padded = np.full(valid_mask.shape, -1, np.int32)
    padded[:, :-1] = regions

    def pack_bits(mask: np.ndarray) -> int:
        return int.from_bytes(np.packbits(mask, bitorder="little").tobytes(), "little")

    state = valid_bits = pack_bits(valid_mask)
    for term in terms.tolist():
        match_bits = state & pack_bits(padded == term)
        state = ((state + match_bits) | (state - match_bits)) & valid_bits
    lcs_bits = np.frombuffer(
        (state ^ valid_bits).to_bytes(valid_mask.size // 8 + 1, "little"), np.uint8
    )
    return np.count_nonzero(
        np.unpackbits(lcs_bits, count=valid_mask.size, bitorder="little").reshape(
            valid_mask.shape
        ),
        axis=1,
    )


def common_run_lengths(regions: np.ndarray, terms: np.ndarray) -> np.ndarray:
    """Compute the length of the longest run of consecutive ``terms`` ending at each position of each region."""
    run = np.zeros((len(regions), regions.shape[1] + 1), np.int32)
    best = np.zeros(regions.shape, np.int32)
    for term in terms.tolist():
        np.multiply(run[:, :-1] + 1, regions == term, out=run[:, 1:])
        np.maximum(best, run[:, 1:], out=best)
    return best


def _compute_word_overlap(
    regions: np.ndarray, terms: np.ndarray, weights: np.ndarray, min_chain_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the total weight of the terms in each region, and whether it has a chain of ``min_chain_length`` words.

    A chain is a run of words in which every bigram also occurs in ``terms``.
    """
    lookup = np.full(terms.max() + 3, len(terms), np.min_scalar_type(len(terms)))
    lookup[terms + 1] = np.arange(len(terms))
    term_codes = lookup[terms + 1]
    region_codes = lookup.take(regions + 1, mode="clip")
    hits = np.flatnonzero(region_codes < len(terms))
    row = hits // regions.shape[1]
    hit_codes = region_codes.take(hits).astype(np.intp)
    is_present = np.zeros((len(regions), len(terms)), bool)
    is_bigram = np.zeros((len(terms), len(terms)), bool)
    is_present[row, hit_codes] = is_bigram[term_codes[:-1], term_codes[1:]] = True

    is_chain_start = np.ones(len(hits) + 1, bool)
    has_chain = np.zeros(len(regions), bool)
    is_chain_start[1:-1] = (
        (hits[1:] != hits[:-1] + 1)
        | (row[1:] != row[:-1])
        | ~is_bigram[hit_codes[:-1], hit_codes[1:]]
    )
    chain_offsets = np.flatnonzero(is_chain_start)
    has_chain[
        row[
            chain_offsets[:-1][
                chain_offsets[1:] - chain_offsets[:-1] >= min_chain_length
            ]
        ]
    ] = True
    return is_present[:, term_codes] @ weights, has_chain


def _contains_phrase(regions: np.ndarray, phrase: np.ndarray) -> np.ndarray:
    """Check whether each region contains ``phrase`` as a contiguous sequence of words."""
    row, start = np.nonzero(
        regions[:, : regions.shape[1] - len(phrase) + 1] == phrase[0]
    )
    is_match = (
        regions[row[:, None], start[:, None] + np.arange(len(phrase))] == phrase
    ).all(axis=1)
    return np.bincount(row[is_match], minlength=len(regions)) > 0
