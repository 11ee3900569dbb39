"""Word-level language identification with a conditional random field (CRF).

Corpora only have document-level labels, so transitions are learned from synthetic code-switched text, built by
concatenating segments of documents in different languages. Inference takes one pass and no shuffle.
"""

import math
import random
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, create_map, isnotnull, lit

from touchline.llm import corpus, crf
from touchline.llm.arrays import (
    lengths_to_offsets,
    list_array,
    segment_ids,
    concat_ranges,
    run_offsets,
    struct_array,
)
from touchline.llm.words import TokenizedTexts

UNDETERMINED = "und"
PREDICTION_SCHEMA = "lang_pred string, score double, lang_spans array<struct<lang: string, start: bigint, end: bigint>>"

MAX_LANGUAGES = 256
AFFIX_LENGTHS = (1, 2, 3, 4)
NGRAM_LENGTHS = (1, 3)
LEXICON_SIZE = 300
MAX_SEGMENT_WORDS = 40
SEGMENTS_PER_BATCH = 512

Lexicons = Sequence[np.ndarray]


@dataclass(frozen=True)
class LanguageModel:
    """A trained model: the languages, the hashes of each one's most frequent words, and the CRF that predicts them."""

    languages: Sequence[str]
    lexicons: Lexicons
    field: crf.Crf

    def identify(self, texts: pa.Array) -> pa.StructArray:
        """Return a prediction for each text, as a struct matching ``PREDICTION_SCHEMA``."""
        words = TokenizedTexts(texts)
        text_ids = segment_ids(words.bounds)
        marginals = self._marginals(words)
        expected_counts = np.array(
            [np.bincount(text_ids, row, len(texts)) for row in marginals]
        )
        scores = np.minimum(
            expected_counts.max(axis=0) / np.maximum(np.diff(words.bounds), 1), 1.0
        )
        lang_names = pa.array(self.languages)
        predicted_langs = pc.if_else(
            pc.match_substring_regex(texts, r"\pL"),
            lang_names.take(expected_counts.argmax(axis=0)),
            UNDETERMINED,
        )

        word_labels = marginals.argmax(axis=0)
        span_offsets = run_offsets(text_ids, word_labels)
        first_words = span_offsets[:-1]
        text_starts = words.text_bounds[text_ids[span_offsets[:-1]]]
        spans = struct_array(
            lang=lang_names.take(word_labels[first_words]),
            start=words.starts[first_words] - text_starts,
            end=words.ends[span_offsets[1:] - 1] - text_starts,
        )
        return struct_array(
            lang_pred=predicted_langs,
            score=pc.if_else(pc.equal(predicted_langs, UNDETERMINED), 0.0, scores),
            lang_spans=list_array(spans, np.searchsorted(first_words, words.bounds)),
        )

    def _marginals(self, words: TokenizedTexts) -> np.ndarray:
        """Return per-word language marginals. Features depend only on spelling, so each distinct word is scored once."""
        codes, unique_hashes = pd.factorize(words.hashes)
        unique_indices = np.empty(len(unique_hashes), np.int64)
        unique_indices[codes] = np.arange(len(words))
        emissions = self.field.emissions(
            _extract_features(words, unique_indices, self.lexicons), len(unique_indices)
        )
        return self.field.marginals(emissions.take(codes, axis=1), words.bounds)[0]


def fit_language_model(
    docs: DataFrame,
    text: str = "text",
    lang: str = "lang",
    max_examples: int = 3000,
    example_chars: int = 1000,
) -> LanguageModel:
    """Train on excerpts of ``example_chars`` characters from at most ``max_examples`` documents.

    Each language is sampled in proportion to the square root of its document count, so rare languages are
    represented. Rows with a null language or no letters are skipped, and duplicate texts count once. If there is no
    training data, the model predicts ``und`` for every text.
    """
    labelled = docs.select(
        corpus.sample_excerpt(text, example_chars).alias("text"),
        col(lang).cast("string").alias("lang"),
    )
    labelled = labelled.where(isnotnull("lang"))
    counts = dict(labelled.groupBy("lang").count().limit(MAX_LANGUAGES + 1).collect())
    if len(counts) > MAX_LANGUAGES:
        raise ValueError(
            f"Column {lang} has more than {MAX_LANGUAGES} different values."
        )
    examples = []
    if counts:
        scale = max_examples / sum(map(math.sqrt, counts.values()))
        fractions = create_map(
            *map(
                lit,
                chain(*((name, scale / math.sqrt(n)) for name, n in counts.items())),
            )
        )
        sampled_rows = corpus.sample(
            labelled, max_examples, "text", fractions[col("lang")]
        ).collect()
        examples = [row for row in sampled_rows if any(map(str.isalpha, row.text))]
    return _fit(examples)


def identify_languages(
    docs: DataFrame, model: LanguageModel, text: str = "text"
) -> DataFrame:
    """Add language prediction columns, replacing any existing columns with the same names.

    - ``lang_pred``: the language with the highest expected word count, with ties broken alphabetically. It is
      ``und`` for a text that is null or has no letters.
    - ``score``: the expected fraction of words in that language, or 0 for ``und``.
    - ``lang_spans``: runs of words in the same language, as zero-based code point offsets with an exclusive end.

    Texts are never truncated. Duplicate rows are preserved, and only the text column is read.
    """
    return corpus.expand_struct(
        docs, corpus.apply_text_udf(model.identify, PREDICTION_SCHEMA, text)
    )


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float, text: str = "text"
) -> DataFrame:
    """Keep rows, unchanged, whose ``identify_languages`` score is at least ``min_score``, which must be positive."""
    return docs.where(
        corpus.apply_text_udf(
            lambda texts: model.identify(texts).field("score"), "double", text
        )
        >= min_score
    )


def _extract_features(
    words: TokenizedTexts, indices: np.ndarray, lexicons: Lexicons
) -> list[crf.Feature]:
    """Extract spelling, length, affix, character n-gram and lexicon features for the words at ``indices``."""
    starts = words.starts[indices]
    ends = words.ends[indices]
    hashes = words.hashes[indices]
    raw_features = [(hashes, None), (np.minimum(ends - starts, 20), None)]
    for length in AFFIX_LENGTHS:
        raw_features.append(
            (words.spelling.of(starts, np.minimum(starts + length, ends)), None)
        )
        raw_features.append(
            (words.spelling.of(np.maximum(ends - length, starts), ends), None)
        )
    for length in NGRAM_LENGTHS:
        ngram_counts = np.maximum(ends - starts - length + 1, 0)
        ngram_starts = concat_ranges(starts, ngram_counts)
        raw_features.append(
            (
                words.spelling.of(ngram_starts, ngram_starts + length),
                segment_ids(lengths_to_offsets(ngram_counts)),
            )
        )
    lang_ids, matched_words = np.nonzero(
        [pd.Index(hashes).isin(lexicon) for lexicon in lexicons]
    )
    raw_features.append((lang_ids, matched_words))
    return [
        crf.hash_feature(feature_type, values, tokens)
        for feature_type, (values, tokens) in enumerate(raw_features)
    ]


def _fit(examples: Sequence[tuple[str, str]]) -> LanguageModel:
    languages = sorted({lang for _, lang in examples}) or [UNDETERMINED]
    lexicons = [
        _most_common_words([text for text, lang in examples if lang == name])
        for name in languages
    ]
    rng = random.Random(0)
    segments = [
        (segment, languages.index(lang))
        for text, lang in examples
        for segment in _split_into_segments(text, rng)
    ]
    rng.shuffle(segments)
    batches = [
        _build_training_batch(segments[start : start + SEGMENTS_PER_BATCH], lexicons)
        for start in range(0, len(segments), SEGMENTS_PER_BATCH)
    ]
    return LanguageModel(languages, lexicons, crf.fit(batches, len(languages)))


def _most_common_words(texts: list[str]) -> np.ndarray:
    counts = Counter(TokenizedTexts(pa.array(texts, pa.string())).hashes.tolist())
    return np.array(
        [word for word, count in counts.most_common(LEXICON_SIZE) if count > 1],
        np.uint64,
    )


def _split_into_segments(text: str, rng: random.Random) -> Iterator[str]:
    """Split a text into segments of random length, favouring short ones."""
    remaining = text.split()
    while remaining:
        length = round(MAX_SEGMENT_WORDS ** rng.random())
        yield " ".join(remaining[:length])
        remaining = remaining[length:]


def _build_training_batch(
    segments: Sequence[tuple[str, int]], lexicons: Lexicons
) -> crf.TrainingBatch:
    """Build alternating one- and two-segment sequences, to cover both isolated words and language switches."""
    texts, labels = zip(*segments)
    words = TokenizedTexts(pa.array(texts))
    is_sequence_start = np.arange(len(texts)) % 3 != 2
    bounds = np.append(words.bounds[:-1][is_sequence_start], len(words))
    features = _extract_features(words, np.arange(len(words)), lexicons)
    return crf.TrainingBatch(features, bounds, np.repeat(labels, np.diff(words.bounds)))
