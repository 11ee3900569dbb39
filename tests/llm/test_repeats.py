"""Tests for suffix ranking and substring deduplication against brute-force reference implementations."""

import hashlib
import random
import re
from bisect import bisect_left
from itertools import compress, pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    data_dir,
    create_documents_df,
    replace_words,
    generate_text,
    table,
    add_conflicting_columns,
    create_text_df,
)
from touchline.llm import corpus, queries, repeats
from touchline.llm.suffix_sort import compute_suffix_ranks


def brute_force_remove_repeats(
    texts: list[str | None], length: int = 100
) -> list[tuple[int, list[dict], bytes]]:
    seen, results = set(), []
    for data in ((text or "").encode() for text in texts):
        keep_mask = bytearray(b"\1" * len(data))
        for start in range(len(data) - length + 1):
            if data[start : start + length] in seen:
                keep_mask[start : start + length] = bytes(length)
            seen.add(data[start : start + length])
        removed_spans = [
            {"start": run.start(), "end": run.end()}
            for run in re.finditer(b"\0+", keep_mask)
        ]
        results.append((len(data), removed_spans, bytes(compress(data, keep_mask))))
    return results


def found(docs_df, windows=repeats.WindowConfig()) -> list[tuple]:
    return collect_by_doc_id(
        repeats.remove_duplicate_substrings(docs_df, windows=windows),
        "n_bytes",
        "removed",
        "kept",
    )


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from([b"\0", b"\xff", b"ab", b"a" * 17, b"abc" * 9]), min_size=40
    ),
    st.integers(16, 40),
)
def test_suffix_ranks_match_naive_sort(parts, depth):
    data = b"".join(parts)
    starts = np.arange(len(data) - depth + 1)
    bounds = np.array([0, len(starts) // 3, len(starts)])
    expected = []
    for lower, upper in pairwise(bounds):
        suffixes = [data[start : start + depth] for start in range(lower, upper)]
        sorted_suffixes = sorted(suffixes)
        expected += [
            lower + bisect_left(sorted_suffixes, suffix) for suffix in suffixes
        ]
    assert (
        compute_suffix_ranks(
            np.frombuffer(data, np.uint8), starts, bounds, depth
        ).tolist()
        == expected
    )


def test_matches_only_full_windows_within_document_boundaries(spark):
    passage = generate_text(100, 0)[:100]
    texts = [
        f"<{passage}>",
        f"[{passage[:99]}]",
        f"({passage})",
        passage[:50],
        passage[50:],
        "é" * 51,
    ]
    spans = [
        [tuple(span.values()) for span in removed]
        for _, removed, _ in found(create_documents_df(spark, texts))
    ]
    assert spans == [[], [], [(1, 101)], [], [], [(2, 102)]]


@pytest.mark.parametrize(
    "windows",
    [
        repeats.WindowConfig(),
        repeats.WindowConfig(100, crowded=3, packed=40),
        repeats.WindowConfig(16, 2, 9, 4),
    ],
    ids=str,
)
def test_skewed_corpus_matches_brute_force_regardless_of_partitioning(
    spark, monkeypatch, windows
):
    monkeypatch.setattr(repeats, "SORTED_AT_ONCE", 700)
    monkeypatch.setattr(corpus, "PORTION_BYTES", 5000)
    rng = random.Random(0)
    passages = [
        generate_text(num_words, num_words, "bb") for num_words in (6, 9, 12, 40)
    ]
    texts = [
        f"{generate_text(n % 30, n)} {rng.choice(passages)} {generate_text(n % 17, -n)}"
        for n in range(200)
    ]
    texts += [generate_text(80, "copy")] * 60 + [
        replace_words(generate_text(200, "near"), 40, n) for n in range(20)
    ]
    texts += [
        "".join(rng.choices(["ab", "a" * 30, "abc" * 20], k=12)) for _ in range(20)
    ]
    rng.shuffle(texts)
    assert found(
        create_documents_df(spark, texts), windows
    ) == brute_force_remove_repeats(texts, windows.length)


def test_handles_edge_cases_duplicates_and_conflicting_columns(spark):
    texts = [*EDGE_CASE_TEXTS, generate_text(100_000, 0) * 2, generate_text(50, 1)]
    last_id = len(texts) - 1
    docs_df = create_text_df(
        spark,
        [
            *enumerate(texts),
            (last_id, texts[last_id]),
            (last_id, None),
            (None, texts[last_id]),
        ],
    )
    assert found(
        add_conflicting_columns(docs_df, "kept", "marks", "bucket")
    ) == brute_force_remove_repeats(texts)
    assert found(create_documents_df(spark, [])) == []


def test_repeated_bytes_matches_brute_force_on_sample_dataset(spark):
    expected = [
        (
            size,
            size - len(retained_bytes),
            len(removed_spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for size, removed_spans, retained_bytes in brute_force_remove_repeats(
            table("documents")["text"]
        )
    ]
    digests_df = queries.repeated_bytes(spark, data_dir())
    assert (
        collect_by_doc_id(digests_df, "n_bytes", "n_removed", "n_spans", "kept_sha256")
        == expected
    )
