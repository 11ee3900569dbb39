"""Licence detection by sentence matching (German, Manabe and Inoue, ASE 2010), using only built-in Spark functions.

Each row is processed independently, so a scan takes one pass and no shuffle, regardless of data skew.
"""

import json
from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_distinct,
    array_join,
    array_max,
    array_sort,
    coalesce,
    concat,
    from_json,
    get,
    lit,
    lower,
    regexp_replace,
    replace,
    size,
    split,
    struct,
    transform,
    when,
)

from touchline.llm import corpus
from touchline.llm.license_rules import (
    KEYWORDS,
    RULES,
    SENTENCE_PATTERNS,
    LICENSE_CATEGORIES,
    LicenseRule,
)

# Sentences can span wrapped lines. They end at a full stop (except the one in "v. 2.0"), at a colon before a newline
# or a list, at a line without words, and on either side of a line with an SPDX tag.
SENTENCE_END_PATTERN = r"\.(?<!\bv\.)[\"')]?\s|:\s*\n|:\s+(?=1\.|\*)|\n[^\p{L}\p{N}\n]*\n|\n(?=[^\p{L}\n]*spdx)"
SPDX_TAG_PATTERN = r"(spdx-license-identifier[^\n]*)"


def scan_licenses(
    docs: DataFrame,
    text: str = "text",
    sentences: Mapping[str, Sequence[str]] = SENTENCE_PATTERNS,
    rules: Sequence[LicenseRule] = RULES,
    keywords: Sequence[str] | None = None,
) -> DataFrame:
    """Add licence detection columns, replacing any existing columns with the same names.

    - ``license_sentences``: the identifiers of the ``sentences`` matched in the text, in order.
    - ``licenses``: the sorted, distinct licences that ``rules`` match in that sequence. They use SPDX names, with no
      version if the text gives none, and with ``-or-later`` if it allows later versions. When several rules match the
      same sentence, the earliest rule wins.
    - ``license_terms``: the most restrictive category among those licences, ``unknown`` if sentences matched but no
      rule did, or ``none`` otherwise.

    Null texts are treated as empty, and texts are never truncated. Duplicate rows are preserved, and only the text
    column is read. ``keywords`` is a prefilter: sentences without any keyword skip regex matching, so every sentence
    that matches a pattern must contain one. The built-in patterns have default keywords; with custom patterns, every
    sentence is checked unless keywords are provided.
    """
    if keywords is None:
        keywords = KEYWORDS if sentences == SENTENCE_PATTERNS else [""]

    def extract_sentence_ids(lower_text: Column) -> Column:
        raw_sentences = split(
            regexp_replace(lower_text, SPDX_TAG_PATTERN, "$1\n"), SENTENCE_END_PATTERN
        )
        normalised = transform(
            F.filter(raw_sentences, lambda sentence: _contains_any(sentence, keywords)),
            _normalise_sentence,
        )
        matched_ids = array_compact(
            transform(
                normalised, lambda sentence: _identify_sentence(sentence, sentences)
            )
        )
        return when(_contains_any(lower_text, keywords), matched_ids).otherwise(array())

    sentence_ids = corpus.bind_once(lower(corpus.readable(text)), extract_sentence_ids)
    return corpus.expand_struct(
        docs, corpus.bind_once(sentence_ids, lambda ids: _classify_licenses(ids, rules))
    )


def _contains_any(text: Column, keywords: Sequence[str]) -> Column:
    return reduce(or_, map(text.contains, keywords))


def _normalise_sentence(sentence: Column) -> Column:
    return regexp_replace(
        regexp_replace(sentence, r"[^\p{L}\p{N}]+", " "), "licenc", "licens"
    )


def _identify_sentence(
    sentence: Column, sentences: Mapping[str, Sequence[str]]
) -> Column:
    def matches_all(patterns: Sequence[str]) -> Column:
        return reduce(
            and_, (sentence.rlike(rf"\b({pattern})\b") for pattern in patterns)
        )

    return coalesce(
        *(when(matches_all(patterns), name) for name, patterns in sentences.items())
    )


def _classify_licenses(sentence_ids: Column, rules: Sequence[LicenseRule]) -> Column:
    def summarise_matches(matched_rules: Column) -> Column:
        strictest_category = get(
            lit(list(LICENSE_CATEGORIES)), array_max(matched_rules["strictness"])
        )
        return struct(
            sentence_ids.alias("license_sentences"),
            array_sort(array_distinct(matched_rules["license"])).alias("licenses"),
            coalesce(
                strictest_category, when(size(sentence_ids) > 0, "unknown"), lit("none")
            ).alias("license_terms"),
        )

    return corpus.bind_once(_match_rules(sentence_ids, rules), summarise_matches)


def _match_rules(sentence_ids: Column, rules: Sequence[LicenseRule]) -> Column:
    """Apply the rules in order and return those that match. Each match consumes its sentences from the sequence."""
    rule_records = [
        {
            "license": rule.license,
            "strictness": LICENSE_CATEGORIES.index(rule.terms),
            "wanted": f"<{'><'.join(rule.sentences)}>",
        }
        for rule in rules
    ]
    rule_array = from_json(
        lit(json.dumps(rule_records)),
        "array<struct<license: string, strictness: int, wanted: string>>",
    )
    no_matches = F.slice(rule_array, 1, 0)

    def build_state(remaining: Column, matched_rules: Column) -> Column:
        return struct(remaining.alias("rest"), matched_rules.alias("matched"))

    def apply_rule(acc: Column, rule: Column) -> Column:
        next_state = build_state(
            replace(acc["rest"], rule["wanted"], lit("-")),
            array_append(acc["matched"], rule),
        )
        return when(acc["rest"].contains(rule["wanted"]), next_state).otherwise(acc)

    sequence = concat(lit("<"), array_join(sentence_ids, "><"), lit(">"))
    return when(
        size(sentence_ids) > 0,
        aggregate(rule_array, build_state(sequence, no_matches), apply_rule)["matched"],
    ).otherwise(no_matches)
