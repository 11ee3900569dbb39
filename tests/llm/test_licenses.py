"""Test licence detection on notices with fictitious copyright holders."""

import re

from hypothesis import given
from hypothesis import strategies as st

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    data_dir,
    create_documents_df,
    generate_text,
    table,
    add_conflicting_columns,
    create_text_df,
)
from tests.support.compare import get_final_plan
from touchline.llm import licenses, queries
from touchline.llm.license_rules import KEYWORDS, RULES, SENTENCE_PATTERNS, LicenseRule

BSD_CLAUSES = [
    " * Redistribution and use in source and binary forms, with or without\n * modification, are permitted:\n",
    " * 1. Redistributions of source code must retain the above\n *    copyright notice.\n",
    " * 2. Redistributions in binary form must reproduce the above copyright notice.\n",
    " * 3. No name may be used to endorse or promote products\n * derived from this software without permission.\n",
]
MIT = [
    "Permission is hereby granted, free of charge, to any person\nobtaining a copy of this software. ",
    "The above copyright notice and this permission notice shall be included in all copies.\n\n",
    'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND.',
]
NOTICES = {
    "Copyright 2020 Nobody. All rights reserved.\n"
    + "".join(BSD_CLAUSES): (["BSD-3-Clause"], "permissive"),
    "".join(BSD_CLAUSES[:3]): (["BSD-2-Clause"], "permissive"),
    "".join(reversed(BSD_CLAUSES)): ([], "unknown"),
    "".join(MIT): (["MIT"], "permissive"),
    MIT[0] + MIT[2]: (["MIT-0"], "permissive"),
    "# you can redistribute it under the terms of the GNU Lesser General Public\n# License as published by the Free "
    "Software Foundation; either version 2.1.\n# You should have received a copy of the GNU General Public License.": (
        ["LGPL-2.1"],
        "copyleft",
    ),
    "// SPDX-License-Identifier: GPL-2.0-only\nx\n// SPDX-License-Identifier: MIT": (
        ["GPL-2.0", "MIT"],
        "copyleft",
    ),
    "SPDX-License-Identifier: LGPL-2.1-or-later": (["LGPL-2.1-or-later"], "copyleft"),
    "SPDX-License-Identifier: AGPL-3.0-or-later": (["AGPL-3.0-or-later"], "copyleft"),
    "You can modify it under the terms of the GNU General Public License as published by the Free Software\n"
    "Foundation, either version 3 of the License, or (at your option) any later version.": (
        ["GPL-3.0-or-later"],
        "copyleft",
    ),
    "Licensed under the GPL v2, and sooner or later under another.": (
        ["GPL-2.0"],
        "copyleft",
    ),
    "Subject to the terms of the Mozilla Public Licence, v. 2.0. More.": (
        ["MPL-2.0"],
        "copyleft",
    ),
    "Under a Creative Commons Attribution-ShareAlike 4.0 International License.": (
        ["CC-BY-SA-4.0"],
        "copyleft",
    ),
    "Available under the MIT License or the Apache License.": (
        ["MIT OR Apache-2.0"],
        "permissive",
    ),
    "RELEASED!! UNDER!! THE!! MIT!! LICENSE.!!": (["MIT"], "permissive"),
    "Released under the MIT License. Photos: all rights reserved.": (
        ["All-Rights-Reserved", "MIT"],
        "proprietary",
    ),
    "This file is not licensed under the MIT License.": ([], "unknown"),
    "This text is in the public domain.": (["Public-Domain"], "public_domain"),
    "She studied at MIT. Her driving license is new. We met at the commons.": (
        [],
        "none",
    ),
}


def test_detects_licenses_in_notices(spark):
    actual = collect_by_doc_id(
        licenses.scan_licenses(create_documents_df(spark, NOTICES)),
        "licenses",
        "license_terms",
    )
    assert dict(zip(NOTICES, actual)) == NOTICES


def test_detects_short_notices_with_and_without_keyword_prefilter(spark):
    notices = {
        "Released under MIT.": (["MIT"], "permissive"),
        "Distributed under Apache 2.0.": (["Apache-2.0"], "permissive"),
        "Available under BSD-3-Clause.": (["BSD-3-Clause"], "permissive"),
        "This file is covered by MPL 2.0.": (["MPL-2.0"], "copyleft"),
        "Published under EPL-2.0.": (["EPL-2.0"], "copyleft"),
        "Available under CC\nBY-NC 4.0.": (["CC-BY-NC-4.0"], "restricted"),
        "You may use it\n# by MPL 2.0.": (["MPL-2.0"], "copyleft"),
    } | NOTICES
    for options in ({}, {"keywords": [""]}):
        actual = collect_by_doc_id(
            licenses.scan_licenses(create_documents_df(spark, notices), **options),
            "licenses",
            "license_terms",
        )
        assert dict(zip(notices, actual)) == notices


@given(st.data())
def test_every_known_sentence_contains_a_keyword(data):
    patterns = data.draw(st.sampled_from(list(SENTENCE_PATTERNS.values())))
    words = " ".join(
        data.draw(st.from_regex(pattern, fullmatch=True)) for pattern in patterns
    ).split()
    assert any(keyword in word for word in words for keyword in KEYWORDS)


def test_custom_sentences_do_not_require_default_keywords(spark):
    rules = [LicenseRule("Free", "permissive", ("free",))]
    result_df = licenses.scan_licenses(
        create_documents_df(spark, ["Free for all."]),
        "text",
        {"free": ("free for all",)},
        rules,
    )
    assert collect_by_doc_id(result_df, "licenses") == [["Free"]]


def test_handles_edge_cases_duplicates_and_conflicting_columns(spark):
    long_text = ". ".join(
        [generate_text(9, 0)] * 30_000 + ["Licensed under CC BY-NC 4.0"] * 2
    )
    docs = add_conflicting_columns(
        create_text_df(
            spark, [*enumerate(EDGE_CASE_TEXTS), (None, long_text), (None, long_text)]
        ),
        "licenses",
    )
    expected = [([], [], "none")] * len(EDGE_CASE_TEXTS) + [
        (["names-CC-BY-NC-4.0"] * 2, ["CC-BY-NC-4.0"], "restricted")
    ] * 2
    assert (
        collect_by_doc_id(
            licenses.scan_licenses(docs),
            "license_sentences",
            "licenses",
            "license_terms",
        )
        == expected
    )
    assert licenses.scan_licenses(create_documents_df(spark, [])).isEmpty()


def test_earlier_rule_takes_precedence_on_overlapping_match(spark):
    sentence_patterns = {name: (f"say {name}",) for name in "abc"}
    rules = [
        LicenseRule("BC", "copyleft", ("b", "c")),
        LicenseRule("AB", "permissive", ("a", "b")),
    ]
    texts = [
        "Say a. Say b. Say c.",
        "Say a. Something else. Say b.",
        "Say a. Say b. Say c. Say b.",
    ]
    result_df = licenses.scan_licenses(
        create_documents_df(spark, texts), "text", sentence_patterns, rules, ["say"]
    )
    assert collect_by_doc_id(result_df, "licenses") == [["BC"], ["AB"], ["BC"]]


def test_rules_use_known_sentences_and_keywords_are_lowercase():
    assert {name for rule in RULES for name in rule.sentences} <= set(SENTENCE_PATTERNS)
    assert all(keyword == keyword.lower() for keyword in KEYWORDS)


def test_document_licenses_on_sample_data(spark):
    phrases = {
        "All-Rights-Reserved": "all rights reserved",
        "Apache-2.0": "apache license version 2",
    }
    phrases |= {
        "CC-BY-NC-4.0": "cc by nc 4 0",
        "GPL-3.0": "general public license version 3",
        "MIT": "mit license",
    }
    texts = [
        re.sub(r"\W+", " ", text.lower())
        for text in table("documents", "sf0.01")["text"]
    ]
    actual = collect_by_doc_id(
        queries.document_licenses(spark, data_dir("sf0.01")), "licenses"
    )
    assert actual == [
        [name for name, phrase in phrases.items() if phrase in text] for text in texts
    ]


def test_scan_plan_has_no_python_udf_or_shuffle(spark):
    plan = get_final_plan(
        licenses.scan_licenses(
            queries.read_corpus_table(spark, data_dir(), "documents")
        )
    )
    assert not re.search("Python|Arrow|Pandas|Exchange", plan)
