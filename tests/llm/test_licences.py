"""Tests for licence detection. The notices quote public licence texts with fictional copyright holders."""

from __future__ import annotations

import re

import pytest

from fieldwork.llm import licences
from fieldwork.llm.licence_rules import CATEGORIES, RULES, SENTENCE_PATTERNS
from tests.llm.helpers import sorted_rows, documents, edge_case_documents, generate_text

BSD_GRANT = """Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:"""
BSD_SOURCE_CLAUSE = "1. Redistributions of source code must retain the above copyright\n *    notice and this list."
BSD_BINARY_CLAUSE = (
    "2. Redistributions in binary form must reproduce the above copyright notice."
)
BSD_ENDORSEMENT_CLAUSE = """3. Neither the name of Example Inc. nor the names of its contributors may be used to endorse
 * or promote products derived from this software without specific prior written permission."""
BSD_DISCLAIMER = 'THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND WARRANTIES ARE DISCLAIMED.'
MIT = """# Permission is hereby granted, free of charge, to any person obtaining a copy
# of this software, to deal in the Software without restriction, subject to the following conditions:
#
# The above copyright notice and this permission notice shall be included in all
# copies or substantial portions of the Software."""
GNU_NOTICE_TEMPLATE = """This program is free software; you can redistribute it and/or modify it under the terms of the GNU {}
Public License as published by the Free Software Foundation; either version {} of the License, or (at your
option) any later version."""


def make_block_comment(*sentences):
    return "/*\n * " + "\n * ".join(sentences) + "\n */"


CASES = {
    "Released under the MIT License.": (["MIT"], "permissive"),
    "Licensed under the Apache Licence, Version 2.0.": (["Apache-2.0"], "permissive"),
    "This work is licensed under the GNU General Public License, version 3.": (
        ["GPL-3.0"],
        "copyleft",
    ),
    "no stop before it\nLicensed under CC BY-NC 4.0.": (
        ["CC-BY-NC-4.0"],
        "non-commercial",
    ),
    "Text is available under the Creative Commons Attribution-ShareAlike License.": (
        ["CC-BY-SA"],
        "copyleft",
    ),
    "// SPDX-License-Identifier: GPL-2.0-or-later": (["GPL-2.0-or-later"], "copyleft"),
    "Distributed under GPLv2. Also released under the MIT license.": (
        ["GPL-2.0", "MIT"],
        "copyleft",
    ),
    "This Source Code Form is subject to the terms of the Mozilla Public\n * License, v. 2.0.": (
        ["MPL-2.0"],
        "weak-copyleft",
    ),
    "This dataset is provided under CC BY-NC 4.0.": (
        ["CC-BY-NC-4.0"],
        "non-commercial",
    ),
    "You may modify it\n * under the terms of the MPL 2.0.": (
        ["MPL-2.0"],
        "weak-copyleft",
    ),
    make_block_comment(
        BSD_GRANT,
        BSD_SOURCE_CLAUSE,
        BSD_BINARY_CLAUSE,
        'This software is provided "as is".',
    ): (["BSD-2-Clause"], "permissive"),
    make_block_comment(
        BSD_GRANT,
        BSD_SOURCE_CLAUSE,
        BSD_BINARY_CLAUSE,
        BSD_ENDORSEMENT_CLAUSE.replace("permission", "consent"),
    ): (["BSD-3-Clause"], "permissive"),
    "Lunch is provided at noon or later. Sooner or later we modify the menu.": (
        [],
        "none",
    ),
    "All rights reserved.": (["All-Rights-Reserved"], "proprietary"),
    MIT: (["MIT"], "permissive"),
    GNU_NOTICE_TEMPLATE.format("General", 3): (["GPL-3.0-or-later"], "copyleft"),
    GNU_NOTICE_TEMPLATE.format("Lesser General", 2.1): (
        ["LGPL-2.1-or-later"],
        "weak-copyleft",
    ),
    make_block_comment(
        BSD_GRANT, BSD_SOURCE_CLAUSE, BSD_BINARY_CLAUSE, BSD_DISCLAIMER
    ): (["BSD-2-Clause"], "permissive"),
    make_block_comment(
        "All rights reserved.",
        BSD_GRANT,
        BSD_SOURCE_CLAUSE,
        BSD_BINARY_CLAUSE,
        BSD_ENDORSEMENT_CLAUSE,
        BSD_DISCLAIMER,
    ): (["All-Rights-Reserved", "BSD-3-Clause"], "permissive"),
    make_block_comment(
        BSD_GRANT, BSD_BINARY_CLAUSE, BSD_SOURCE_CLAUSE, BSD_DISCLAIMER
    ): ([], "unknown"),
    make_block_comment(
        BSD_GRANT,
        BSD_SOURCE_CLAUSE,
        BSD_BINARY_CLAUSE,
        "3. Redistribution for money is forbidden.",
        BSD_DISCLAIMER,
    ): ([], "unknown"),
    "This is not licensed under the MIT License.": ([], "unknown"),
    "She studied at MIT and published under a pen name. Die Katze mit dem Hut.": (
        [],
        "none",
    ),
    "Licensed under the " + "=*" * 100_000 + " MIT License": (["MIT"], "permissive"),
    generate_text(1, 50_000)
    + ". Released under the ISC licence": (["ISC"], "permissive"),
}


@pytest.fixture(scope="module")
def scanned(spark):
    return {
        row.doc_id: row
        for row in licences.scan_licences(
            documents(spark, list(enumerate(CASES)))
        ).collect()
    }


@pytest.mark.parametrize("number, expected", list(enumerate(CASES.values())))
def test_detects_licences_and_category(scanned, number, expected):
    assert (scanned[number].licences, scanned[number].category) == expected


def test_evidence_lists_matched_sentences(scanned):
    result = scanned[list(CASES).index(MIT)]
    assert result.sentence_ids == ["mit-grant@0", "mit-notice@1"]
    assert sorted_rows(result.notices) == [("MIT", "permissive", 0, 1)]


def test_rules_use_known_sentences_and_categories():
    for rule in RULES:
        assert rule.category in CATEGORIES
        assert set(rule.sentences.replace("?", "").replace("|", " ").split()) <= set(
            SENTENCE_PATTERNS
        )


def expand_pattern(pattern):
    """Expand a regex into every combination of its alternatives and optional groups."""
    group = re.search(r"\(\?:([^()]*)\)(\??)", pattern)
    if not group:
        return {pattern}
    choices = group[1].split("|") + [""] * len(group[2])
    return set().union(
        *(
            expand_pattern(pattern[: group.start()] + choice + pattern[group.end() :])
            for choice in choices
        )
    )


def test_sentence_pattern_variants_contain_legal_keywords():
    unmatched_ids = {
        sentence_id
        for sentence_id, pattern in SENTENCE_PATTERNS.items()
        for variant in expand_pattern(pattern)
        if not any(
            all(word in variant for word in entry.split())
            for entry in licences.LEGAL_WORDS
        )
    }
    # "Or later" only qualifies a version within a licence sentence. On its own it is ordinary English.
    assert unmatched_ids == {"or-later"}


def test_edge_case_documents_have_no_licence(spark):
    actual_df = licences.scan_licences(documents(spark, edge_case_documents()))
    assert sorted_rows(actual_df) == sorted_rows(
        (row[0], [], "none", [], []) for row in edge_case_documents()
    )
