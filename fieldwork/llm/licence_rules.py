"""Sentence patterns and sequence rules for identifying common public licences."""

from __future__ import annotations

from typing import NamedTuple

# Ordered from least to most restrictive.
CATEGORIES = (
    "public-domain",
    "permissive",
    "weak-copyleft",
    "copyleft",
    "no-derivatives",
    "non-commercial",
    "proprietary",
)


class Rule(NamedTuple):
    """A licence and its ordered sentence IDs. ``A|B`` matches either ID, and ``A?`` is optional."""

    licence: str
    category: str
    sentences: str


_LICENSED_UNDER_PATTERN = (
    "(?:(?:licensed|released|distributed|available|published|provided|modify it) (?:to you )?under"
    " (?:the terms of )?(?:the |an? )?|spdx license identifier |^license )"
)

# GNU licence family -> (full name pattern, category, versions).
_GNU_LICENCES = {
    "AGPL": ("affero general public license", "copyleft", ("3.0",)),
    "GPL": ("general public license", "copyleft", ("1.0", "2.0", "3.0")),
    "LGPL": (
        "(?:lesser|library) general public license",
        "weak-copyleft",
        ("2.0", "2.1", "3.0"),
    ),
}

# Creative Commons licence categories, full name patterns for each term, and versions.
_CC_CATEGORIES = {
    "BY-NC-ND": "non-commercial",
    "BY-NC-SA": "non-commercial",
    "BY-NC": "non-commercial",
    "BY-ND": "no-derivatives",
    "BY-SA": "copyleft",
    "BY": "permissive",
}
_CC_TERM_PATTERNS = {
    "BY": "attribution",
    "NC": "non ?commercial",
    "ND": "no ?deriv(?:ative)?s",
    "SA": "share ?alike",
}
_CC_VERSIONS = ("2.0", "2.5", "3.0", "4.0")


def _version(version: str) -> str:
    return " (?:license )?(?:version )?" + version.replace(".0", "(?:.0)?").replace(
        ".", r"\."
    )


def _build_named_licences() -> dict[str, tuple[str, str]]:
    """Map each licence that can be granted by name to its category and the pattern following "licensed under"."""
    licences = {
        "Apache-2.0": ("permissive", "apache" + _version("2.0")),
        "BSD-2-Clause": ("permissive", "(?:bsd 2 clause|2 clause bsd|simplified bsd)"),
        "BSD-3-Clause": ("permissive", "(?:bsd 3 clause|3 clause bsd|new bsd)"),
        "BSL-1.0": ("permissive", "(?:boost software|bsl)" + _version("1.0")),
        "CC0-1.0": ("public-domain", "(?:cc0|creative commons zero)"),
        "EPL-2.0": ("weak-copyleft", "(?:eclipse public|epl)" + _version("2.0")),
        "ISC": ("permissive", "isc"),
        "MIT": ("permissive", "mit"),
        "MPL-2.0": ("weak-copyleft", "(?:mozilla public|mpl)" + _version("2.0")),
        "Unlicense": ("public-domain", "unlicense"),
    }
    for family, (name, category, versions) in _GNU_LICENCES.items():
        name_pattern = f"(?:gnu )?(?:{name}|{family.lower()})(?: as published by the free software foundation)?(?: either)?"
        licences |= {
            f"{family}-{version}": (category, name_pattern + _version(version))
            for version in versions
        }
        licences[family] = (category, name_pattern)
    for terms, category in _CC_CATEGORIES.items():
        name_pattern = "(?:cc|creative commons) " + " ".join(
            f"(?:{t.lower()}|{_CC_TERM_PATTERNS[t]})" for t in terms.split("-")
        )
        licences |= {
            f"CC-{terms}-{version}": (category, name_pattern + _version(version))
            for version in _CC_VERSIONS
        }
        licences[f"CC-{terms}"] = (category, name_pattern)
    return licences


_NAMED_LICENCES = _build_named_licences()

# Regexes for normalised sentences. If two match at the same position, the first listed takes precedence.
SENTENCE_PATTERNS = {
    **{
        licence: _LICENSED_UNDER_PATTERN + name
        for licence, (_, name) in _NAMED_LICENCES.items()
    },
    "or-later": "or (?:at your option )?(?:any )?later",
    "mit-grant": "permission is hereby granted free of charge to any person obtaining a copy of this software",
    "mit-notice": "the above copyright notice and this permission notice shall be included in all copies",
    "isc-grant": "permission to use copy modify and (?:or )?distribute this software for any purpose with or without",
    "isc-notice": "provided that the above copyright notice and this permission notice appear in all copies",
    "bsd-grant": "redistribution and use in source and binary forms with or without modification are permitted",
    "bsd-source": "redistributions of source code must retain the above copyright notice",
    "bsd-binary": "redistributions in binary form must reproduce the above copyright notice",
    "bsd-advertising": "all advertising materials mentioning features or use of this software must display",
    "bsd-endorsement": "be used to endorse or promote products derived from this software without specific prior",
    "zlib-grant": "permission is granted to anyone to use this software for any purpose including commercial",
    "zlib-origin": "the origin of this software must not be misrepresented",
    "zlib-altered": "altered source versions must be plainly marked as such and must not be misrepresented",
    "apache-compliance": "you may not use this file except in compliance with the license",
    "apache-copy": "you may obtain a copy of the license at",
    "apache-as-is": "software distributed under the license is distributed on an as is basis",
    "mpl-subject": r"this source code form is subject to the terms of the mozilla public license version 2\.0",
    "gnu-no-warranty": "is distributed in the hope that it will be useful but without any warranty",
    "unlicense-release": "this is free and unencumbered software released into the public domain",
    "unlicense-grant": "anyone is free to copy modify publish use compile sell or distribute this software",
    "dedication": "(?:dedicated to|placed in|released into) the public domain",
    "as-is": "software is provided (?:by (?:[a-z]+ ){1,8})?as is",
    "no-copying": "no part of this (?:[a-z]+ ){1,3}may be reproduced",
    "rights-reserved": "all rights reserved",
}

RIGHTS_RESERVED = "All-Rights-Reserved"

# If two rules match starting at the same sentence, the first listed takes precedence.
RULES = (
    Rule("MIT", "permissive", "mit-grant mit-notice as-is?"),
    Rule("MIT-0", "permissive", "mit-grant as-is"),
    Rule("ISC", "permissive", "isc-grant isc-notice as-is?"),
    Rule("0BSD", "permissive", "isc-grant as-is"),
    Rule(
        "BSD-4-Clause",
        "permissive",
        "bsd-grant bsd-source bsd-binary bsd-advertising bsd-endorsement as-is?",
    ),
    Rule(
        "BSD-3-Clause",
        "permissive",
        "bsd-grant bsd-source bsd-binary bsd-endorsement as-is?",
    ),
    Rule("BSD-2-Clause", "permissive", "bsd-grant bsd-source bsd-binary as-is"),
    Rule("Zlib", "permissive", "zlib-grant zlib-origin zlib-altered"),
    Rule(
        "Apache-2.0",
        "permissive",
        "Apache-2.0 apache-compliance apache-copy? apache-as-is?",
    ),
    Rule("MPL-2.0", "weak-copyleft", "mpl-subject|MPL-2.0"),
    Rule("Unlicense", "public-domain", "unlicense-release unlicense-grant?"),
    *(
        Rule(
            f"{family}-{version}-or-later",
            category,
            f"{family}-{version} or-later gnu-no-warranty?",
        )
        for family, (_, category, versions) in _GNU_LICENCES.items()
        for version in versions
    ),
    *(
        Rule(licence, category, licence)
        for licence, (category, _) in _NAMED_LICENCES.items()
    ),
    Rule("Public-Domain", "public-domain", "dedication"),
    Rule(RIGHTS_RESERVED, "proprietary", "rights-reserved|no-copying no-copying?"),
)
