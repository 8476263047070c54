"""Detect credentials by their format and by the names they are assigned to.

Three regexes match well-known formats. In addition, a lexer parses assignments in source code and
configuration files, propagates constants through variables, concatenation and interpolation, and
scores each literal by the most sensitive name it flows into.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from fieldwork.llm.batches import map_texts

BASE_KINDS = ("assign", "access", "hex")
KINDS = (*BASE_KINDS, "literal")
SECRET_THRESHOLD = 0.5

# Well-known credential formats, as (regex, capture group to measure, minimum length of that group).
_BASE_PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 18),
    "hex": (r"[0-9a-f]{16,}", 0, 16),
}
_PREFILTER_PATTERN = r"[:=<(#]|ENV|AKIA|[0-9a-f]{16}"

# How strongly each name suffix indicates a credential.
_SENSITIVE_SUFFIXES = {
    "password": 1.0,
    "passwd": 1.0,
    "passphrase": 1.0,
    "secret": 1.0,
    "apikey": 1.0,
    "privatekey": 1.0,
    "secretkey": 1.0,
    "accesskey": 1.0,
    "signingkey": 1.0,
    "encryptionkey": 1.0,
    "masterkey": 1.0,
    "token": 0.9,
    "credential": 0.9,
    "credentials": 0.9,
    "pwd": 0.8,
    "pass": 0.8,
    "authorization": 0.8,
    "auth": 0.7,
    "salt": 0.6,
    "key": 0.5,
    "publickey": 0.0,
    "primarykey": 0.0,
    "foreignkey": 0.0,
}
_PLACEHOLDER = re.compile(
    r"(?i)none|null|true|false|change_?me|example|password|redacted|required|string"
    r"|your[-_ ].*|<.*>|%s|\{\{.*\}\}|~?/[a-z/._]*"
)

# The lexer has two modes: matching an assignment's target, and matching the terms of its value.
_ASSIGNMENT_TARGET = re.compile(
    r"""(?<![\w.-]) (?:
            (?:name|key) ["']? [ \t]*+ [:=] [ \t]*+ ["']?
            (?P<entry>[A-Za-z_][\w.:-]*+) ["']? ,? \s*+               # an entry with a name field and a value field
            ["']? value ["']? [ \t]*+ [:=] [ \t]*+
          | -{0,2} (?P<name>[A-Za-z_][\w.-]*+) ["']?\]?               # a variable, key, flag or subscript
            (?: :[ \t]*+ &?[A-Za-z][\w.\[\]]*+ (?=[ \t]++=) )?        # its declared type
            [ \t]*+ (?: := | => | =(?!=) | :(?![/:]) ) [ \t]*+
          | (?:\#define|ENV) [ \t]++ (?P<macro>[A-Za-z_]\w*+) [ \t]++ (?![:=]) )
      | <(?P<tag>[A-Za-z_][\w.:-]*+)> [ \t]*+
      | \. (?:[Ss]et|[Ww]ith) (?P<setter>[A-Z_]\w*+) \( \s*+ (?!["'][\w.-]++["'],)
      | \( \s*+ ["'] (?P<argument>[A-Za-z_][\w.-]*+) ["'] , \s*+      # a call that takes a name and then its value,
        (?! [\w.-]++[ \t]*+[:=] | ["'][A-Za-z_]++["'] )               # which is neither a keyword nor another name
    """,
    re.VERBOSE,
)
_TERM = re.compile(
    r"""[bfru]{0,2} (?: (?P<fence>"{3}|'{3}) (?P<block>(?s:.*?)) (?P=fence)
                      | (?P<quote>["'`]) (?P<string>(?:\\.|(?!(?P=quote))[^\\\n])*+) (?P=quote) )
      | (?P<bare>(?: \$\{\w+\} | (?![?&][\w.-]++=) [^\s"'`,;<>(){}\[\]] )++) (?![(\[])""",
    re.VERBOSE,
)
_INDENTED_BLOCK = re.compile(
    r"[|>][+-]?[ \t]*+\r?\n(?P<indent>[ \t]++)(?P<lines>[^\r\n]*+(?:\r?\n(?P=indent)[^\r\n]*+)*+)"
)
_CONCAT_OPERATOR = re.compile(r"""[ \t]*+(?:\+|\.\.?|\|\|)\s*+|[ \t]++(?=["'])""")
_INTERPOLATION = re.compile(r"\$?\{([\w.]+)\}|\$([A-Za-z_]\w*)")
_IDENTIFIER = re.compile(r"[A-Za-z_]+(?:\.[A-Za-z_]+)+|[A-Za-z]*_[A-Za-z_]*")
_STATEMENT_END = re.compile(r"""[ \t]*+(?:[\r\n;#<&"']|\Z)""")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")


class Finding(NamedTuple):
    """A detected span in code points (end exclusive) and, for literals, the sensitive name that flagged it."""

    kind: str
    start: int
    end: int
    name: str | None = None
    score: float = 1.0


@dataclass
class _Assignment:
    """An assigned name, the literal spans and earlier assignments in its value, and the value's character set."""

    name: str
    literals: list[tuple[int, int]] = field(default_factory=list)
    sources: list[_Assignment] = field(default_factory=list)
    characters: set[str] = field(default_factory=set)
    verdict: tuple[float, str] = (0.0, "")

    def add_literal(self, text: str, start: int, end: int) -> None:
        if start < end and not _PLACEHOLDER.fullmatch(text, start, end):
            self.literals.append((start, end))
            self.characters.update(text[start:end])

    def add_source(self, source: _Assignment | None) -> None:
        if source:
            self.sources.append(source)
            self.characters |= source.characters


def _parse_term(
    text: str,
    term: re.Match,
    assignment: _Assignment,
    constants: dict[str, _Assignment],
) -> None:
    start, end = term.span(term.lastgroup)
    if unquoted := term["bare"]:
        is_prose = unquoted.rstrip(".!?").isalpha() and not (
            unquoted.isalpha() and _STATEMENT_END.match(text, end)
        )
        if unquoted in constants or is_prose or _IDENTIFIER.fullmatch(unquoted):
            assignment.add_source(constants.get(unquoted))
            return
    for reference in _INTERPOLATION.finditer(text, start, end):
        name = reference[reference.lastindex]
        # An undefined $name inside a longer value is treated as literal text, not interpolation.
        if (
            reference[1]
            or name in constants
            or reference.span() == term.span(term.lastgroup)
        ):
            assignment.add_literal(text, start, reference.start())
            assignment.add_source(constants.get(name))
            start = reference.end()
    assignment.add_literal(text, start, end)


def _parse_assignments(text: str) -> Iterator[_Assignment]:
    """Yield assignments in source order, resolving each referenced name to its most recent assignment."""
    constants, position = {}, 0
    while target := _ASSIGNMENT_TARGET.search(text, position):
        assignment = _Assignment(target[target.lastgroup])
        position = target.end()
        # Only consume a YAML block under a sensitive name; others may embed a file with its own assignments.
        if _score_name_sensitivity(assignment.name) and (
            block := _INDENTED_BLOCK.match(text, position)
        ):
            assignment.add_literal(text, *block.span("lines"))
            position = block.end()
        term = _TERM.match(text, position)
        while term:
            _parse_term(text, term, assignment, constants)
            # Quoted values are rescanned because connection strings contain their own assignments.
            if term["bare"]:
                position = term.end()
            concat_operator = _CONCAT_OPERATOR.match(text, term.end())
            term = concat_operator and _TERM.match(text, concat_operator.end())
        constants[assignment.name] = assignment
        yield assignment


def _score_name_sensitivity(name: str) -> float:
    """Score a name by its suffix only: ``db_password`` is sensitive, but ``password_file`` is not."""
    words = [word.lower() for word in _NAME_WORD.findall(name)]
    return _SENSITIVE_SUFFIXES.get(
        "".join(words[-2:]), _SENSITIVE_SUFFIXES.get("".join(words[-1:]), 0.0)
    )


def _score_credential_value(characters: set[str]) -> float:
    """Score a value from 0 to 1 by estimated entropy, capped at 48 bits. Phrases (spaces, no digits) score lower."""
    char_classes = (
        (str.islower, 26),
        (str.isupper, 26),
        (str.isdigit, 10),
        (lambda char: not char.isalnum(), 32),
    )
    alphabet_size = sum(
        size for predicate, size in char_classes if any(map(predicate, characters))
    )
    is_phrase = " " in characters and not any(map(str.isdigit, characters))
    return min(len(characters) * math.log2(alphabet_size or 1) / 48, 1) * (
        0.4 if is_phrase else 1
    )


def _find_sensitive_literals(text: str, threshold: float) -> Iterator[Finding]:
    """Propagate scores backwards to source assignments and yield literals scoring at least ``threshold``."""
    for assignment in reversed(list(_parse_assignments(text))):
        direct_score = _score_name_sensitivity(
            assignment.name
        ) * _score_credential_value(assignment.characters)
        score, name = max(assignment.verdict, (direct_score, assignment.name))
        for source in assignment.sources:
            source.verdict = max(source.verdict, (score, name))
        if score >= threshold:
            yield from (
                Finding("literal", start, end, name, score)
                for start, end in assignment.literals
            )


def find_secrets(text: str, threshold: float = SECRET_THRESHOLD) -> list[Finding]:
    """Return the findings in ``text``, sorted by start offset and then in ``KINDS`` order."""
    findings = [
        Finding(kind, *match.span())
        for kind, (pattern, group, min_length) in _BASE_PATTERNS.items()
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    ]
    findings += _find_sensitive_literals(text, threshold)
    return sorted(
        findings,
        key=lambda finding: (finding.start, KINDS.index(finding.kind), finding.end),
    )


def scan_secrets(docs: DataFrame, threshold: float = SECRET_THRESHOLD) -> DataFrame:
    """Return ``doc_id`` and ``findings`` for each row without a shuffle.

    Findings contain offsets, never the secret values. Null or empty text has no findings. Findings of
    different kinds may overlap, and those with the same start offset are sorted in ``KINDS`` order.
    Duplicate rows and rows with a null id each produce an output row. Texts may be of any length,
    other columns are ignored, and empty input returns no rows.
    """
    finding_type = pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
            "name": pa.string(),
            "score": pa.float64(),
        }
    )

    def scan_batch(texts: pa.Array) -> dict:
        findings = [[] for _ in range(len(texts))]
        for row_index in np.flatnonzero(
            pc.match_substring_regex(texts, _PREFILTER_PATTERN)
        ):
            findings[row_index] = find_secrets(texts[row_index].as_py(), threshold)
        return {"findings": pa.array(findings, pa.list_(finding_type))}

    schema = "findings array<struct<kind: string, start: long, end: long, name: string, score: double>>"
    return map_texts(docs.select("doc_id", "text"), scan_batch, schema)
