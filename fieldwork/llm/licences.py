"""Rule-based licence detection using DataFrame functions (based on German, Manabe and Inoue, ASE 2010).

Sentences containing legal keywords are normalised and mapped to known licence sentence IDs. The ID
sequence is then matched against rules that list each licence's sentences in order. An unrecognised
legal sentence breaks the sequence, so a modified licence is not misclassified as the original.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldwork.llm.corpus import text_or_empty
from fieldwork.llm.expressions import let, find_all_matches
from fieldwork.llm.licence_rules import (
    CATEGORIES,
    RIGHTS_RESERVED,
    RULES,
    SENTENCE_PATTERNS,
    Rule,
)

UNKNOWN = "unknown"

# Keyword prefilter: a sentence must contain every word of at least one entry. Common words only count in pairs.
LEGAL_WORDS = (
    "licen",
    "rights",
    "permission",
    "distribut",
    "warrant",
    "domain",
    "reproduced",
    "misrepresented",
    "advertising",
    "gpl",
    "released",
    "published",
    "available",
    "provided under",
    "modify under",
    "software provided",
    "endorse promote",
)

# An unrecognised legal sentence is tagged ``UNKNOWN`` if it contains one of these terms.
_BINDING_TERMS_PATTERN = (
    r"\b(?:licensed?|redistribut\w+|permission is|warranty|warranties)\b"
)

_SENTENCE_END = r"(?<!\b(?:v|inc|ltd|co))[.!?]\s|\n[^\p{L}\p{N}\n]*+\n"
_NOT_NEGATED = r"(?<!\bnot |\bnot be |\bnever |\bno longer )"


def normalise_sentence(sentence: Column) -> Column:
    """Normalise a lowercase sentence to words and version numbers, stripping comment markers and unifying spelling."""
    words = F.regexp_replace(sentence, r"(?:[^\p{L}\p{N}.]|(?<!\d)\.|\.(?!\d))++", " ")
    normalised = F.regexp_replace(words, r"(?:(?<=gpl)| )v ?(?=\d)", " version ")
    return F.trim(F.replace(normalised, F.lit("licence"), F.lit("license")))


def _first_match(text: Column, patterns: Sequence[str]) -> Column:
    """Return the index of the first pattern that matches the entire text."""
    return F.coalesce(
        *(
            F.when(text.rlike(f"^(?:{pattern})$"), index)
            for index, pattern in enumerate(patterns)
        )
    )


def _regex_alternation(patterns: Sequence[str]) -> str:
    return "(?:" + "|".join(patterns) + ")"


def sentence_identifiers(
    text: Column, sentence_patterns: Mapping[str, str], legal_words: Sequence[str]
) -> Column:
    """Return ``id@index`` for each known phrase and unrecognised legal sentence, indexing all sentences from 0."""
    patterns = list(sentence_patterns.values())

    def has_legal_keywords(segment: Column) -> Column:
        keyword_groups = F.lit([entry.split() for entry in legal_words])
        return F.exists(
            keyword_groups,
            lambda words: F.forall(words, lambda word: segment.contains(word)),
        )

    def match_sentence_ids(normalised: Column) -> Column:
        phrases = find_all_matches(
            normalised,
            rf"(?<![^ ]){_NOT_NEGATED}{_regex_alternation(patterns)}(?![^ ])",
        )
        known_ids = F.transform(
            phrases,
            lambda phrase: F.lit(list(sentence_patterns))[
                _first_match(phrase, patterns)
            ],
        )
        return let(
            known_ids,
            lambda ids: F.when(
                (F.size(ids) == 0) & normalised.rlike(_BINDING_TERMS_PATTERN),
                F.lit([UNKNOWN]),
            ).otherwise(ids),
        )

    def tag_sentence(sentence: Column, index: Column) -> Column:
        ids = let(normalise_sentence(sentence), match_sentence_ids)
        return F.when(
            has_legal_keywords(sentence),
            F.transform(ids, lambda sentence_id: F.concat_ws("@", sentence_id, index)),
        )

    def tag_document(lowercase_text: Column) -> Column:
        tags = F.flatten(
            F.array_compact(
                F.transform(F.split(lowercase_text, _SENTENCE_END), tag_sentence)
            )
        )
        return F.when(has_legal_keywords(lowercase_text), tags).otherwise(F.array())

    return let(F.lower(text), tag_document)


def _rule_pattern(rule: Rule) -> str:
    """Convert a rule to a regex over space-prefixed sentence IDs."""
    steps = (
        (step.removesuffix("?").split("|"), "?" * step.endswith("?"))
        for step in rule.sentences.split()
    )
    return "".join(
        rf"(?: {_regex_alternation(list(map(re.escape, alternatives)))}@\d+){quantifier}"
        for alternatives, quantifier in steps
    )


def match_rules(sentence_ids: Column, rules: Sequence[Rule]) -> Column:
    """Match rules from left to right and return the non-overlapping licence notices."""
    patterns = [_rule_pattern(rule) for rule in rules]

    def build_notice(matched: Column) -> Column:
        return let(
            _first_match(matched, patterns),
            lambda rule_index: F.struct(
                F.lit([rule.licence for rule in rules])[rule_index].alias("licence"),
                F.lit([rule.category for rule in rules])[rule_index].alias("category"),
                F.regexp_extract(matched, r"@(\d+)", 1)
                .cast("int")
                .alias("first_sentence"),
                F.substring_index(matched, "@", -1).cast("int").alias("last_sentence"),
            ),
        )

    return F.transform(
        find_all_matches(
            F.concat_ws(" ", F.lit(""), sentence_ids), _regex_alternation(patterns)
        ),
        build_notice,
    )


def scan_licences(
    docs: DataFrame,
    sentence_patterns: Mapping[str, str] = SENTENCE_PATTERNS,
    rules: Sequence[Rule] = RULES,
    legal_words: Sequence[str] = LEGAL_WORDS,
) -> DataFrame:
    """Detect licences and return doc_id, ``licences``, ``category``, ``notices`` and ``sentence_ids`` per row.

    The most restrictive category is reported, except that any licence grant overrides "all rights reserved".
    The category is ``unknown`` if legal sentences match no rule, and ``none`` if there are no legal sentences
    (e.g. null or empty text). Duplicate rows and rows with null IDs each produce a result. Text length is
    unrestricted, other columns are ignored, and empty input returns no rows. No shuffle is required.
    """
    tagged_docs = docs.select(
        "doc_id",
        sentence_identifiers(text_or_empty(), sentence_patterns, legal_words).alias(
            "sentence_ids"
        ),
    )
    with_notices = tagged_docs.withColumn(
        "notices", match_rules(F.col("sentence_ids"), rules)
    )
    ranked_categories = F.transform(
        "notices",
        lambda notice: F.struct(
            notice.licence != RIGHTS_RESERVED,
            F.array_position(F.lit(list(CATEGORIES)), notice.category),
            notice.category.alias("category"),
        ),
    )
    fallback_category = F.when(F.size("sentence_ids") > 0, UNKNOWN).otherwise("none")
    return with_notices.select(
        "doc_id",
        F.sort_array(F.array_distinct("notices.licence")).alias("licences"),
        F.coalesce(F.array_max(ranked_categories)["category"], fallback_category).alias(
            "category"
        ),
        "notices",
        "sentence_ids",
    )
