"""Tests for the suffix array and line deduplication against brute-force references."""

from __future__ import annotations

import hashlib
import os
import random

import pytest

from fieldwork.llm import line_dedup, suffix_array
from tests.llm.helpers import sorted_rows, documents, edge_case_documents, generate_text


def reference_deduplicate_lines(rows, run_lines, long_line_words):
    """Return each distinct document's lines after removing repeat occurrences of qualifying runs."""
    seen_runs, lines_by_doc = set(), {}
    distinct_docs = {(row[0], row[1] or "") for row in rows}
    for doc_id, text in sorted(
        distinct_docs,
        key=lambda d: (d[0] is None, d[0], hashlib.sha256(d[1].encode()).hexdigest()),
    ):
        lines, removed_indices = non_blank_lines(text), set()
        for start in range(len(lines)):
            for length in range(1, min(run_lines, len(lines) - start) + 1):
                run = tuple(lines[start : start + length])
                if length == run_lines or any(
                    len(line.split()) >= long_line_words for line in run
                ):
                    removed_indices.update(
                        range(start, start + length) if run in seen_runs else ()
                    )
                    seen_runs.add(run)
        lines_by_doc[doc_id, text] = [
            line for index, line in enumerate(lines) if index not in removed_indices
        ]
    return lines_by_doc


def non_blank_lines(text):
    return [
        content
        for line in (text or "").split("\n")
        if (content := line.strip(" \t\x0b\x0c\r"))
    ]


def create_symbol_df(spark, sequences):
    rows = [
        (sequence_id, *indexed_symbol)
        for sequence_id, symbols in enumerate(sequences)
        for indexed_symbol in enumerate(symbols)
    ]
    return spark.createDataFrame(rows, "sequence int, position int, rank long")


@pytest.mark.parametrize("doublings_per_level", [1, 2])
def test_suffix_order_and_lcp_match_brute_force(spark, doublings_per_level):
    rng = random.Random(1)
    shared = rng.choices(range(3), k=18)
    sequences = [
        shared + [0],
        shared + [2],
        shared,
        shared,
        [1] * 9,
        [2],
        rng.choices(range(2), k=15),
    ]
    sequences += [
        part for length in (2, 4, 5, 16) for part in (shared[:length], shared[-length:])
    ]
    suffixes_df, levels = suffix_array.sort_suffixes(
        create_symbol_df(spark, sequences), doublings_per_level
    )
    path_suffix_pairs = {
        (tuple(row.path), tuple(sequences[row.sequence][row.position :]))
        for row in suffixes_df.collect()
    }
    lcp_df = suffix_array.with_lcp(
        suffixes_df.select("path", "length").distinct(), levels
    )

    expected_suffixes = sorted(
        {
            tuple(symbols[start:])
            for symbols in sequences
            for start in range(len(symbols))
        }
    )
    expected_lcps = [
        len(os.path.commonprefix(pair))
        for pair in zip([(), *expected_suffixes], expected_suffixes)
    ]
    paths, actual_suffixes = zip(*sorted(path_suffix_pairs))
    assert list(actual_suffixes) == expected_suffixes
    assert [
        (tuple(row.path), row.lcp) for row in lcp_df.orderBy("place").collect()
    ] == list(zip(paths, expected_lcps))


def test_short_sequences_are_excluded_from_higher_levels(spark):
    short_sequences = [[start, start + 1, start + 2] for start in range(1, 500)]
    suffixes_df, levels = suffix_array.sort_suffixes(
        create_symbol_df(spark, [[0] * 40, *short_sequences])
    )
    assert suffixes_df.count() == 40 + 3 * len(short_sequences)
    assert [level.ranks.count() for level in levels[1:]] == [16, 40]


@pytest.mark.parametrize("run_lines", [1, 2, 3])
def test_repeated_run_removal_matches_brute_force(spark, run_lines):
    rng = random.Random(run_lines)
    line_pool = [
        "a",
        "b",
        " b\t",
        "c",
        "d",
        "e",
        "f",
        "g",
        "",
        "  ",
        "one long line here",
        "and this other one",
    ]
    rows = [
        (
            rng.choice([None, *range(100, 160)]),
            "\n".join(rng.choices(line_pool, k=rng.randint(0, 12))),
        )
        for _ in range(50)
    ]
    rows += rows[:5] + edge_case_documents()
    expected = reference_deduplicate_lines(rows, run_lines, 4)
    actual = line_dedup.find_repeated_lines(
        documents(spark, rows), run_lines, long_line_words=4
    ).collect()
    assert sorted_rows(
        (row.doc_id, non_blank_lines(row.text), row.n_lines) for row in actual
    ) == sorted_rows(
        (row[0], expected[row[0], row[1] or ""], len(non_blank_lines(row[1])))
        for row in rows
    )
    for row in actual:
        assert row.n_removed == sum(end - start for start, end in row.removed_runs)
        assert row.n_removed == row.n_lines - len(non_blank_lines(row.text))


def test_keeps_only_first_occurrence_of_single_short_line(spark):
    rows = [(n, f"Story {n}\nBack to top\nEnd {n}\nBack to top") for n in range(30)]
    actual_df = line_dedup.find_repeated_lines(documents(spark, rows)).select(
        "doc_id", "n_removed", "text"
    )
    first_row = (0, 1, "Story 0\nBack to top\nEnd 0")
    assert sorted_rows(actual_df) == sorted_rows(
        [first_row, *((n, 2, f"Story {n}\nEnd {n}") for n in range(1, 30))]
    )


@pytest.mark.parametrize(
    "settings, lone_copy", [({}, ""), ({"run_lines": 2}, "Home\n")]
)
def test_preserves_non_duplicate_text_byte_for_byte(spark, settings, lone_copy):
    passage = generate_text(1, 55)
    cases = [
        (f"\n Menu\nHome\nAbout\n{passage}\n", f"\n Menu\nHome\nAbout\n{passage}\n"),
        ("Mine \r\n\nMenu\n\nHome\r\nAbout\n\n  end\n", "Mine \r\n\n  end\n"),
        ("Home\nis only one short line", f"{lone_copy}is only one short line"),
        (f"Quote:\n{passage}", "Quote:"),
        ("Home\nAbout", ""),
        ("la\nla\nla\nla", "la"),
        (None, None),
    ]
    input_df, expected_df = (
        documents(spark, [(n, text, "en") for n, text in enumerate(texts)])
        for texts in zip(*cases)
    )
    assert sorted_rows(
        line_dedup.drop_repeated_lines(input_df, **settings)
    ) == sorted_rows(expected_df)
