"""Tests for benchmark decontamination."""

from __future__ import annotations

from fieldwork.llm import decontamination, queries
from tests.helpers import assert_results_equal, get_sample_dir
from tests.llm.helpers import (
    sorted_rows,
    documents,
    edge_case_documents,
    generate_text,
    run_sql,
    create_df,
    write_corpus,
)

EDGE_CASE_ITEMS = [
    (10, generate_text(1, 25).upper()),
    (9, generate_text(1, 12)),
    (9, generate_text(1, 12)),
    (2, "ONE!"),
    (3, None),
    (4, "?!"),
    (None, generate_text(4, 11)),
    (5, generate_text(600, 40)),
    (6, generate_text(2, 3)),
    (7, "İstanbul École"),
]


def test_report_matches_reference_sql(spark, tmp_path):
    for data_dir in (
        get_sample_dir("sf0.001"),
        write_corpus(
            tmp_path, documents=edge_case_documents(), benchmark=EDGE_CASE_ITEMS
        ),
    ):
        expected = run_sql(data_dir, decontamination.BENCHMARK_OVERLAP_SQL)
        assert any(expected["contaminated"].to_pylist())
        assert_results_equal(queries.benchmark_overlap(spark, data_dir), expected)


def test_overlapping_windows_merge_into_one_span(spark):
    docs_df = documents(
        spark, [(1, "x A, b c d; y b c d z q"), (2, "a b x c d"), (3, "q"), (4, "a b")]
    )
    benchmark_df = create_df(spark, "benchmark", [(7, "a b c d"), (8, "Q")])
    actual = (
        decontamination.find_contamination(docs_df, benchmark_df, window_words=3)
        .orderBy("doc_id")
        .collect()
    )
    assert [
        (row.n_words, row.n_hit, list(map(tuple, row.spans)), row.item_ids)
        for row in actual
    ] == [
        (11, 8, [(1, 5), (6, 9), (10, 11)], [7, 8]),
        (5, 0, [], []),
        (1, 1, [(0, 1)], [8]),
        (2, 0, [], []),
    ]


def test_sharded_benchmark_matches_single_broadcast(spark):
    docs_df = documents(spark, edge_case_documents())
    benchmark_df = create_df(spark, "benchmark", EDGE_CASE_ITEMS)
    sharded_df = decontamination.find_contamination(
        docs_df, benchmark_df, max_broadcast_bytes=6000
    )
    assert sorted_rows(sharded_df) == sorted_rows(
        decontamination.find_contamination(docs_df, benchmark_df)
    )


def test_removes_contaminated_documents_or_spans(spark):
    rows = [
        (1, " - Keep, A b. C! this\na b c"),
        (1, "same id, clean"),
        (None, "a b c"),
        (2, None),
        (2, None),
    ]
    docs_df = documents(spark, rows)
    benchmark_df = create_df(spark, "benchmark", [(1, "a b c")])
    filtered_df = decontamination.drop_contaminated(docs_df, benchmark_df)
    redacted_df = decontamination.remove_contaminated_spans(docs_df, benchmark_df)
    assert filtered_df.columns == redacted_df.columns == docs_df.columns
    clean_rows = [(1, "same id, clean"), (2, None), (2, None)]
    assert sorted_rows(filtered_df.select("doc_id", "text")) == sorted_rows(clean_rows)
    assert sorted_rows(redacted_df.select("doc_id", "text")) == sorted_rows(
        [*clean_rows, (1, " - Keep, this\n"), (None, "")]
    )
