"""Tests for exact deduplication using chunk recipes."""

from __future__ import annotations

from pyspark.sql import functions as F

from fieldwork.llm import exact_dedup, queries
from tests.helpers import assert_results_equal, get_sample_dir
from tests.llm.helpers import (
    sorted_rows,
    documents,
    edge_case_documents,
    generate_text,
    run_sql,
    write_corpus,
)


def collect_chunks(spark, *texts):
    docs_df = documents(spark, list(enumerate(texts))).orderBy("doc_id")
    return [
        row[0]
        for row in docs_df.select(
            exact_dedup.split_content_defined_chunks(F.col("text"), 4)
        ).collect()
    ]


def test_report_matches_reference_sql(spark, tmp_path):
    for data_dir in (
        get_sample_dir("sf0.01"),
        write_corpus(tmp_path, documents=edge_case_documents()),
    ):
        assert_results_equal(
            queries.exact_duplicates(spark, data_dir),
            run_sql(data_dir, exact_dedup.EXACT_DUPLICATES_SQL),
        )


def test_chunks_concatenate_to_original_text(spark):
    texts = [row[1] or "" for row in edge_case_documents()] + ["\U0001f600" * 999]
    assert ["".join(chunks) for chunks in collect_chunks(spark, *texts)] == texts


def test_insertion_changes_only_nearby_chunks(spark):
    text = generate_text(1, 3000)
    before, after = collect_chunks(spark, text, "A new opening " + text)
    assert len(before) > 50 and before[1:] == after[1:]


def test_hash_collisions_do_not_merge_distinct_texts(spark):
    rows = [(doc_id, generate_text(doc_id % 20, 12)) for doc_id in range(40)] + [
        (40, ".a.b"),
        (41, ".b.a"),
    ]
    recipes_df = exact_dedup.build_chunk_recipes(
        documents(spark, rows), 1, chunk_hash=lambda chunk: F.length(chunk) % 2
    )
    expected = [(doc_id, 20 + doc_id % 20) for doc_id in range(40)] + [
        (40, 40),
        (41, 41),
    ]
    assert sorted_rows(
        exact_dedup.group_recipes(recipes_df).select("doc_id", "keep_id")
    ) == sorted_rows(expected)


def test_texts_differing_only_in_invalid_utf8_are_not_duplicates(spark):
    # Synthetic byte sequences that are not valid UTF-8.
    docs_df = spark.createDataFrame(
        [(1, b"a\xff"), (2, b"a\xfe"), (3, b"a\xff")], "doc_id long, text binary"
    )
    actual_df = exact_dedup.find_exact_duplicates(
        docs_df.withColumn("text", F.col("text").cast("string"))
    )
    assert sorted_rows(actual_df.select("doc_id", "keep_id")) == [
        (1, 3),
        (2, 2),
        (3, 3),
    ]


def test_keeps_one_row_per_text_and_preserves_columns(spark):
    rows = [
        (1, "a"),
        (2, "a", "en"),
        (2, "a", "de"),
        (2, "a", "en"),
        (2, "b"),
        (None, "b"),
        (None, "c"),
        (None, "c"),
        (3, None),
        (4, ""),
        (5, "A"),
        (6, "a "),
    ]
    docs_df = documents(spark, rows)
    deduplicated_df = exact_dedup.drop_exact_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert sorted_rows(
        deduplicated_df.select("doc_id", "text", "lang", "kept")
    ) == sorted_rows(
        (*row, "extra")
        for row in [
            (2, "a", "de"),
            (2, "b", None),
            (None, "c", None),
            (4, "", None),
            (5, "A", None),
            (6, "a ", None),
        ]
    )
    assert exact_dedup.find_exact_duplicates(docs_df).filter("kept").count() == 6
