"""Tests for the corpus pipeline and behaviour shared by all reports."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

import corpus_pipeline
from fieldwork.llm import __main__ as command_line
from fieldwork.llm import bpe, queries
from tests.llm.helpers import (
    sorted_rows,
    edge_case_documents,
    generate_text,
    write_corpus,
)


def test_each_stage_removes_only_expected_rows(spark, tmp_path, output_dir):
    long_text = generate_text(7000, 3000)
    benchmark_text = generate_text(7001, 15)
    clean_rows = [
        (n, generate_text(5000 + n, 80), "en", "web", 1) for n in range(100, 400)
    ]
    # The insult is made up for the test.
    toxic_rows = [
        (n, generate_text(5000 + n, 80) + " grobnik") for n in range(400, 440)
    ]
    duplicate_and_contaminated_rows = [
        (500, long_text),
        (501, long_text),
        (502, long_text + " more"),
        (503, f"{generate_text(7002, 50)} {benchmark_text.title()}"),
    ]
    labels = [(n, None, int(n >= 400)) for n in range(100, 430)]
    data_dir = write_corpus(
        tmp_path,
        documents=clean_rows
        + toxic_rows
        + duplicate_and_contaminated_rows
        + edge_case_documents(),
        labels=labels,
        benchmark=[(1, benchmark_text)],
    )

    tokens_df = corpus_pipeline.run(spark, data_dir, output_dir)
    input_df, removed_ids_by_stage = (
        spark.read.parquet(f"{data_dir}/documents.parquet"),
        [],
    )
    for name, _ in corpus_pipeline.STAGES[:-1]:
        output_df = spark.read.parquet(f"{output_dir}/{name}")
        assert output_df.schema == input_df.schema
        removed_rows = sorted_rows(input_df)
        for row in sorted_rows(output_df):
            removed_rows.remove(row)
        removed_ids_by_stage.append(
            sorted((row[0] for row in removed_rows), key=lambda doc_id: doc_id or 0)
        )
        input_df = output_df
    assert removed_ids_by_stage == [
        list(range(400, 440)),
        [None, None, None, 1, 6, 6, 12, 500],
        [3, 5, 502, 2**63 - 1],
        [503],
    ]
    decoded_df = bpe.decode_documents(tokens_df, bpe.load_vocabulary()).select(
        "doc_id", "decoded"
    )
    assert sorted_rows(decoded_df) == sorted_rows(
        (row.doc_id, row.text.encode()) for row in input_df.collect()
    )


def test_empty_tables_give_empty_results(spark, tmp_path):
    data_dir = write_corpus(tmp_path)
    with ThreadPoolExecutor(4) as pool:
        counts = pool.map(
            lambda report: len(report(spark, data_dir).collect()),
            [corpus_pipeline.run, *queries.REPORTS],
        )
    assert set(counts) == {0}


@pytest.mark.parametrize(
    "report", [queries.exact_duplicates, queries.benchmark_overlap]
)
def test_plans_have_no_python_udfs_or_cross_joins(spark, tmp_path, monkeypatch, report):
    df_class, captured_dfs = type(spark.range(0)), []
    original_checkpoint = df_class.checkpoint
    monkeypatch.setattr(
        df_class,
        "checkpoint",
        lambda df: captured_dfs.append(df) or original_checkpoint(df),
    )
    captured_dfs.append(
        report(
            spark, write_corpus(tmp_path, documents=[(1, "a b")], benchmark=[(1, "b")])
        )
    )
    plans = "".join(
        df._jdf.queryExecution().executedPlan().toString() for df in captured_dfs
    )
    assert not any(
        operator in plans
        for operator in ("Python", "Pandas", "Arrow", "Cartesian", "NestedLoop")
    )


def test_report_runs_from_cli(spark, tmp_path, output_dir, monkeypatch):
    monkeypatch.setattr(command_line, "build_session", lambda: spark)
    data_dir = write_corpus(
        tmp_path, documents=[(1, "Released under the MIT License.")]
    )
    command_line.main(["licence_notices", data_dir, "--output", output_dir])
    assert sorted_rows(spark.read.parquet(output_dir)) == [
        (1, "MIT", "permissive", "MIT:0:0", "MIT@0")
    ]
