"""Tests for reading and writing directories of many small files, using synthetic data."""

from __future__ import annotations

import gzip

import pytest

from fieldwork.sources import sheet_exports
from fieldwork.sources.text_files import write_text_files
from tests.helpers import collect_sorted_rows, settings


def test_small_files_are_packed_into_few_tasks(spark, tmp_path):
    lines = spark.range(5000).selectExpr(
        "concat(id, '.csv') AS name", "1 AS position", "concat(id, ',x') AS text"
    )
    write_text_files(lines, str(tmp_path))

    sc = spark.sparkContext
    sc.setLocalProperty("spark.jobGroup.id", "small sheets")
    try:
        with settings(spark, {"spark.sql.files.openCostInBytes": "4m"}):
            records = sheet_exports.read_sheets(spark, str(tmp_path)).records.collect()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert sorted(map(tuple, records)) == sorted(
        (f"{n}.csv", 1, [str(n), "x"]) for n in range(5000)
    )
    tracker = sc.statusTracker()
    stages = (
        stage
        for job in tracker.getJobIdsForGroup("small sheets")
        for stage in tracker.getJobInfo(job).stageIds
    )
    assert (
        max(stage.numTasks for stage in map(tracker.getStageInfo, stages) if stage)
        <= 2 * sc.defaultParallelism
    )


@pytest.mark.parametrize("small_file_bytes", [0, 8, 1000])
def test_parsing_is_independent_of_small_file_threshold(
    spark, tmp_path, monkeypatch, small_file_bytes
):
    # Some of these are deliberately corrupted.
    contents = {
        "marked.csv": '\ufeffé,"b\n\nc"\r\n\r\nd'.encode(),
        "a [1] {x,y} 5%+*.csv": b"e,f\n",
        "blank.csv": b"\n",
        "empty.csv": b"",
        "only mark.csv": "\ufeff".encode(),
        "latin.csv": b"caf\xe9\n",
        "cut.csv": b'g\n"h\n',
        "packed.csv.gz": gzip.compress(b"i\n"),
    }
    for name, content in contents.items():
        (tmp_path / name).write_bytes(content)
    monkeypatch.setattr(sheet_exports, "SMALL_FILE_BYTES", small_file_bytes)

    sheets = sheet_exports.read_sheets(spark, str(tmp_path))
    assert sorted(map(tuple, sheets.records.collect())) == [
        ("a [1] {x,y} 5%+*.csv", 1, ["e", "f"]),
        ("blank.csv", 1, [""]),
        ("latin.csv", 1, ["caf\ufffd"]),
        ("marked.csv", 1, ["é", "b\n\nc"]),
        ("marked.csv", 2, [""]),
        ("marked.csv", 3, ["d"]),
        ("packed.csv.gz", 1, ["i"]),
    ]
    assert collect_sorted_rows(sheets.set_aside.select("location", "fault")) == [
        ("cut.csv", "Record 2 is not valid CSV.")
    ]
