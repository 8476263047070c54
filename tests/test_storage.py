"""Tests for snapshots, logs, outboxes and upserts."""

from __future__ import annotations

from pathlib import Path
from unittest import mock

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from fieldwork.session import materialize, get_shared_folder
from fieldwork.sources import published
from fieldwork.sources.keyed import TOMBSTONE_COLUMN, KeyedTable
from tests.helpers import collect_sorted_rows


def test_failed_write_preserves_previous_snapshot(spark, output_dir):
    published.publish_snapshot(spark.range(2), output_dir, "first")
    failing_df = spark.range(0, 8, 1, 2).filter(
        F.assert_true(F.col("id") < 7, "lost task").isNull()
    )
    with pytest.raises(Exception, match="lost task"):
        published.publish_snapshot(failing_df, output_dir, "second")
    assert collect_sorted_rows(published.read_published(spark, output_dir)) == [
        (0,),
        (1,),
    ]

    published.publish_snapshot(spark.range(5, 6), output_dir, "second")
    published.publish_snapshot(spark.range(9), output_dir, "first")
    assert collect_sorted_rows(published.read_published(spark, output_dir)) == [(5,)]


def test_missing_table_reads_as_empty_only_with_schema(spark, output_dir):
    assert published.read_published(spark, output_dir, "id bigint").collect() == []
    with pytest.raises(FileNotFoundError):
        published.read_published(spark, output_dir)


def test_log_merges_schemas_by_name_and_preserves_file_layout(spark, output_dir):
    initial_df = spark.createDataFrame(
        [("b", 2), ("a", 9), ("b", 1)], "error string, day int"
    )
    evolved_df = spark.createDataFrame(
        [("", 3, "c")], "email string, day int, error string"
    )
    first_commit = published.append_log(initial_df, output_dir, "error", "day", "one")
    for batch, label in (
        (initial_df, "one"),
        (initial_df.limit(0), "empty"),
        (evolved_df, "three"),
    ):
        published.append_log(batch, output_dir, "error", "day", label)

    assert collect_sorted_rows(published.read_published(spark, output_dir)) == [
        ("a", 9, None),
        ("b", 1, None),
        ("b", 2, None),
        ("c", 3, ""),
    ]
    (file,) = Path(first_commit.path).glob("*.parquet")
    assert pq.ParquetFile(file).read()["day"].to_pylist() == [9, 1, 2]
    assert spark.read.parquet(output_dir).count() == 4


def test_outbox_deduplicates_messages(spark, output_dir):
    for messages in ([("a", "b", 1)], [("a", "b", 2), ("ab", "", 2), ("ab", None, 2)]):
        batch = spark.createDataFrame(messages, "x string, y string, attempt int")
        published.write_outbox(batch, output_dir, ["x", "y"], "run")
    outbox = published.read_published(spark, output_dir).drop("message_id")
    assert collect_sorted_rows(outbox) == [
        ("a", "b", 1),
        ("ab", None, 2),
        ("ab", "", 2),
    ]


def test_compaction_preserves_upserts_and_deletes(spark, output_dir):
    table = KeyedTable(
        spark, output_dir, ("key",), "key string, value int", merge_width=3
    )
    batches = [
        [("a", 9, False), ("b", 1, False), (None, 1, False)],
        [("a", 2, False), ("b", 1, True)],
        [(None, None, False)],
        [("b", 0, False), ("a", 2, True)],
    ]
    expected = {}
    for batch_id, rows in enumerate(batches):
        changes = spark.createDataFrame(
            rows, f"{table.schema}, {TOMBSTONE_COLUMN} boolean"
        )
        table.upsert(changes, f"step-{batch_id}")
        table.upsert(changes, "step-0")
        expected |= {key: (value, deleted) for key, value, deleted in rows}
        assert dict(collect_sorted_rows(table.read())) == {
            k: v for k, (v, deleted) in expected.items() if not deleted
        }

    assert len(published.list_live_commits(spark, output_dir)) == 2
    assert table.changes("step-2").count() == 1
    assert collect_sorted_rows(
        table.read(spark.createDataFrame([(None,), ("a",)], "key string"))
    ) == [(None, None)]


def test_key_lookup_prunes_files_in_large_table(spark, output_dir, monkeypatch):
    monkeypatch.setattr(published, "ROWS_PER_MERGED_FILE", 1000)
    monkeypatch.setattr(published, "MAX_UNSORTED_BYTES", 100_000)
    table = KeyedTable(
        spark, output_dir, ("hub", "email"), "hub string, email string, value bigint"
    )
    members = spark.range(60_000).selectExpr(
        "if(id % 3 = 0, 'hot', string(id % 100)) AS hub",
        "md5(string(id)) AS email",
        "id AS value",
    )
    for predicate in ("true", "value = 7"):
        table.upsert(members.filter(predicate))

    expected = members.filter("value IN (7, 30, 59999)")
    actual = table.read(matching=expected.select("hub", "email"))
    assert collect_sorted_rows(actual) == collect_sorted_rows(expected)
    assert len(table.read().inputFiles()) > 60 and len(actual.inputFiles()) <= 3 + 1


def test_live_commit_and_listing_counts_stay_low_over_many_batches(
    spark, output_dir, monkeypatch
):
    monkeypatch.setattr(published, "WRITES_PER_PAGE", 4)
    for batch_id in range(20):
        published.append_rows(
            spark.range(batch_id, batch_id + 1, 1, 1), output_dir, f"batch-{batch_id}"
        )
        published.compact(spark, output_dir, ["id"], width=3)
    # 20 is 202 in base 3, so compaction leaves two tier-2 commits and two tier-0 commits.
    assert [
        commit.tier for commit in published.list_live_commits(spark, output_dir)
    ] == [2, 2, 0, 0]
    assert collect_sorted_rows(published.read_published(spark, output_dir)) == [
        (batch_id,) for batch_id in range(20)
    ]
    assert (
        len(published.list_commits(spark, output_dir))
        == spark.read.parquet(output_dir).count()
        == 20
    )

    with mock.patch.object(published, "_page", wraps=published._page) as page_spy:
        assert (
            published.find_commit(spark, output_dir, "batch-20") is None
            and page_spy.call_count == 0
        )
        assert (
            published.find_commit(spark, output_dir, "batch-19")
            and page_spy.call_count == 1
        )
    assert published.find_commit(spark, output_dir, "batch-0").number == 1


def test_outbox_deduplicates_messages_after_compaction(spark, output_dir):
    for key in [*range(published.MERGE_WIDTH), 3, 99]:
        published.write_outbox(
            spark.range(key, key + 1, 1, 1), output_dir, ["id"], "run"
        )
    assert len(published.list_live_commits(spark, output_dir)) == 3
    assert (
        published.read_published(spark, output_dir).count() == published.MERGE_WIDTH + 1
    )


def test_materialize_writes_to_checkpoint_dir(spark):
    shared_dir = Path(get_shared_folder(spark).removeprefix("file:"))
    existing = set(shared_dir.glob("rdd-*"))
    materialized_df = materialize(spark.range(3))
    assert set(shared_dir.glob("rdd-*")) - existing and materialized_df.count() == 3


def mock_cluster_session(
    master: str, configured_dir: str | None, active_dir: str | None
):
    session = mock.Mock()
    session.conf.get.return_value = configured_dir
    session.sparkContext.getCheckpointDir.return_value = active_dir
    session.sparkContext.master = master
    return session


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(mock_cluster_session(master, None, None))


@pytest.mark.parametrize(
    ("in_use", "switches"), [(None, 1), ("file:/tmp/x", 1), ("hdfs://nn/shared/app", 0)]
)
def test_configured_checkpoint_dir_takes_precedence(in_use, switches):
    session = mock_cluster_session("yarn", "hdfs:///shared/", in_use)
    get_shared_folder(session)
    assert (
        session.sparkContext.setCheckpointDir.mock_calls
        == [mock.call("hdfs:///shared/")] * switches
    )
