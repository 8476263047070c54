"""Tests for the size limit on Arrow batches that pipeline stages send to Python workers."""

from __future__ import annotations

import pyarrow as pa
import pytest

import corpus_pipeline
from fieldwork.llm.batches import (
    BATCH_BYTES,
    BATCH_BYTES_SETTING,
    limit_arrow_batch_size,
)


@pytest.fixture
def session(spark):
    return spark.newSession()


def test_limits_arrow_batch_size_without_truncating_long_texts(session, tmp_path):
    def get_text_lengths(batches):
        for batch in batches:
            yield pa.record_batch(
                {"lengths": [list(map(len, batch["text"].to_pylist()))]}
            )

    docs_df = session.range(0, 201, 1, 1).selectExpr(
        "id doc_id", "repeat('word ', if(id < 200, 20000, 1000000)) text"
    )
    corpus_pipeline.encode_tokens(session, docs_df, str(tmp_path))
    lengths_by_batch = [
        row.lengths
        for row in docs_df.mapInArrow(get_text_lengths, "lengths array<long>").collect()
    ]
    assert sum(lengths_by_batch, []) == [100_000] * 200 + [5_000_000]
    assert all(sum(lengths[:-1]) <= BATCH_BYTES for lengths in lengths_by_batch)


def test_preserves_explicitly_configured_batch_size_limit(session):
    session.conf.set(BATCH_BYTES_SETTING, "32m")
    limit_arrow_batch_size(session)
    assert session.conf.get(BATCH_BYTES_SETTING) == "32m"
