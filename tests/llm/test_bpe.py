"""Tests for byte-level BPE, using tiktoken as the reference implementation."""

from __future__ import annotations

import hashlib
import itertools
import random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from fieldwork.llm import bpe, queries
from tests.helpers import get_sample_dir
from tests.llm.helpers import sorted_rows, edge_case_documents, write_corpus

EDGE_CASE_CHARS = " \n\t\x1c\x85\xa0\u1680\u2003\u3000 'sdlrve1é."
# Exclude unassigned code points because the two regex engines support different Unicode versions.
CHARACTERS = st.sampled_from(EDGE_CASE_CHARS) | st.characters(
    exclude_categories=["Cs", "Cn"]
)


def build_tiktoken_encoder(vocabulary):
    ranks = {token: rank for rank, token in enumerate(vocabulary.tokens.to_pylist())}
    return tiktoken.Encoding(
        "test", pat_str=vocabulary.pattern, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


@pytest.fixture(scope="module")
def vocabulary():
    return bpe.load_vocabulary()


@pytest.fixture(scope="module")
def expected_ids(vocabulary):
    return build_tiktoken_encoder(vocabulary)


def assert_round_trip(vocabulary, reference_encoder, texts):
    ids, lengths = vocabulary.encode(pa.array(texts, pa.string()))
    assert [part.tolist() for part in np.split(ids, np.cumsum(lengths)[:-1])] == list(
        map(reference_encoder, texts)
    )
    assert vocabulary.decode(ids, lengths).to_pylist() == [
        text.encode() for text in texts
    ]


def test_report_matches_tiktoken_on_sample_and_edge_cases(
    spark, tmp_path, expected_ids
):
    for data_dir in (
        get_sample_dir("sf0.01"),
        write_corpus(tmp_path, documents=edge_case_documents()),
    ):
        expected = []
        for row in pq.read_table(f"{data_dir}/documents.parquet").to_pylist():
            text = row["text"] or ""
            ids = np.array(expected_ids(text), "<u4")
            digests = (
                hashlib.sha256(content).hexdigest()
                for content in (ids.tobytes(), text.encode())
            )
            expected.append((row["doc_id"], len(ids), *digests))
        assert sorted_rows(queries.bpe_round_trip(spark, data_dir)) == sorted_rows(
            expected
        )


@settings(max_examples=150, deadline=None, derandomize=True)
@given(
    st.lists(st.text(CHARACTERS) | st.text(EDGE_CASE_CHARS, min_size=30), min_size=1)
)
def test_round_trips_arbitrary_text(vocabulary, expected_ids, texts):
    assert_round_trip(vocabulary, expected_ids, texts)


def test_round_trips_long_pieces_and_special_token_text(vocabulary, expected_ids):
    letters = "".join(random.Random(1).choices("etaoinsh", k=20_000))
    texts = [
        "a" * 200_001,
        " " * 5000 + "x",
        "=-" * 9000,
        letters,
        "7" * 3000,
        "<|endoftext|>",
    ]
    assert_round_trip(vocabulary, expected_ids, texts)


@pytest.mark.parametrize("seed", range(8))
def test_matches_tiktoken_when_merges_create_lower_ranked_pairs(seed):
    rng = random.Random(seed)
    multibyte_tokens = [
        bytes(token)
        for size in (2, 3, 4, 5)
        for token in itertools.product(b"ab", repeat=size)
    ]
    tokens = [bytes([byte]) for byte in range(256)] + rng.sample(multibyte_tokens, 40)
    vocabulary = bpe.Vocabulary({token: rank for rank, token in enumerate(tokens)})
    texts = [
        "".join(rng.choices("ab", [3, 1], k=rng.randint(1, 400))) for _ in range(60)
    ]
    assert_round_trip(vocabulary, build_tiktoken_encoder(vocabulary), texts)


def test_null_and_unknown_ids_decode_to_empty_bytes(spark, vocabulary, expected_ids):
    packed_ids = np.array([*expected_ids("hi"), 2**32 - 1], "<u4").tobytes()
    encoded_df = spark.createDataFrame(
        [(1, packed_ids, 0), (2, None, 0)], "doc_id long, token_ids binary, decoded int"
    )
    assert sorted_rows(
        bpe.decode_documents(encoded_df, vocabulary).select("doc_id", "decoded")
    ) == [(1, b"hi"), (2, b"")]


def test_encode_and_verify_uses_one_arrow_pass_and_matches_encode_then_decode(
    spark, vocabulary, capsys
):
    rows = [
        (1, "It's two  words"),
        (1, "It's two  words"),
        (None, "né à 東京"),
        (2, ""),
        (3, None),
    ]
    docs_df = spark.createDataFrame(rows, "doc_id long, text string")
    verified_df = bpe.encode_and_verify(docs_df, vocabulary)
    verified_df.explain()
    assert capsys.readouterr().out.count("MapInArrow") == 1
    expected_df = bpe.decode_documents(
        bpe.encode_documents(docs_df, vocabulary), vocabulary
    ).selectExpr(
        "doc_id",
        "n_tokens",
        "sha2(token_ids, 256) ids_sha256",
        "sha2(decoded, 256) decoded_sha256",
        "token_ids",
    )
    assert verified_df.schema == expected_df.schema
    assert sorted_rows(verified_df) == sorted_rows(expected_df)
