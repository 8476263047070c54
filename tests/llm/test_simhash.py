"""Tests for SimHash fingerprints and pigeonring search against brute-force references."""

from __future__ import annotations

import random
import re

import pyarrow.parquet as pq
import pytest
import xxhash

from fieldwork.llm import pigeonring, queries, simhash
from tests.helpers import get_sample_dir
from tests.llm.helpers import (
    sorted_rows,
    documents,
    lower_ascii,
    edge_case_documents,
    generate_text,
    write_corpus,
)


def reference_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", lower_ascii(text))
    shingles = (
        [" ".join(words[start : start + 4]) for start in range(max(len(words) - 3, 1))]
        if words
        else []
    )
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    bit_columns = zip(*(f"{value:064b}" for value in hashes))
    return int(
        "".join("01"[2 * column.count("1") > len(hashes)] for column in bit_columns)
        or "0",
        2,
    )


def reference_groups(fingerprints, max_distance):
    groups = []
    for value in set(fingerprints):
        matching_groups = [
            group
            for group in groups
            if any((value ^ other).bit_count() <= max_distance for other in group)
        ]
        groups = [group for group in groups if group not in matching_groups] + [
            frozenset({value}).union(*matching_groups)
        ]
    return groups


def flip_random_bits(rng, value, num_bits):
    return value ^ sum(1 << bit for bit in rng.sample(range(64), num_bits))


def test_report_matches_brute_force_on_sample_and_edge_cases(spark, tmp_path):
    for data_dir in (
        get_sample_dir("sf0.001"),
        write_corpus(tmp_path, documents=edge_case_documents()),
    ):
        rows = pq.read_table(f"{data_dir}/documents.parquet").to_pylist()
        fingerprints = [
            (row["doc_id"], reference_fingerprint(row["text"])) for row in rows
        ]
        expected = []
        for group in reference_groups([value for _, value in fingerprints], 4):
            members = [
                (doc_id, value) for doc_id, value in fingerprints if value in group
            ]
            min_doc_id = min(
                (doc_id for doc_id, _ in members if doc_id is not None), default=None
            )
            expected += [
                (doc_id, f"{value:016x}", min_doc_id) for doc_id, value in members
            ]
        assert sorted_rows(queries.near_duplicates(spark, data_dir)) == sorted_rows(
            expected
        )


@pytest.mark.parametrize("max_distance", [0, 1, 3, 4])
def test_near_duplicate_pairs_share_key_with_chain_within_budget(max_distance):
    ring = pigeonring.Ring(max_distance)
    rng = random.Random(1)
    chain_lengths = range(1, ring.segments + 1)
    chains = [
        (ring.chain_masks(chain_length).tolist(), ring.budget(chain_length))
        for chain_length in chain_lengths
    ]
    for chain_length in chain_lengths:
        key_masks = list(ring.key_masks(chain_length))
        for diff_bits in (flip_random_bits(rng, 0, max_distance) for _ in range(1000)):
            starts = {start for start, mask in key_masks if not diff_bits & mask}
            assert any(
                all(
                    (diff_bits & masks[start]).bit_count() <= budget
                    for masks, budget in chains
                )
                for start in starts
            )


@pytest.mark.parametrize("key_links, block_rows", [(1, 512), (1, 8), (3, 16)])
def test_groups_are_independent_of_key_length_and_skewed_bucket_splitting(
    spark, key_links, block_rows
):
    rng = random.Random(key_links)
    centre = rng.getrandbits(64)
    chain = [rng.getrandbits(64)]
    for _ in range(150):
        chain.append(flip_random_bits(rng, chain[-1], rng.choice([3, 4, 4, 4, 5])))
    fingerprints = {
        *chain,
        *(flip_random_bits(rng, centre, rng.randint(2, 5)) for _ in range(400)),
    }
    fingerprints |= {rng.getrandbits(22) for _ in range(150)}
    signed_df = spark.createDataFrame(
        [(value - (value >> 63 << 64),) for value in fingerprints], "fingerprint long"
    )

    components = {}
    for value, component in pigeonring.hamming_components(
        signed_df, 4, key_links, block_rows
    ).collect():
        components.setdefault(component, set()).add(value % 2**64)
    assert set(map(frozenset, components.values())) == {
        group for group in reference_groups(fingerprints, 4) if len(group) > 1
    }


def test_keeps_one_row_per_near_duplicate_group(spark):
    text = generate_text(1, 3000)
    other_text = generate_text(2, 50)
    near_duplicates = [
        (5, text),
        (3, text + " more"),
        (3, text + " more"),
        (None, text.upper().replace("É", "é")),
    ]
    docs_df = documents(
        spark,
        [
            *near_duplicates,
            (3, other_text),
            (8, None),
            (9, " "),
            (None, "alone"),
            (None, "Alone"),
        ],
    )
    deduplicated_df = simhash.drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert sorted_rows(
        (row.doc_id, lower_ascii(row.text)) for row in deduplicated_df.collect()
    ) == sorted_rows([(3, text + " more"), (3, other_text), (8, ""), (None, "alone")])
