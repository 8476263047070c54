"""Convert raw documents to training tokens, with toxicity filtering, deduplication and decontamination.

Each stage reads the full output of the previous stage. Filters return the retained rows with all
columns unchanged. Null and empty texts count as duplicates of each other, so one of them reaches the
output, with no tokens. Duplicate rows are reduced to one, a null id is treated like any other id,
texts are never truncated, and empty input produces empty output.

Stages that run Python call ``limit_arrow_batch_size``. Its setting persists in the session but does
not affect the results.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from fieldwork.llm import bpe, decontamination, exact_dedup, simhash, toxicity
from fieldwork.llm.batches import limit_arrow_batch_size
from fieldwork.llm.corpus import read_corpus_table
from fieldwork.llm.queries import read_training_labels
from fieldwork.session import build_session, resolve_output_folder


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a nearest-neighbour vote over labelled examples."""
    limit_arrow_batch_size(spark)
    return toxicity.drop_toxic(
        docs, toxicity.fit_toxicity_model(docs, read_training_labels(spark, sf_dir))
    )


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by exact text, keeping the largest id."""
    return exact_dedup.drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates by SimHash fingerprint, keeping the smallest id in each cluster."""
    limit_arrow_batch_size(spark)
    return simhash.drop_near_duplicates(docs)


def remove_benchmark_overlap(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an n-gram from a benchmark item."""
    return decontamination.drop_contaminated(
        docs, read_corpus_table(spark, sf_dir, "benchmark")
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's BPE token ids, with digests of the ids and the decoded text."""
    limit_arrow_batch_size(spark)
    return bpe.encode_and_verify(docs, bpe.load_vocabulary())


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_copies),
    ("simhash_near_dedup", remove_near_copies),
    ("benchmark_decontamination", remove_benchmark_overlap),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the final output.

    Each stage's output is written as Parquet to ``<output_dir>/<stage>``, which must not exist yet, and
    read back for the next stage. ``output_dir`` defaults to a new directory under ``spark.checkpoint.dir``.
    """
    output_root = resolve_output_folder(spark, output_dir)
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{output_root}/{name}")
        docs = spark.read.parquet(f"{output_root}/{name}")
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "data_dir", help="the folder of documents, labels and benchmark"
    )
    parser.add_argument("output_dir", help="the folder that gets a table per stage")
    args = parser.parse_args()
    run(build_session(), args.data_dir, args.output_dir).drop("token_ids").show()


if __name__ == "__main__":
    main()
