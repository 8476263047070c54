"""Report queries that run each operator on a data directory with default settings and flatten the output."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldwork.llm import (
    bpe,
    decontamination,
    exact_dedup,
    language_model,
    licences,
    line_dedup,
    quality,
    secret_scan,
    simhash,
    toxicity,
    unigram,
)
from fieldwork.llm.corpus import is_held_out, read_corpus_table
from fieldwork.operators.joins import skew_safe_join

# The classifiers hold out one document in three, and the language models one in five.
LABEL_FOLDS = 3
TEXT_FOLDS = 5


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents")


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labels table, excluding held-out documents."""
    return read_corpus_table(spark, data_dir, "labels").filter(
        ~is_held_out(LABEL_FOLDS)
    )


def _prediction_columns(threshold: float) -> list[Column | str]:
    predicted = (F.col("score") >= threshold).cast("int")
    return [
        "doc_id",
        is_held_out(LABEL_FOLDS).alias("held_out"),
        "score",
        predicted.alias("predicted"),
    ]


def _format_struct_array(array_col: Column | str, *fields: str) -> Column:
    """Format an array of structs as a string, separating fields with colons and structs with commas."""
    return F.array_join(
        F.transform(
            array_col, lambda item: F.concat_ws(":", *(item[field] for field in fields))
        ),
        ",",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of good quality, using ``n_chars`` as the only metadata feature."""
    docs = _read_documents(spark, data_dir)
    model = quality.fit_quality_model(
        docs, read_training_labels(spark, data_dir), metadata=["n_chars"]
    )
    return quality.score_quality(docs, model).select(*_prediction_columns(0.5))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability, most indicative terms, and neighbour ids and labels."""
    docs = _read_documents(spark, data_dir)
    model = toxicity.fit_toxicity_model(docs, read_training_labels(spark, data_dir))
    return toxicity.score_toxicity(docs, model).select(
        *_prediction_columns(toxicity.TOXICITY_THRESHOLD),
        F.array_join("terms", ",").alias("terms"),
        _format_struct_array("neighbours", "doc_id", "toxic").alias("neighbours"),
    )


def language_model_scores(
    spark: SparkSession, data_dir: str, rank_file: str | None = None
) -> DataFrame:
    """Return each document's log10 probability under the attention model and the unigram baseline."""
    docs = _read_documents(spark, data_dir)
    vocabulary = bpe.load_vocabulary(rank_file)
    held_out = is_held_out(TEXT_FOLDS)
    baseline = unigram.fit_unigram_model(docs.filter(~held_out))
    encoded = language_model.encode_subwords(docs, vocabulary)
    model = language_model.fit_language_model(encoded.filter(~held_out), vocabulary)
    scores_by_text = (
        language_model.score_subwords(encoded, model)
        .groupBy("text_sha256")
        .agg(F.max("score").alias("score"), F.max("n_subwords").alias("n_subwords"))
    )
    return skew_safe_join(
        unigram.score_unigrams(docs, baseline), scores_by_text, ["text_sha256"]
    ).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(baseline.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "n_subwords",
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, rank_file: str | None = None
) -> DataFrame:
    """Return each document's token count and the digests of its token ids and decoded bytes."""
    return bpe.encode_and_verify(
        _read_documents(spark, data_dir), bpe.load_vocabulary(rank_file)
    ).drop("token_ids")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate cluster."""
    return simhash.find_near_duplicates(_read_documents(spark, data_dir)).select(
        "doc_id",
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group. The largest id in each group is the one to keep."""
    return exact_dedup.find_exact_duplicates(_read_documents(spark, data_dir)).drop(
        "n_chunks"
    )


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text without runs of lines seen earlier in the corpus, plus the removed ranges."""
    deduplicated = line_dedup.find_repeated_lines(_read_documents(spark, data_dir))
    return deduplicated.withColumn(
        "removed_runs", _format_struct_array("removed_runs", "start", "end")
    )


def licence_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licences, their most restrictive category, and the matching sentences."""
    return licences.scan_licences(_read_documents(spark, data_dir)).withColumns(
        {
            "licences": F.array_join("licences", ","),
            "notices": _format_struct_array(
                "notices", "licence", "first_sentence", "last_sentence"
            ),
            "sentence_ids": F.array_join("sentence_ids", ","),
        }
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret counts per base pattern, a digest of those matches, and all finding spans."""
    base_findings = F.filter(
        "findings", lambda finding: finding.kind.isin(*secret_scan.BASE_KINDS)
    )

    def count_findings(kind: str) -> Column:
        return (
            F.size(F.filter("findings", lambda finding: finding.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    return secret_scan.scan_secrets(_read_documents(spark, data_dir)).select(
        "doc_id",
        *map(count_findings, secret_scan.BASE_KINDS),
        F.sha2(_format_struct_array(base_findings, "kind", "start", "end"), 256).alias(
            "base_sha256"
        ),
        _format_struct_array("findings", "kind", "start", "end").alias("spans"),
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many of each document's words are covered by benchmark 10-grams, and which items match."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    item_ids_csv = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    return decontamination.find_contamination(
        _read_documents(spark, data_dir), benchmark
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


REPORTS = (
    quality_scores,
    toxicity_scores,
    language_model_scores,
    bpe_round_trip,
    near_duplicates,
    exact_duplicates,
    repeated_lines,
    licence_notices,
    secret_spans,
    benchmark_overlap,
)
