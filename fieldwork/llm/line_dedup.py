"""Deduplicate runs of lines using a suffix array over line IDs, keeping the first occurrence."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldwork.llm.corpus import DOCUMENT_KEY, text_digest, text_or_empty
from fieldwork.llm.expressions import consecutive_spans, index_range, let
from fieldwork.llm.suffix_array import find_repeated_prefixes, rank_distinct
from fieldwork.operators.joins import skew_safe_join

MIN_RUN_LINES = 1
LONG_LINE_WORDS = 50


def split_lines(text: Column) -> Column:
    """Split text into lines, attaching blank lines to the preceding line. Joining with newlines restores the text."""
    return F.split(text, r"\n(?=[^\S\n]*+\S)")


def _hash_lines(text: Column, run_lines: int, long_line_words: int) -> Column:
    """Hash each trimmed line. A long line is emitted ``run_lines`` times so that it counts as a full run."""

    def build_symbols(content: Column, line_index: Column) -> Column:
        is_long = content.rlike(rf"^(?:\S++\s++){{{long_line_words - 1}}}\S")
        weight = F.when(content == "", 0).when(is_long, run_lines).otherwise(1)
        return let(
            F.struct(
                F.unhex(F.substring(F.sha2(content, 256), 1, 32)).alias("digest"),
                weight.alias("weight"),
            ),
            lambda symbol: F.transform(
                index_range(F.lit(0), symbol.weight),
                lambda copy_index: symbol.withField(
                    "line", F.when(copy_index == 0, line_index)
                ),
            ),
        )

    def hash_line(line: Column, line_index: Column) -> Column:
        return let(
            F.btrim(line, F.lit(" \t\n\x0b\x0c\r")),
            lambda content: build_symbols(content, line_index),
        )

    return F.flatten(F.transform(split_lines(text), hash_line))


def _build_candidate_sequences(ranked_docs: DataFrame) -> DataFrame:
    """Build sequences of line IDs, splitting at unique lines because they cannot be part of a duplicate run."""
    symbols = ranked_docs.select(
        "document", F.posexplode("symbols").alias("position", "symbol")
    ).select("document", "position", "symbol.*")
    duplicate_hashes = (
        symbols.groupBy("digest", "weight")
        .count()
        .filter(F.col("count") > F.col("weight"))
    )
    candidates = skew_safe_join(
        symbols,
        rank_distinct(duplicate_hashes.select("digest"), "digest"),
        ["digest"],
        "inner",
    )
    segment_id = F.col("position") - F.row_number().over(
        Window.partitionBy("document").orderBy("position")
    )
    return candidates.select(
        F.struct("document", segment_id.alias("stretch")).alias("sequence"),
        "position",
        "line",
        "rank",
    )


def _find_lines_to_remove(
    docs: DataFrame, run_lines: int, long_line_words: int
) -> DataFrame:
    """Return the key of each document with lines to remove, and their indices in ``removed``."""
    hashed_docs = docs.select(
        "doc_id",
        text_digest(),
        _hash_lines(text_or_empty(), run_lines, long_line_words).alias("symbols"),
    )
    distinct_docs = hashed_docs.groupBy(
        F.struct(F.col("doc_id").isNull(), *DOCUMENT_KEY).alias("key")
    ).agg(F.first("symbols").alias("symbols"))
    ranked_docs = rank_distinct(distinct_docs, "key").withColumnRenamed(
        "rank", "document"
    )
    max_duplicate_end = F.max(F.col("position") + F.col("shared")).over(
        Window.partitionBy("sequence").orderBy("position")
    )
    return (
        find_repeated_prefixes(_build_candidate_sequences(ranked_docs), run_lines)
        .withColumn("copied_up_to", max_duplicate_end)
        .filter((F.col("position") < F.col("copied_up_to")) & F.col("line").isNotNull())
        .groupBy("sequence.document")
        .agg(F.sort_array(F.collect_list("line")).alias("removed"))
        .join(ranked_docs, "document")
        .select("key.doc_id", "key.text_sha256", "removed")
    )


def _apply_line_removals(
    docs: DataFrame, run_lines: int, long_line_words: int
) -> DataFrame:
    """Return each input ``row`` as a struct with its ``lines``, the ``removed`` indices and the cleaned ``text``."""
    keyed_docs = docs.select("doc_id", text_digest(), F.struct("*").alias("row"))
    with_removals = skew_safe_join(
        keyed_docs,
        _find_lines_to_remove(docs, run_lines, long_line_words),
        DOCUMENT_KEY,
        null_safe=True,
    ).withColumns(
        {
            "lines": split_lines(F.coalesce("row.text", F.lit(""))),
            "removed": F.coalesce("removed", F.array()),
        }
    )
    retained_indices = F.array_except(index_range(F.lit(0), F.size("lines")), "removed")
    cleaned_text = let(
        F.col("lines"),
        lambda lines: F.array_join(
            F.transform(retained_indices, lambda index: lines[index]), "\n"
        ),
    )
    return with_removals.withColumn(
        "text", F.when(F.size("removed") > 0, cleaned_text).otherwise(F.col("row.text"))
    )


def find_repeated_lines(
    docs: DataFrame,
    run_lines: int = MIN_RUN_LINES,
    long_line_words: int = LONG_LINE_WORDS,
) -> DataFrame:
    """Return doc_id, ``n_lines``, ``n_removed``, ``removed_runs`` and the deduplicated ``text`` per row.

    A run of lines is removed if it also starts at an earlier position. The default minimum run is one
    line, so single-line banners and footers are removed too. A larger ``run_lines`` preserves shorter runs
    unless they contain a line of at least ``long_line_words`` words. Positions are ordered by ID (nulls last),
    text hash and line index. Lines are trimmed before comparison. Blank lines neither count towards nor
    break a run, and are attached to the preceding line. Runs are zero-based, end-exclusive line ranges.

    Null, empty and blank texts are unchanged. Rows with the same ID and text are treated as one
    document and each receive its result. Text length is unrestricted, other columns are ignored, and
    empty input returns no rows. Text is shuffled once, to join it with the line indices to remove.
    """
    return _apply_line_removals(
        docs.select("doc_id", "text"), run_lines, long_line_words
    ).select(
        "doc_id",
        F.size(F.filter("lines", lambda line: line.rlike(r"\S")))
        .cast("long")
        .alias("n_lines"),
        F.size("removed").cast("long").alias("n_removed"),
        consecutive_spans(F.col("removed")).alias("removed_runs"),
        "text",
    )


def drop_repeated_lines(
    docs: DataFrame,
    run_lines: int = MIN_RUN_LINES,
    long_line_words: int = LONG_LINE_WORDS,
) -> DataFrame:
    """Remove the lines flagged by ``find_repeated_lines`` from ``text``, preserving all rows and other columns."""
    cleaned_docs = _apply_line_removals(docs, run_lines, long_line_words)
    return cleaned_docs.select(
        F.col("row").withField("text", F.col("text")).alias("row")
    ).select("row.*")
