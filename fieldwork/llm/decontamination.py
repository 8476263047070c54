"""Detect and remove benchmark contamination in training documents using only DataFrame functions.

The benchmark's word windows (n-grams) are broadcast as a hash set. Every document window is looked
up in a map-side join, and each match is verified word for word. Only matches are shuffled.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldwork.llm.corpus import (
    DOCUMENT_KEY,
    MAX_BROADCAST_BYTES,
    broadcast_if_small,
    text_digest,
    text_or_empty,
    exclude_documents,
)
from fieldwork.llm.expressions import (
    consecutive_spans,
    join_range,
    let,
    lower_ascii,
    find_all_matches,
)
from fieldwork.operators.joins import skew_safe_join
from fieldwork.session import materialize

BENCHMARK_OVERLAP_SQL = r"""
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS text_no, is_item, id,
           regexp_extract_all(
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents
          UNION ALL SELECT true, item_id, text FROM benchmark)),
sizes AS (SELECT text_no, is_item, id, len(words) AS n_words FROM texts),
widths AS (SELECT DISTINCT least(n_words, 10) AS width FROM sizes WHERE is_item AND n_words > 0),
places AS (
    SELECT text_no, start,
           list(word) OVER (PARTITION BY text_no ORDER BY start ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS ahead
    FROM (SELECT text_no, unnest(words) AS word, unnest(range(len(words))) AS start FROM texts)),
windows AS (
    SELECT text_no, is_item, id, width, start, array_to_string(ahead[1:width], ' ') AS phrase
    FROM places JOIN sizes USING (text_no) JOIN widths ON start + width <= n_words
    WHERE NOT is_item OR width = least(n_words, 10)),
hits AS (
    SELECT d.text_no, CAST(i.id AS VARCHAR) AS item, unnest(range(d.start, d.start + d.width)) AS word
    FROM windows d JOIN windows i USING (phrase) WHERE i.is_item AND NOT d.is_item)
SELECT any_value(id) AS doc_id, any_value(n_words) AS n_words, count(DISTINCT word) AS n_hit,
       count(DISTINCT item) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
       count(word) > 0 AS contaminated
FROM sizes LEFT JOIN hits USING (text_no) WHERE NOT is_item GROUP BY text_no
"""

WINDOW_WORDS = 10

# All non-alphanumeric ASCII characters are word separators.
_SEPARATORS = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"
_BYTES_PER_ELEMENT = 24


def normalised_words(text: Column) -> Column:
    """Split text into words, lowercasing ASCII letters only."""
    return find_all_matches(lower_ascii(text), f"[^{_SEPARATORS}]+")


def _with_word_hashes(df: DataFrame) -> DataFrame:
    return df.withColumn("hashes", F.transform("words", lambda word: F.xxhash64(word)))


def _slice_window(array_col: str) -> Column:
    return F.slice(array_col, F.col("start") + 1, F.col("width"))


def benchmark_windows(
    benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Return each distinct benchmark word ``window`` with its ``hash`` and the ``item_ids`` that contain it.

    Items shorter than ``window_words`` produce a single window. Items with no words produce none.
    """
    items = benchmark.select(
        "item_id", normalised_words(text_or_empty()).alias("words")
    )
    return (
        _with_word_hashes(items.filter(F.size("words") > 0))
        .withColumn("width", F.least(F.size("words"), F.lit(window_words)))
        .withColumn(
            "start", F.explode(F.sequence(F.lit(0), F.size("words") - F.col("width")))
        )
        .groupBy(
            F.xxhash64(_slice_window("hashes")).alias("hash"),
            _slice_window("words").alias("window"),
        )
        .agg(F.sort_array(F.collect_set("item_id")).alias("item_ids"))
    )


def _find_window_matches(
    docs: DataFrame, windows: DataFrame, widths: list[int], emit_markers: bool
) -> DataFrame:
    """Return verified matches against ``windows``, plus one marker per input row if ``emit_markers`` is set."""
    tokenized = docs.select(
        "doc_id", text_digest(), normalised_words(text_or_empty()).alias("words")
    )
    doc_windows = (
        _with_word_hashes(tokenized)
        .withColumn("width", F.explode(F.lit(widths)))
        .withColumn(
            "start",
            F.explode(
                F.sequence(
                    F.lit(0), F.greatest(F.size("words") - F.col("width"), F.lit(0))
                )
            ),
        )
    )
    # Use between() because == would add the words to the join key and copy them on every probe.
    words_match = _slice_window("words").between(F.col("window"), F.col("window"))
    joined = doc_windows.join(
        F.broadcast(windows),
        (F.xxhash64(_slice_window("hashes")) == F.col("hash")) & words_match,
        "left",
    )
    is_hit = F.col("hash").isNotNull()
    is_marker = (
        F.lit(emit_markers) & (F.col("start") == 0) & (F.col("width") == widths[0])
    )
    return joined.filter(is_hit | is_marker).select(
        *DOCUMENT_KEY,
        F.size("words").cast("long").alias("n_words"),
        is_marker.alias("is_marker"),
        F.when(is_hit, F.struct("start", F.size("window").alias("width"))).alias("hit"),
        "item_ids",
    )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Return benchmark overlap per row: ``n_words``, ``n_hit`` (matched words), their ``spans`` and ``item_ids``.

    Spans are zero-based, end-exclusive word offsets. If the estimated size of the benchmark windows
    exceeds ``max_broadcast_bytes``, they are broadcast in shards, with one document scan per shard.

    Null or empty text has no words or matches, and an empty benchmark matches nothing. Duplicate rows
    and rows with null IDs each produce a result. Item IDs are deduplicated. Items with a null ID still
    match but are omitted from ``item_ids``. Text length is unrestricted, other columns are ignored,
    and empty input returns no rows.
    """
    windows = materialize(benchmark_windows(benchmark, window_words))
    window_bytes = F.octet_length(
        F.concat_ws("", "window", F.col("item_ids").cast("array<string>"))
    )
    estimated_bytes, widths = windows.agg(
        F.sum(
            window_bytes + (F.size("window") + F.size("item_ids")) * _BYTES_PER_ELEMENT
        ),
        F.sort_array(F.collect_set(F.size("window"))),
    ).first()
    num_shards = math.ceil((estimated_bytes or 1) / max_broadcast_bytes)
    shard_matches = [
        materialize(
            _find_window_matches(
                docs,
                windows.filter(F.pmod("hash", num_shards) == shard),
                widths or [window_words],
                shard == 0,
            )
        )
        for shard in range(num_shards)
    ]
    hit_positions = F.transform(
        F.collect_set("hit"),
        lambda hit: F.sequence(hit.start, hit.start + hit.width - 1),
    )
    hits_by_text = (
        reduce(DataFrame.union, shard_matches)
        .filter(F.col("hit").isNotNull())
        .groupBy("text_sha256")
        .agg(
            F.sort_array(F.array_distinct(F.flatten(hit_positions))).alias("hit_words"),
            F.sort_array(F.array_distinct(F.flatten(F.collect_set("item_ids")))).alias(
                "item_ids"
            ),
        )
    )
    doc_rows = shard_matches[0].filter("is_marker").select(*DOCUMENT_KEY, "n_words")
    hit_words = F.coalesce("hit_words", F.array())
    return skew_safe_join(doc_rows, hits_by_text, ["text_sha256"]).select(
        *doc_rows.columns,
        F.size(hit_words).cast("long").alias("n_hit"),
        consecutive_spans(hit_words).alias("spans"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Drop rows in which ``find_contamination`` finds a match, preserving all columns."""
    return exclude_documents(
        docs,
        find_contamination(docs, benchmark, window_words).filter(F.col("n_hit") > 0),
    )


def _remove_spans(text: Column, spans: Column) -> Column:
    """Remove the words covered by ``spans``, along with their trailing separators."""

    def join_remaining_words(words: Column) -> Column:
        starts = F.concat(F.array(F.lit(0)), spans["end"])
        stops = F.concat(spans["start"], F.array(F.size(words)))
        return F.array_join(
            F.zip_with(
                starts, stops, lambda start, stop: join_range(words, start, stop)
            ),
            "",
        )

    leading_separators = F.regexp_extract(text, f"^[{_SEPARATORS}]*", 0)
    return F.concat(
        leading_separators,
        let(
            find_all_matches(text, f"[^{_SEPARATORS}]+[{_SEPARATORS}]*"),
            join_remaining_words,
        ),
    )


def remove_contaminated_spans(
    docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Remove the words matched by ``find_contamination`` from ``text``, preserving all rows and other columns."""
    contaminated = find_contamination(docs, benchmark, window_words).filter(
        F.col("n_hit") > 0
    )
    spans_by_doc = broadcast_if_small(
        materialize(contaminated.select(*DOCUMENT_KEY, "spans").distinct())
    )
    joined = skew_safe_join(
        docs.select("doc_id", text_digest(), F.struct("*").alias("row")),
        spans_by_doc,
        DOCUMENT_KEY,
        null_safe=True,
    )
    text, spans = F.col("row.text"), F.col("spans")
    cleaned_text = F.when(spans.isNull(), text).otherwise(_remove_spans(text, spans))
    return joined.select(
        F.col("row").withField("text", cleaned_text).alias("row")
    ).select("row.*")
