"""Helpers for building small test corpora. All text in this directory is synthetic."""

from __future__ import annotations

import random
import string
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SCHEMAS = {
    "documents": pa.schema(
        {
            "doc_id": pa.int64(),
            "text": pa.string(),
            "lang": pa.string(),
            "source": pa.string(),
            "n_chars": pa.int64(),
        }
    ),
    "labels": pa.schema(
        {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()}
    ),
    "benchmark": pa.schema({"item_id": pa.int64(), "text": pa.string()}),
}

# Names that the operators use for intermediate and output columns.
CONFLICTING_COLUMN_NAMES = (
    "row",
    "kept",
    "score",
    "label",
    "words",
    "hash",
    "hashes",
    "count",
    "rows",
    "copies",
    "partition",
    "start",
    "text_sha256",
    "fingerprint",
    "component_id",
    "token_ids",
    "n_tokens",
    "spans",
    "held_out",
    "lines",
    "a.b",
)

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def lower_ascii(text: str | None) -> str:
    return (text or "").translate(_LOWER)


def generate_text(seed: int, num_words: int) -> str:
    """Generate sentences of synthetic words with a skewed frequency distribution."""
    rng = random.Random(seed)
    syllables = [
        "ta",
        "ne",
        "ri",
        "so",
        "mul",
        "ka",
        "ven",
        "do",
        "lé",
        "pi",
        "or",
        "ush",
    ]

    def generate_word() -> str:
        return "".join(rng.choices(syllables, range(12, 0, -1), k=rng.randint(1, 3)))

    return " ".join(
        generate_word() + rng.choices(["", ",", "."], [12, 1, 2])[0]
        for _ in range(num_words)
    )


def edge_case_documents() -> list[tuple]:
    """Return rows covering nulls in every column, blank and very long texts, duplicates, and one id with two texts."""
    shared_text = generate_text(1, 60)
    return [
        (1, None),
        (2, ""),
        (3, " \t\n\x0b\x0c\r"),
        (4, "One"),
        (5, "one"),
        (6, shared_text, "en", "a", 1),
        (6, shared_text, "en", "a", 1),
        (7, shared_text),
        (None, shared_text),
        (8, generate_text(2, 40)),
        (8, generate_text(3, 40)),
        (None, generate_text(4, 30)),
        (None, generate_text(4, 30)),
        (None, None),
        (9, "İstanbul ÉCOLE Straße K \U0001f600\U0001f600 中文 text\x00\x1c\x85end\n"),
        (10, "\n".join(generate_text(seed, 40) for seed in range(100, 1100))),
        (11, "z" * 50_000),
        (-(2**63), "..."),
        (2**63 - 1, "\n\n"),
        (12, generate_text(5, 20)),
        (12, generate_text(5, 20)),
    ]


def arrow_table(table_name: str, rows: list[tuple]) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(SCHEMAS[table_name].names, row)) for row in rows], SCHEMAS[table_name]
    )


def create_df(spark: SparkSession, table_name: str, rows: list[tuple]) -> DataFrame:
    """Create a three-partition DataFrame with a corpus table's schema. Omitted fields are null."""
    return spark.createDataFrame(arrow_table(table_name, rows)).repartition(3)


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a documents DataFrame with extra columns to test for column name conflicts."""
    return create_df(spark, "documents", rows).withColumns(
        {name: F.lit("extra") for name in CONFLICTING_COLUMN_NAMES}
    )


def write_corpus(data_dir: Path, **tables: list[tuple]) -> str:
    """Write all corpus tables with extra conflicting columns and return the directory. Omitted tables are empty."""
    for table_name in SCHEMAS:
        table = arrow_table(table_name, tables.get(table_name, []))
        for column_name in CONFLICTING_COLUMN_NAMES:
            table = table.append_column(
                column_name, pa.array(["extra"] * len(table), pa.string())
            )
        pq.write_table(table, data_dir / f"{table_name}.parquet")
    return str(data_dir)


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as conn:
        for table_name, schema in SCHEMAS.items():
            conn.read_parquet(f"{data_dir}/{table_name}.parquet").select(
                *schema.names
            ).create_view(table_name)
        return conn.sql(sql).to_arrow_table()


def sorted_rows(rows) -> list[tuple]:
    """Return the rows of an iterable or DataFrame as tuples in a deterministic order."""
    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows), key=repr
    )
