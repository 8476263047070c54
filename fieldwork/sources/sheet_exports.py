"""Read and write directories of CSV sheet exports, where each file has its own schema.

Spark's CSV source is unsuitable: it applies one schema to all files, drops blank records, and
cannot split files in multiline mode. Instead, files are read as lines, with large files split
across tasks, and records are reassembled by counting quotes.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldwork.functions.text import blank_to_null
from fieldwork.operators.joins import skew_safe_join
from fieldwork.session import materialize, get_shuffle_partitions
from fieldwork.sources.files import exists
from fieldwork.sources.published import publish_and_read, read_published
from fieldwork.sources.text_files import write_text_files

# Possible load outcomes for a registered file.
LOADED = "loaded"
ABSENT = "absent"
UNREADABLE = "unreadable"

_REGISTRY_DIR = "_registry"

# CSV files up to this size are read whole, without splitting.
SMALL_FILE_BYTES = 1024**2

# Matches a comma followed by a quoted or unquoted RFC 4180 field.
_CSV_FIELD_PATTERN = r',("[^"]*+(?:""[^"]*+)*+"|[^,"]*+)'


class SheetReadResult(NamedTuple):
    """Parsed ``records`` from readable files, and ``files`` with each file's ``outcome`` and any error in ``fault``."""

    records: DataFrame
    files: DataFrame

    @property
    def readable(self) -> DataFrame:
        return self.files.filter(F.col("outcome") == LOADED)

    @property
    def set_aside(self) -> DataFrame:
        return self.files.filter(F.col("outcome") != LOADED)


def sheet_location(sheet_keys: Sequence[str]) -> Column:
    """Build a sheet's file name by hashing its key columns, since titles may not be valid file names."""
    return F.concat(F.sha2(F.to_json(F.struct(*sheet_keys)), 256), F.lit(".csv")).alias(
        "location"
    )


def write_sheets(df: DataFrame, sheet_keys: Sequence[str], folder: str) -> DataFrame:
    """Export each sheet's ``cells`` as one UTF-8 CSV file, ordered by ``row_seq``, to a new directory.

    Rows are padded to the length of the sheet's widest row. A registry of each sheet's ``location``
    and ``last_row`` is then written alongside the files and returned.
    """
    if exists(df.sparkSession, folder):
        raise FileExistsError(f"{folder} exists already.")
    sheet_sizes = materialize(
        df.groupBy(*sheet_keys).agg(
            sheet_location(sheet_keys),
            F.max(F.size("cells")).alias("width"),
            F.max("row_seq").alias("last_row"),
        )
    )
    padded = F.concat(
        "cells", F.array_repeat(F.lit(""), F.col("width") - F.size("cells"))
    )
    escaped = F.transform(padded, lambda cell: F.replace(cell, F.lit('"'), F.lit('""')))
    record = F.concat(F.lit('"'), F.array_join(escaped, '","', ""), F.lit('"\r\n'))
    lines = skew_safe_join(df, sheet_sizes, sheet_keys).select(
        "location", "row_seq", record
    )
    write_text_files(lines.toDF("name", "position", "text"), folder)
    return publish_and_read(sheet_sizes.drop("width"), f"{folder}/{_REGISTRY_DIR}")


def _file_block_columns() -> list[Column]:
    """Return columns for a row's source file name (``location``) and input split (``block``)."""
    file_name = F.url_decode(
        F.replace(F.col("_metadata.file_name"), F.lit("+"), F.lit("%2B"))
    )
    return [
        file_name.alias("location"),
        F.struct("_metadata.file_path", "_metadata.file_block_start").alias("block"),
    ]


def _read_text_lines(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read lines with the text reader, which supports large and compressed files."""
    escaped_paths = [re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path) for path in paths]
    return spark.read.text(escaped_paths, lineSep="\n").select(
        *_file_block_columns(),
        F.monotonically_increasing_id().alias("line_no"),
        F.col("value").alias("line"),
    )


def _split_binary_file_lines(files: DataFrame) -> DataFrame:
    """Split small binary files into lines like ``_read_text_lines``, avoiding the text reader's per-file overhead."""
    num_partitions = max(
        get_shuffle_partitions(files),
        files.sparkSession.sparkContext.defaultParallelism,
    )
    # Match the text reader: preserve raw bytes by decoding as Latin-1, and strip the byte order mark.
    text = F.regexp_replace(F.decode("content", "ISO-8859-1"), r"\A\xEF\xBB\xBF", "")
    lines = F.regexp_extract_all(text, F.lit(r"(?!\z)([^\n]*+)\n?"))
    return (
        files.select(*_file_block_columns(), "content")
        # Otherwise Spark starts a task, with its own shuffle files, for every few dozen input files.
        .coalesce(num_partitions)
        .select("location", "block", F.posexplode(lines).alias("line_no", "line"))
        .withColumn("line", F.encode("line", "ISO-8859-1").cast("string"))
    )


def _read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read the lines of all files in ``folder``, each with its source block and quote count."""
    if exists(spark, folder):
        files = spark.read.format("binaryFile").load(folder)
        is_small_csv = (F.col("_metadata.file_size") <= SMALL_FILE_BYTES) & F.col(
            "_metadata.file_name"
        ).ilike("%.csv")
        text_reader_paths = [
            file.path for file in files.filter(~is_small_csv).select("path").collect()
        ]
        lines = _read_text_lines(spark, text_reader_paths).union(
            _split_binary_file_lines(files.filter(is_small_csv))
        )
    else:
        lines = _read_text_lines(spark, [])
    quote_count = F.octet_length("line") - F.octet_length(F.replace("line", F.lit('"')))
    # Shuffle whole lines first so that downstream branches reuse the exchange and scan the files only once.
    return lines.repartition("location", "block").withColumn("quotes", quote_count)


def _with_record_numbers(lines: DataFrame) -> DataFrame:
    """Add ``row_seq``. A line ``starts`` a record if it is preceded by an even number of quotes.

    A block may begin inside or outside a quoted cell, so its records are counted for both cases.
    Running totals over the preceding blocks then determine which count applies and its offset.
    """
    block_window = Window.partitionBy("location", "block").orderBy("line_no")
    running_window = block_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    lines_with_counts = lines.withColumn(
        "even", (F.sum("quotes").over(running_window) - F.col("quotes")) % 2 == 0
    ).withColumns(
        {
            "if_outside": F.count_if("even").over(running_window),
            "if_inside": F.count_if(~F.col("even")).over(running_window),
        }
    )

    preceding_window = (
        Window.partitionBy("location")
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    record_count = F.when(F.col("inside"), F.col("if_inside")).otherwise(
        F.col("if_outside")
    )
    block_offsets = (
        lines_with_counts.groupBy("location", "block")
        .agg(
            F.sum("quotes").alias("quotes"),
            *(F.max(name).alias(name) for name in ("if_outside", "if_inside")),
        )
        .withColumn(
            "inside", F.zeroifnull(F.sum("quotes").over(preceding_window)) % 2 == 1
        )
        .select(
            "location",
            "block",
            "inside",
            F.sum(record_count).over(preceding_window).alias("records_before"),
        )
    )
    return lines_with_counts.join(block_offsets, ["location", "block"]).select(
        "location",
        "block.file_block_start",
        "line_no",
        "line",
        "quotes",
        (F.zeroifnull("records_before") + record_count).alias("row_seq"),
        (F.col("even") != F.col("inside")).alias("starts"),
    )


def _split_csv_fields(record: Column) -> Column:
    return F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(_CSV_FIELD_PATTERN))


def _validate_files(lines: DataFrame) -> DataFrame:
    """Return each file's ``outcome`` and ``fault``, validating lines individually after balancing their quotes."""
    ends_in_quoted_field = F.col("starts") == (F.col("quotes") % 2 == 1)
    prefixed_line = F.when(F.col("starts"), F.col("line")).otherwise(
        F.concat(F.lit('"'), "line")
    )
    balanced_line = F.when(
        ends_in_quoted_field, F.concat(prefixed_line, F.lit('"'))
    ).otherwise(F.regexp_replace(prefixed_line, r"\r\z", ""))
    first_malformed_row = F.min(
        F.when(
            F.array_join(_split_csv_fields(balanced_line), ",") != balanced_line,
            F.col("row_seq"),
        )
    )
    error_row = F.coalesce(
        first_malformed_row, F.when(F.sum("quotes") % 2 == 1, F.max("row_seq"))
    )
    return lines.groupBy("location").agg(
        F.when(error_row.isNull(), LOADED).otherwise(UNREADABLE).alias("outcome"),
        F.concat(
            F.lit("Record "), error_row.cast("string"), F.lit(" is not valid CSV.")
        ).alias("fault"),
    )


def _unquote_field(field: Column) -> Column:
    unquoted = F.replace(
        F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.startswith('"'), unquoted).otherwise(field)


def read_sheets(spark: SparkSession, folder: str) -> SheetReadResult:
    """Parse all readable files in ``folder`` into records of ``location``, ``row_seq`` and string ``cells``.

    ``location`` is the file name. ``row_seq`` is the 1-based record number in the file, counting blank records.
    Files with malformed quoting are excluded before lines are assembled into records.
    """
    lines = materialize(_with_record_numbers(_read_lines(spark, folder)))
    files = materialize(_validate_files(lines))
    sorted_lines = F.sort_array(
        F.collect_list(F.struct("file_block_start", "line_no", "line"))
    )
    record = F.regexp_replace(F.array_join(sorted_lines["line"], "\n"), r"\r\z", "")
    records = (
        skew_safe_join(
            lines, files.filter(F.col("outcome") != LOADED), ["location"], "left_anti"
        )
        .groupBy("location", "row_seq")
        .agg(F.transform(_split_csv_fields(record), _unquote_field).alias("cells"))
    )
    return SheetReadResult(records, files)


def read_single_sheet(spark: SparkSession, folder: str) -> DataFrame:
    """Read ``row_seq`` and ``cells`` from ``folder``, raising unless it has exactly one file and that file is readable."""
    records, files = read_sheets(spark, folder)
    if [file.outcome for file in files.take(2)] != [LOADED]:
        raise ValueError(
            f"{folder} must hold exactly one readable sheet, but holds {files.take(3)}."
        )
    return records.drop("location")


def read_registered_sheets(
    spark: SparkSession, folder: str, registry: DataFrame | None = None
) -> SheetReadResult:
    """Like ``read_sheets``, but keep only files whose ``location`` is in the registry and add its other columns.

    Defaults to the registry stored by ``write_sheets``. If ``registry`` is given, the stored one supplies
    only each file's ``last_row``. Zero-byte files are reported as absent.
    """
    if registry is None:
        registry = read_published(spark, f"{folder}/{_REGISTRY_DIR}")
    else:
        stored_registry = read_published(
            spark, f"{folder}/{_REGISTRY_DIR}", "location string, last_row bigint"
        )
        registry = registry.drop("last_row").join(stored_registry, "location", "left")
    records, files = read_sheets(spark, folder)
    registered_files = registry.join(files, "location", "left").withColumns(
        {
            "outcome": F.coalesce("outcome", F.lit(ABSENT)),
            "fault": F.when(
                F.col("outcome").isNull(), "The file is missing."
            ).otherwise(F.col("fault")),
        }
    )
    return SheetReadResult(
        skew_safe_join(records, registry, ["location"], "inner").drop(
            "location", "last_row"
        ),
        registered_files,
    )


def unpivot_cells(records: DataFrame, sheet_keys: Sequence[str]) -> DataFrame:
    """Unpivot to one row per non-empty data cell, taking headers from each sheet's first record."""
    headers = records.filter(F.col("row_seq") == 1).select(
        *sheet_keys, F.col("cells").alias("headers")
    )
    return (
        skew_safe_join(records.filter(F.col("row_seq") > 1), headers, sheet_keys)
        .select(
            *sheet_keys,
            "row_seq",
            "headers",
            F.posexplode("cells").alias("column_pos", "cell"),
        )
        .filter(F.col("cell") != "")
        .select(
            *sheet_keys,
            F.col("row_seq").alias("record_no"),
            "column_pos",
            blank_to_null(F.get("headers", "column_pos")).alias("header"),
            "cell",
        )
    )


def cells_as_columns(names: Sequence[str]) -> list[Column]:
    """Map the ``cells`` array to named columns by position."""
    return [F.get("cells", position).alias(name) for position, name in enumerate(names)]


def bind_columns(
    records: DataFrame, names: Sequence[str], skip_rows: int = 0
) -> DataFrame:
    """Convert fixed-schema sheets to a table, skipping the first ``skip_rows`` rows and naming cells by position."""
    return (
        records.filter(F.col("row_seq") > skip_rows)
        .select("*", *cells_as_columns(names))
        .drop("cells")
    )
