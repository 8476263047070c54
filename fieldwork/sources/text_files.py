"""Write ordered lines to one file per name without routing a large file's rows through a single task.

Lines are sorted into evenly sized range partitions, and each task writes a part file for every
output file in its partition. A second stage concatenates each file's parts byte for byte. Tasks
access storage through ``pyarrow.fs``, and both stages are safe to retry after executor loss.
"""

from __future__ import annotations

import itertools
import shutil
import sys
import uuid
from collections.abc import Iterator
from functools import partial
from operator import itemgetter

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldwork.session import materialize, get_shuffle_partitions
from fieldwork.sources.files import get_qualified_uri, resolve_hadoop_path

# Pickle the task functions by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_BUFFER_BYTES = 1024**2
_PARTS_PER_BATCH = 1000


def _write_part_files(
    work_uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, staging_dir = FileSystem.from_uri(work_uri)
    rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
    written_parts = []
    for (name, partition_id), lines in itertools.groupby(rows, itemgetter(0, 1)):
        part_name = uuid.uuid4().hex
        with fs.open_output_stream(
            f"{staging_dir}/{part_name}", buffer_size=_BUFFER_BYTES
        ) as output:
            output.writelines(map(itemgetter(2), lines))
        written_parts.append(
            {"name": name, "slice_no": partition_id, "piece": part_name}
        )
        if len(written_parts) == _PARTS_PER_BATCH:
            yield pa.RecordBatch.from_pylist(written_parts)
            written_parts = []
    if written_parts:
        yield pa.RecordBatch.from_pylist(written_parts)


def _concat_part_files(
    work_uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, staging_dir = FileSystem.from_uri(work_uri)
    for batch in batches:
        for name, part_names in zip(*batch.to_pydict().values()):
            target_path = f"{staging_dir.rpartition('/')[0]}/{name}"
            staged_path = f"{staging_dir}/{part_names[0]}"
            if fs.get_file_info(target_path).is_file:
                continue
            if len(part_names) > 1:
                with fs.open_output_stream(
                    staged_path := f"{staging_dir}/{uuid.uuid4().hex}"
                ) as output:
                    for part_name in part_names:
                        with fs.open_input_stream(
                            f"{staging_dir}/{part_name}"
                        ) as source:
                            shutil.copyfileobj(source, output, _BUFFER_BYTES)
            fs.move(staged_path, target_path)
        yield batch


def write_text_files(lines: DataFrame, output_dir: str) -> None:
    """Write each ``text`` to the new file ``<output_dir>/<name>`` as UTF-8, ordered by ``position``."""
    spark = lines.sparkSession
    staging_dir = f"{output_dir}/_pieces-{uuid.uuid4().hex}"
    fs, staging_path = resolve_hadoop_path(spark, staging_dir)
    fs.mkdirs(staging_path)
    parts_df = materialize(
        lines.repartitionByRange(get_shuffle_partitions(lines), "name", "position")
        .sortWithinPartitions("name", "position")
        .select("name", F.spark_partition_id(), F.col("text").cast("binary"))
        .mapInArrow(
            partial(_write_part_files, get_qualified_uri(spark, staging_dir)),
            "name string, slice_no bigint, piece string",
        )
    )
    ordered_parts = F.sort_array(F.collect_list(F.struct("slice_no", "piece")))[
        "piece"
    ].alias("pieces")
    manifest_df = (
        parts_df.repartition(get_shuffle_partitions(lines), "name")
        .groupBy("name")
        .agg(ordered_parts)
    )
    concatenated_df = manifest_df.mapInArrow(
        partial(_concat_part_files, get_qualified_uri(spark, staging_dir)),
        manifest_df.schema,
    )
    concatenated_df.write.format("noop").save(mode="append")
    fs.delete(staging_path, True)
