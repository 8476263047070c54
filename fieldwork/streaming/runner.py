"""Start streaming queries that checkpoint under their output directory."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery


@dataclass(frozen=True)
class Pace:
    """Trigger interval and per-batch file limit for a streaming query.

    If ``every`` is set, e.g. to ``"1 minute"``, the query keeps running on a processing-time
    trigger. Otherwise it stops after processing all available data.
    """

    every: str | None = None
    files_per_batch: int | None = None


AVAILABLE_NOW = Pace()


def start_stream(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, str], None],
    output_dir: str,
    stream_name: str,
    trigger_config: Pace,
) -> StreamingQuery:
    """Start a query that calls ``process_batch`` with each micro-batch's new or changed rows and a commit label.

    A batch that Spark replays after a restart has the same rows and the same label.
    """
    trigger = (
        {"processingTime": trigger_config.every}
        if trigger_config.every
        else {"availableNow": True}
    )
    return (
        stream_df.writeStream.outputMode("update")
        .option("checkpointLocation", f"{output_dir}/_checkpoints/{stream_name}")
        .trigger(**trigger)
        .foreachBatch(
            lambda batch_df, batch_id: process_batch(
                batch_df, f"{stream_name}-{batch_id}"
            )
        )
        .start()
    )
