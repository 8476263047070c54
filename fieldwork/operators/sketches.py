"""Approximate aggregations using mergeable sketches, whose size is independent of the row count."""

from __future__ import annotations

import math
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldwork.functions.dates import utc_date
from fieldwork.functions.text import normalize_phone
from fieldwork.operators.voters import filter_voter_calls

# 2**14 HyperLogLog buckets give a standard error of 0.8%.
HLL_LOG_BUCKETS = 14
# A quantile's relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1_000
# Per-task frequent-items sketches are large, so they are first merged into this many groups.
MERGE_GROUPS = 128


def estimate_voter_reach(reported_calls: DataFrame) -> DataFrame:
    """Compute exact dials and approximate distinct voters per state and week, with all subtotals.

    Sketches are built once at the finest grain and merged to produce the subtotals.
    """
    return (
        filter_voter_calls(reported_calls.filter(F.col("date_called").isNotNull()))
        .groupBy("state", F.trunc("date_called", "week").alias("week_start"))
        .agg(
            F.count("*").alias("dials"),
            F.hll_sketch_agg("voter_id", HLL_LOG_BUCKETS).alias("hll"),
        )
        .cube("state", "week_start")
        .agg(
            F.sum("dials").alias("dials"),
            F.hll_sketch_estimate(F.hll_union_agg("hll")).alias("voters"),
        )
    )


def estimate_active_volunteers(
    signups: DataFrame, first_day: date, last_day: date, window_days: int = 60
) -> DataFrame:
    """Estimate, for each day, the distinct volunteers with an event in the ``window_days`` ending that day.

    One sketch is built per day and reused across windows, which avoids exploding the input rows.
    """
    day_count = (last_day - first_day).days + 1
    day_offset = F.datediff(utc_date("start_date"), F.lit(first_day))
    estimates = (
        signups.filter(
            F.col("email").isNotNull()
            & day_offset.between(1 - window_days, day_count - 1)
        )
        .groupBy(day_offset.alias("day"))
        .agg(F.hll_sketch_agg("email", HLL_LOG_BUCKETS).alias("hll"))
        .withColumn(
            "id", F.explode(F.sequence("day", F.col("day") + (window_days - 1)))
        )
        .groupBy("id")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("hll")).alias("volunteers"))
    )
    return (
        signups.sparkSession.range(day_count)
        .join(estimates, "id", "left")
        .select(
            F.date_add(F.lit(first_day), F.col("id").cast("int")).alias("report_date"),
            F.coalesce("volunteers", F.lit(0)).alias("volunteers"),
        )
    )


def estimate_wait_quantiles(shifts: DataFrame) -> DataFrame:
    """Estimate the p50, p90 and p99 of minutes spent waiting per shift, for each line."""
    percentiles = (50, 90, 99)
    estimates = F.percentile_approx(
        "minutes_in_ready", [p / 100 for p in percentiles], QUANTILE_ACCURACY
    )
    return (
        shifts.dropna(subset=["minutes_in_ready"])
        .groupBy("service_account")
        .agg(
            F.count("*").alias("shifts"),
            *(estimates[i].alias(f"p{p}") for i, p in enumerate(percentiles)),
        )
    )


def find_overdialed_numbers(calls: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Find phone numbers with at least ``min_share`` of the deduplicated calls, without shuffling by phone.

    The frequent-items sketch's error, as a fraction of all rows, is at most 3.5 / ``max_tracked``,
    which is under a quarter of ``min_share`` here. A threshold of 0.75 * ``min_share`` therefore
    returns every number that reaches ``min_share`` and none below half of it.
    """
    top_k = math.ceil(2 / min_share)
    max_tracked = math.ceil(16 / min_share)
    frequent_items = F.expr(
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {max_tracked}), {top_k})"
    )
    return (
        calls.select(normalize_phone("voter_phone").alias("phone"))
        .dropna()
        .groupBy((F.spark_partition_id() % MERGE_GROUPS).alias("group"))
        .agg(
            F.expr(f"approx_top_k_accumulate(phone, {max_tracked}) AS sketch"),
            F.count("*").alias("dials"),
        )
        # Group by a constant so that empty input yields no rows instead of an empty sketch.
        .groupBy(F.lit("all"))
        .agg(frequent_items.alias("frequent"), F.sum("dials").alias("total_dials"))
        .select(F.inline("frequent").alias("phone", "dials"), "total_dials")
        .filter(F.col("dials") >= 0.75 * min_share * F.col("total_dials"))
    )
