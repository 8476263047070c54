"""Tests that skew-handling operators return exact results when a group spans multiple partitions."""

from __future__ import annotations

import random
import re
from itertools import combinations

import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from fieldwork.operators import measures, ordering
from fieldwork.operators.components import connected_components
from fieldwork.operators.dedupe import latest_per_key
from fieldwork.operators.joins import distinct_keys, skew_safe_join, filter_by_keys
from fieldwork.operators.neighbours import find_one_edit_pairs
from tests.helpers import assert_results_equal, collect_sorted_rows, settings


@pytest.fixture
def many_tasks(spark):
    """Use seven shuffle partitions and disable coalescing so that small shuffles stay distributed."""
    conf = {
        "spark.sql.shuffle.partitions": "7",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, conf):
        yield


def create_skewed_df(spark, num_rows: int):
    """Create a DataFrame with 50% of rows on one hot key and 10% on a null key; values repeat and can be null."""
    return spark.range(0, num_rows, 1, 8).selectExpr(
        "id",
        "CASE WHEN id % 2 = 0 THEN 'hot' WHEN id % 10 <> 1 THEN string(id % 997) END AS key",
        "nullif(pmod(hash(id), 500), 7) AS value",
    )


def get_final_plan(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]


@pytest.mark.parametrize("group", [["key"], []])
def test_number_rows_matches_window_function(spark, many_tasks, group):
    df = create_skewed_df(spark, 4000)
    order_by = [F.desc_nulls_last("value"), "id"]
    expected_col = (
        F.row_number()
        .over(Window.partitionBy(*group).orderBy(*order_by))
        .cast("bigint")
    )
    assert_results_equal(
        ordering.number_rows(df, group, order_by, "n"), df.withColumn("n", expected_col)
    )


def test_range_partition_splits_hot_key(spark, many_tasks):
    partition_sizes_df = (
        ordering._range_partition(create_skewed_df(spark, 7000), ["key", "id"])
        .groupBy("_slice")
        .count()
    )
    assert max(size for _, size in collect_sorted_rows(partition_sizes_df)) < 1500


def test_running_min_matches_window_function(spark, many_tasks):
    df = create_skewed_df(spark, 4000).withColumn(
        "value", F.col("value") - F.col("id") % 300
    )
    expected_col = F.min("value").over(Window.partitionBy("key").orderBy(F.desc("id")))
    actual_df = ordering.running_min(df, ["key"], [F.desc("id")], ["value"])
    assert_results_equal(actual_df, df.withColumn("value", expected_col))


def test_exact_median_matches_builtin_median(spark, many_tasks):
    df = create_skewed_df(spark, 4001)
    expected_df = (
        df.dropna(subset=["value"]).groupBy("key").agg(F.median("value").alias("m"))
    )
    assert_results_equal(ordering.exact_median(df, ["key"], "value", "m"), expected_df)


def test_expand_ranges_distributes_large_range_across_partitions(spark):
    ranges_df = spark.createDataFrame(
        [(1, 750_000), (3, 3)], "first bigint, last bigint"
    )
    expanded_df = ordering.expand_ranges(ranges_df, "first", "last", "n").withColumn(
        "task", F.spark_partition_id()
    )
    count, total, num_partitions = expanded_df.agg(
        F.count("*"), F.sum("n"), F.count_distinct("task")
    ).first()
    assert (count, total) == (750_001, 750_000 * 750_001 // 2 + 3)
    assert num_partitions > 2


@pytest.fixture
def rows_and_their_aggregate(spark):
    """Yield a skewed DataFrame and its per-key aggregate, with size thresholds lowered to simulate a large join."""
    conf = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with settings(spark, conf):
        df = create_skewed_df(spark, 40_000)
        yield df, df.groupBy("key").agg(F.min("id").alias("first"))


def test_plain_join_to_aggregate_is_not_skew_optimized(rows_and_their_aggregate):
    df, agg_df = rows_and_their_aggregate
    assert "skew=true" not in get_final_plan(
        df.join(agg_df, "key", "left").agg(F.sum("first"), F.sum("id"))
    )


@pytest.mark.parametrize("null_safe", [False, True])
def test_skew_safe_join_splits_hot_key(rows_and_their_aggregate, null_safe):
    df, agg_df = rows_and_their_aggregate
    join_condition = (
        F.equal_null("key", "other") if null_safe else F.col("key") == F.col("other")
    )
    expected_df = df.join(agg_df.toDF("other", "first"), join_condition, "left").agg(
        F.sum("first"), F.sum("id")
    )
    actual_df = skew_safe_join(df, agg_df, ["key"], null_safe=null_safe).agg(
        F.sum("first"), F.sum("id")
    )
    assert "skew=true" in get_final_plan(actual_df)
    assert_results_equal(actual_df, expected_df)


def test_chained_skew_safe_joins_are_both_skew_optimized(rows_and_their_aggregate):
    df, agg_df = rows_and_their_aggregate
    joined_df = skew_safe_join(
        skew_safe_join(df, agg_df, ["key"]), df.groupBy("key").count(), ["key"]
    )
    assert (
        get_final_plan(
            joined_df.agg(F.sum("first"), F.sum("count"), F.sum("id"))
        ).count("skew=true")
        == 2
    )


def test_distinct_keys_uses_partial_aggregation_before_anti_join(spark):
    keys_df = distinct_keys(create_skewed_df(spark, 100).select("key"))
    plan = get_final_plan(
        spark.createDataFrame([("hot",)], "key string").join(
            keys_df, "key", "left_anti"
        )
    )
    assert re.search(
        r"HashAggregate\(keys=\[key#\d+\], functions=\[partial_count", plan
    )


@pytest.mark.parametrize(
    ("limit", "join"), [(10_000, "BroadcastHashJoin"), (100, "SortMergeJoin")]
)
def test_filter_by_keys_broadcasts_only_below_size_limit(
    spark, rows_and_their_aggregate, limit, join
):
    df, _ = rows_and_their_aggregate
    keys_df = spark.createDataFrame([("3",), ("3",), ("5",), (None,)], "key string")
    filtered_df = filter_by_keys(df, keys_df, max_broadcast_bytes=limit)
    assert join in get_final_plan(filtered_df)
    assert_results_equal(filtered_df, df.filter("key IS NULL OR key IN ('3', '5')"))


def test_latest_per_key_returns_one_full_row_and_ranks_nulls_last(spark):
    df = spark.createDataFrame(
        [(1, None, "z"), (1, 2, "a"), (1, 2, "b"), (1, 1, "y"), (None, None, None)],
        "k int, t int, v string",
    )
    assert collect_sorted_rows(latest_per_key(df, ["k"], ["t"])) == [
        (None, None, None),
        (1, 2, "b"),
    ]


def test_connected_components_on_chain_star_and_random_graphs(spark, many_tasks):
    rng = random.Random(3)
    edges = [
        *((f"chain{n}", f"chain{n + 1}") for n in range(1500)),
        *((f"leaf{n}", "hub") for n in range(1500)),
        *((f"r{rng.randrange(600)}", f"r{rng.randrange(600)}") for _ in range(350)),
    ]
    component_by_node = {node: {node} for edge in edges for node in edge}
    for left, right in edges:
        if component_by_node[left] is not component_by_node[right]:
            smaller, larger = sorted(
                (component_by_node[left], component_by_node[right]), key=len
            )
            larger |= smaller
            component_by_node.update(dict.fromkeys(smaller, larger))

    actual = collect_sorted_rows(
        connected_components(spark.createDataFrame(edges, "node string, anchor string"))
    )
    assert [node for node, _ in actual] == sorted(component_by_node)
    assert all(component in component_by_node[node] for node, component in actual)
    assert len({component for _, component in actual}) == len(
        {id(nodes) for nodes in component_by_node.values()}
    )


def is_one_edit_apart(left: str, right: str) -> bool:
    shorter, longer = sorted((left, right), key=len)
    if len(shorter) == len(longer):
        return sum(a != b for a, b in zip(shorter, longer)) == 1
    return any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer)))


@hypothesis_settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(st.lists(st.text("ab 🌱é", max_size=5), min_size=30, max_size=120, unique=True))
def test_one_edit_pairs_match_brute_force(spark, texts):
    # The padded copies fall on both sides of the length threshold where the hashing strategy changes.
    texts = [*texts, *("ab" * 99 + text for text in texts[:30])]
    texts_df = spark.createDataFrame(enumerate(texts), "id int, text string")
    pairs_df = find_one_edit_pairs(texts_df).select("left_text", "right_text")
    assert collect_sorted_rows(pairs_df) == sorted(
        pair for pair in combinations(texts, 2) if is_one_edit_apart(*pair)
    )


def test_one_edit_pairs_of_very_long_strings(spark):
    base_text = "".join(random.Random(1).choices("abcdé", k=300_000))
    texts = [
        base_text + "end",
        base_text + "and",
        "x" * 300_000,
        "x" * 150_000 + "y" + "x" * 149_999,
        "ab" + base_text,
    ]
    texts_df = spark.createDataFrame(enumerate(texts), "id int, text string")
    pairs_df = find_one_edit_pairs(texts_df).select("left_id", "right_id")
    assert collect_sorted_rows(pairs_df) == [(0, 1), (2, 3)]


def create_skewed_calls(spark, num_rows: int):
    return create_skewed_df(spark, num_rows).selectExpr(
        "id",
        "key AS voter_id",
        "string(value % 3) AS state",
        "date_from_unix_date(int(id % 5)) AS date_called",
        "string(nullif(id % 7, 0)) AS service_account",
        "'Refused' AS first_question",
        "string(value % 10) AS scale_answer",
        "value % 10 AS rating",
        "'' AS ballot_ready",
        "'' AS votetrip",
    )


@pytest.mark.parametrize("calls", [3_000_000, 30_000_000])
def test_drilldown_rows_per_partition_stay_constant_as_input_grows(spark, calls):
    plan = (
        measures.build_drilldown(create_skewed_calls(spark, calls))
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    partition_counts = re.findall(
        r"Exchange hashpartitioning\(voter_id#.*, (\d+)\), REPARTITION_BY_NUM", plan
    )
    assert [calls / int(count) for count in partition_counts] == [250_000, 250_000]


def test_drilldown_counts_distinct_voters_per_group_under_skew(spark, many_tasks):
    calls_df = create_skewed_calls(spark, 6000)
    dimensions = ["state", "date_called", "service_account"]
    expected_df = calls_df.cube(*dimensions).agg(
        F.count("*").alias("dials"), F.count_distinct("voter_id").alias("voters")
    )
    assert_results_equal(
        measures.build_drilldown(calls_df).select(*expected_df.columns), expected_df
    )
