"""Tests that reports, jobs and streams match their SQL definitions and use scalable physical plans."""

from __future__ import annotations

import re

import pytest

from fieldwork import definitions
from fieldwork.cli import discover_commands
from fieldwork.plans.phonebank import call_metrics
from fieldwork.sources import published
from tests.helpers import get_sample_dir

COMMANDS_WITH_DEFINITIONS = {
    name: function
    for name, function in discover_commands().items()
    if name in definitions.names()
}

# Matches Cartesian or nested loop joins, row-at-a-time Python UDFs and single-partition sorts in a physical plan.
UNSCALABLE_PLAN_PATTERN = r"CartesianProduct|NestedLoopJoin|BatchEvalPython|Sort \[.*\n.*Exchange SinglePartition"


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def as_if_large(spark):
    """Return a session with auto-broadcast and partition coalescing disabled to simulate cluster-scale data."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "3")
    return session


@pytest.fixture(scope="module")
def setups(spark, as_if_large, awkward_dir, empty_dir):
    return {
        "sample": (spark, get_sample_dir("sf0.001")),
        "awkward": (as_if_large, awkward_dir),
        "empty": (spark, empty_dir),
    }


@pytest.fixture(scope="module")
def plans(spark):
    """Capture the physical plans of final results and of every intermediate checkpoint and write."""
    captured_plans = []

    def with_plan_capture(action):
        def wrapper(df, *args):
            captured_plans.append(get_executed_plan(df))
            return action(df, *args)

        return wrapper

    df_class = type(spark.range(0))
    with pytest.MonkeyPatch.context() as patch:
        for target, name in (
            (df_class, "checkpoint"),
            (df_class, "toArrow"),
            (published, "_commit"),
        ):
            patch.setattr(target, name, with_plan_capture(getattr(target, name)))
        yield captured_plans


def test_call_metrics_scans_and_shuffles_each_table_once(as_if_large, awkward_dir):
    plan = get_executed_plan(call_metrics(as_if_large, awkward_dir))
    assert (plan.count("FileScan"), plan.count("Exchange")) == (2, 3)
    assert not re.search("voter_phone|caller_login|dial_result|loaded_at", plan)


def test_unscalable_plan_pattern_matches_cross_join_and_unpartitioned_window(spark):
    df = spark.range(0, 9, 1, 2)
    assert re.search(UNSCALABLE_PLAN_PATTERN, get_executed_plan(df.crossJoin(df)))
    assert re.search(
        UNSCALABLE_PLAN_PATTERN,
        get_executed_plan(df.selectExpr("row_number() OVER (ORDER BY -id)")),
    )
