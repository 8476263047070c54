"""Tests that sketch estimates stay within their error bounds relative to exact results."""

from __future__ import annotations

import math

import pytest

from fieldwork.definitions import get_definition_sql
from fieldwork.operators.sketches import find_overdialed_numbers
from fieldwork.plans import hubs, phonebank
from tests.helpers import collect_sorted_rows, run_sql, get_sample_dir


@pytest.fixture(params=["sample", "awkward_dir", "empty_dir"])
def data_dir(request):
    return (
        get_sample_dir("sf0.1")
        if request.param == "sample"
        else request.getfixturevalue(request.param)
    )


def get_exact_rows(data_dir: str, definition_name: str) -> list[tuple]:
    return collect_sorted_rows(run_sql(data_dir, get_definition_sql(definition_name)))


@pytest.mark.parametrize(
    ("report", "exact_name"),
    [
        (phonebank.approx_voter_reach, "exact_voter_reach"),
        (hubs.approx_active_volunteers, "exact_active_volunteers"),
    ],
)
def test_approx_distinct_counts_are_within_error_bounds(
    spark, data_dir, report, exact_name
):
    approx_rows = collect_sorted_rows(report(spark, data_dir))
    exact_rows = get_exact_rows(data_dir, exact_name)
    assert [row[:-1] for row in approx_rows] == [row[:-1] for row in exact_rows]
    for (*_, estimate), (*_, exact_count) in zip(approx_rows, exact_rows):
        assert abs(estimate - exact_count) <= (
            max(2, 0.05 * exact_count) if exact_count else 0
        )


def test_approx_wait_quantiles_are_within_rank_error_bounds(spark, data_dir):
    shift_waits = get_exact_rows(data_dir, "shift_waits")
    approx_rows = collect_sorted_rows(phonebank.approx_wait_quantiles(spark, data_dir))
    assert {row[0] for row in approx_rows} == {line for line, _ in shift_waits}
    for line, count, *quantiles in approx_rows:
        wait_minutes = [
            value for shift_line, value in shift_waits if shift_line == line
        ]
        assert count == len(wait_minutes)
        for q, estimate in zip((0.5, 0.9, 0.99), quantiles):
            min_rank = math.floor((q - 0.005) * count)
            max_rank = math.ceil((q + 0.005) * count) + 1
            assert (
                wait_minutes[max(min_rank, 1) - 1] - 1e-9
                <= estimate
                <= wait_minutes[min(max_rank, count) - 1] + 1e-9
            )


def test_approx_overdialed_numbers_are_within_error_bounds(spark, data_dir):
    dials_by_phone = dict(get_exact_rows(data_dir, "dials_per_phone"))
    total = sum(dials_by_phone.values())
    approx_rows = collect_sorted_rows(
        phonebank.approx_overdialed_numbers(spark, data_dir)
    )
    assert {row[0] for row in approx_rows} >= {
        phone for phone, count in dials_by_phone.items() if count >= 0.001 * total
    }
    for phone, estimate, total_dials in approx_rows:
        assert total_dials == total
        assert (
            dials_by_phone[phone]
            >= 0.0005 * total
            >= abs(estimate - dials_by_phone[phone])
        )


def test_finds_overdialed_numbers_when_cardinality_exceeds_sketch_capacity(spark):
    calls_df = spark.range(0, 2_000_000, 1, 16).selectExpr(
        "CASE WHEN id % 1000 = 0 THEN '1' WHEN id % 2100 = 1 THEN '2' ELSE string(id + 10) END AS voter_phone"
    )
    ((phone, dials, total),) = find_overdialed_numbers(calls_df).collect()
    assert (phone, total) == ("1", 2_000_000) and abs(dials - 2000) <= 0.0005 * total
