"""Tests for phone bank reports and jobs against hand-computed results."""

from __future__ import annotations

from dataclasses import replace
from datetime import date, datetime

import pytest

from fieldwork.definitions import get_definition_sql
from fieldwork.jobs import call_loads, dashboard
from fieldwork.operators import callers, calls
from fieldwork.plans import phonebank
from fieldwork.settings import CAMPAIGN, StateRule
from fieldwork.sources.published import read_published
from tests.helpers import (
    append_parquet_file,
    assert_results_equal,
    create_df,
    collect_sorted_rows,
    run_sql,
    stopped_before_writing,
    write_tables,
)

DAY = date(2020, 10, 9)
REACHED_ANSWER = ("opening", "Talking to Correct Person")


def call(call_id, voter_id, service_account="line1", day=DAY, loaded=None):
    return dict(
        id=call_id,
        voter_id=voter_id,
        service_account=service_account,
        date_called=day,
        loaded_at=loaded,
    )


def test_call_metrics_per_phone_bank(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        call_results=[
            *(call(n, f"wi-{n}") for n in (1, 1, 2, 3, 4)),
            call(5, "tx-5", "line2"),
            call(6, None, "line2"),
            call(7, "az-7", "line2"),
        ],
        script_results=[
            (1, *REACHED_ANSWER),
            (1, "candidate_scale", "6"),
            (1, "ballot_ready", "complete"),
            (2, *REACHED_ANSWER),
            (2, "candidate_scale", "9"),
            (2, "candidate_scale", "10"),
            (2, "if_yes_to_vt_3_friends_names", "a, b, c"),
            (3, "opening", "Wrong Number"),
            (4, "candidate_scale", "not_voting"),
        ],
    )
    first, second = (
        row.asDict()
        for row in sorted(phonebank.call_metrics(spark, data_dir).collect())
    )
    assert {name: value for name, value in first.items() if value} == {
        "service_account": "line1",
        "date_called": DAY,
        "state": "WI",
        "dials": 4,
        "talking_to_correct_person_total": 2,
        "wrong_number_total": 1,
        "ids": 3,
        "positive_ids": 2,
        "completed_ballot_ready": 1,
        "vote_triple_total": 1,
        "rated_6": 1,
        "rated_9": 1,
        "not_voting": 1,
        "talked_to_correct_voter_rate": 0.5,
        "wrong_number_rate": 0.25,
        "id_rate": 0.75,
        "positive_id_rate": 0.5,
        "not_voting_rate": 0.5,
        "completed_ballot_ready_rate": 0.5,
        "vote_triple_rate": 0.5,
    }
    assert (second["state"], second["dials"], second["id_rate"]) == ("AZ", 1, 0.0)
    assert second["positive_id_rate"] is None and second["vote_triple_rate"] is None


def test_assign_state_uses_first_matching_rule(spark):
    facts = create_df(
        spark,
        "call_results",
        [
            call(1, "v", "line12"),
            call(2, "v", "line12", date(2020, 10, 11)),
            call(3, "v", day=None),
        ],
    )
    assert collect_sorted_rows(calls.assign_state(facts).select("id", "state")) == [
        (1, "WI"),
        (2, "AZ"),
        (3, "TBD"),
    ]

    campaign = replace(
        CAMPAIGN,
        schedule=(StateRule(DAY, "voter_id", "V", "GA"),),
        unscheduled_state="?",
    )
    assert collect_sorted_rows(
        calls.assign_state(facts, campaign).select("id", "state")
    ) == [(1, "GA"), (2, "?"), (3, "?")]


def test_persuasion_report_weights_duplicate_answers_and_is_sorted(spark, tmp_path):
    answers = [
        *((n, "candidate_scale", "3") for n in (1, 2, 3)),
        (1, "final_rating", "5"),
        (2, "final_rating", "6"),
        *[(4, "candidate_scale", "2")] * 20_000,
        *[(4, "final_rating", "4")] * 20_000,
        (5, "candidate_scale", "5"),
        (5, "final_rating", None),
    ]
    report = phonebank.persuasion_effectiveness(
        spark, write_tables(tmp_path, script_results=answers)
    )
    assert report.collect() == [(2, 1, 1.0, 2.0), (3, 3, 2 / 3, 2.5), (5, 1, 1.0, None)]


def test_contact_rate_excludes_attempts_after_first_contact(spark, tmp_path):
    later_day = date(2020, 10, 13)
    data_dir = write_tables(
        tmp_path,
        call_results=[
            call(9, "A"),
            *(call(n, "a", day=later_day) for n in (1, 2, 3)),
            call(4, "b"),
            call(5, "b"),
        ],
        script_results=[(2, *REACHED_ANSWER), (3, *REACHED_ANSWER)],
    )
    assert collect_sorted_rows(phonebank.contact_rate_by_attempt(spark, data_dir)) == [
        (1, 2, 0, 0.0, None),
        (2, 2, 0, 0.0, 2.0),
        (3, 1, 1, 1.0, 0.0),
    ]


def test_top_callers_supports_limit(spark):
    dials = {"a": 5, "b": None, "c": 9, None: 5}
    sessions = [
        (email, None, DAY, "line1", 1.0, count, 0, 0) for email, count in dials.items()
    ]
    shifts = callers.caller_shifts(create_df(spark, "caller_sessions", sessions))
    expected = [(1, "c"), (2, "a"), (3, None), (4, "b")]
    assert (
        collect_sorted_rows(callers.top_callers(shifts).select("place", "email"))
        == expected
    )
    assert (
        collect_sorted_rows(callers.top_callers(shifts, 2).select("place", "email"))
        == expected[:2]
    )


def test_returner_rate_is_sorted_by_shifts_attended(spark, awkward_dir):
    shifts = [
        row.shifts_attended
        for row in phonebank.returner_rate(spark, awkward_dir).collect()
    ]
    assert len(shifts) > 2 and shifts == sorted(shifts)


def test_dashboard_refresh_after_failure_replaces_every_chart(
    spark, awkward_dir, output_dir
):
    with stopped_before_writing("top_callers"):
        dashboard.dashboard_refresh(spark, awkward_dir, output_dir)
    dashboard.dashboard_refresh(spark, awkward_dir, output_dir)
    for chart in dashboard.CHARTS:
        assert_results_equal(
            read_published(spark, f"{output_dir}/{chart}"),
            run_sql(awkward_dir, get_definition_sql(chart)),
        )


@pytest.mark.parametrize("more_boundaries", [(), (datetime(2020, 10, 25),)])
def test_incremental_load_ingests_late_rows_without_duplicates(
    spark, tmp_path, output_dir, more_boundaries
):
    early, middle, late = (datetime(2020, 10, day) for day in (1, 15, 22))
    data_dir = write_tables(
        tmp_path,
        call_results=[
            call(1, "a", loaded=early),
            call(1, "a", loaded=late),
            call(2, "b", loaded=middle),
        ],
        script_results=[
            (2, "candidate_scale", "4", early),
            (3, "candidate_scale", "8", early),
        ],
    )

    def run_load(boundaries):
        facts = call_loads.call_facts_incremental(
            spark, data_dir, output_dir, boundaries
        )
        return collect_sorted_rows(
            facts.select("id", "rating", "first_load", "changed_load")
        )

    assert run_load(call_loads.LOAD_BOUNDARIES) == [(1, None, 1, 1), (2, 4, 2, 2)]
    append_parquet_file(data_dir, "call_results", [call(3, "c", loaded=late)])
    assert run_load(call_loads.LOAD_BOUNDARIES + more_boundaries) == [
        (1, None, 1, 1),
        (2, 4, 2, 2),
        (3, 8, 3, 3),
    ]
