"""Tests for model accuracy on holdout data, target leakage, and edge-case or empty inputs."""

from __future__ import annotations

import random
from pathlib import Path
from urllib.parse import urlsplit

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from fieldwork.definitions import get_definition_sql
from fieldwork.models import matching, reach, segments, turnout
from fieldwork.models.logistic import fit_probability_column
from fieldwork.plans import predictions
from fieldwork.plans.hubs import hub_signups
from fieldwork.plans.phonebank import call_facts
from fieldwork.schemas import CONTACT_COLUMNS
from fieldwork.session import get_shared_folder
from fieldwork.settings import AS_OF
from fieldwork.sources.tables import read_table
from tests.helpers import (
    assert_results_equal,
    create_df,
    collect_sorted_rows,
    run_sql,
    get_sample_dir,
    write_tables,
)

# Maps each classifier to the SQL definition of the rows it must score, with their true labels.
SCORED_ROWS = {
    predictions.attendance_model: "signups_to_score",
    predictions.voter_reach_model: "calls_to_score",
    predictions.member_lapse_model: "members_to_score",
}


def area_under_curve(labels: pd.Series, scores: pd.Series) -> float:
    positives = labels.sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * (len(labels) - positives)
    )


@pytest.mark.parametrize(
    ("model", "least_area", "most_bias"),
    [
        (predictions.attendance_model, 0.62, 0.1),
        (predictions.voter_reach_model, 0.58, 0.06),
        (predictions.member_lapse_model, 0.78, 0.1),
    ],
)
def test_holdout_auc_and_bias(spark, model, least_area, most_bias):
    scored = model(spark, get_sample_dir("sf0.01")).dropna().toPandas()
    labels = scored.iloc[:, -2].astype(bool)
    probabilities = scored.iloc[:, -1]
    assert area_under_curve(labels, probabilities) >= least_area
    assert abs(probabilities.mean() - labels.mean()) <= most_bias


@pytest.mark.parametrize("data", ["awkward_dir", "empty_dir"])
@pytest.mark.parametrize("model", SCORED_ROWS)
def test_every_row_gets_a_probability(spark, request, model, data):
    data_dir = request.getfixturevalue(data)
    scored = model(spark, data_dir).toArrow()
    assert_results_equal(
        scored.select(scored.column_names[:-1]),
        run_sql(data_dir, get_definition_sql(SCORED_ROWS[model])),
    )
    assert all(0 <= probability <= 1 for probability in scored.columns[-1].to_pylist())


@pytest.mark.parametrize(
    ("outcomes", "chance"), [([], 0.5), ([True] * 2, 1.0), ([False], 0.0)]
)
def test_fit_handles_empty_or_single_class_training_data(spark, outcomes, chance):
    train_df = spark.createDataFrame(enumerate(outcomes), "id bigint, outcome boolean")
    probability_col = fit_probability_column(train_df, "outcome", [F.col("id")])
    assert spark.range(1).select(probability_col).first()[0] == chance


def assert_probabilities_close(left, right):
    for left_row, right_row in zip(
        collect_sorted_rows(left), collect_sorted_rows(right), strict=True
    ):
        assert left_row[:-1] == right_row[:-1] and left_row[-1] == pytest.approx(
            right_row[-1], abs=1e-6
        )


def test_attendance_model_has_no_target_leakage(spark):
    signups = hub_signups(spark, get_sample_dir("sf0.001"))
    cutoff = predictions.ATTENDANCE_CUTOFF
    masked = signups.withColumn(
        "attended", F.when(F.col("start_date") < cutoff, F.col("attended"))
    )
    events = read_table(spark, get_sample_dir("sf0.001"), "hub_events")
    scores = (
        turnout.predict_attendance(df, events, cutoff).drop("attended")
        for df in (signups, masked)
    )
    assert_probabilities_close(*scores)


def test_reach_model_has_no_target_leakage(spark):
    facts = call_facts(spark, get_sample_dir("sf0.001"))
    cutoff = predictions.REACH_CUTOFF
    outcome_columns = (
        "dial_result",
        "first_question",
        "scale_answer",
        "ballot_ready",
        "votetrip",
        "rating",
    )
    masked = facts.withColumns(
        {c: F.when(F.col("date_called") < cutoff, F.col(c)) for c in outcome_columns}
    )
    assert_probabilities_close(
        *(reach.predict_reach(df, cutoff).drop("reached") for df in (facts, masked))
    )


def test_lapse_model_ignores_data_after_cutoff(spark):
    signups = hub_signups(spark, get_sample_dir("sf0.001"))
    cutoff = predictions.LAPSE_CUTOFF
    masked = signups.where(F.col("created_date") < cutoff).withColumn(
        "attended", F.when(F.col("start_date") < cutoff, F.col("attended"))
    )
    assert_probabilities_close(
        *(turnout.predict_lapse(df, cutoff).drop("lapsed") for df in (signups, masked))
    )


def test_segments_have_low_within_cluster_variance(spark):
    data_dir = get_sample_dir("sf0.01")
    features = run_sql(data_dir, get_definition_sql("engagement_features")).to_pandas()
    members = (
        predictions.volunteer_segments(spark, data_dir)
        .toPandas()
        .merge(features, how="outer")
    )
    assert len(members) == len(features) and set(members.segment) == {1, 2, 3, 4, 5}

    points = members[features.columns[2:]].astype(float)
    points = (points - points.mean()) / points.std(ddof=0)
    centroids = points.groupby(members.segment).mean()
    sq_distances = ((points.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assigned_sq_distances = sq_distances[np.arange(len(members)), members.segment - 1]
    assert assigned_sq_distances.sum() <= 0.45 * (points.to_numpy() ** 2).sum()
    assert (assigned_sq_distances == sq_distances.min(axis=1)).mean() >= 0.9


@pytest.mark.parametrize("members", [0, 1, 3])
def test_identical_members_share_one_segment(spark, members):
    summary = spark.createDataFrame(
        [("hub", str(n), AS_OF, 3, 1, 0) for n in range(members)],
        "hub string, email string, date_joined timestamp, total_signups long, total_attendances long, "
        "days_since_last_signup int",
    )
    assert [
        row.segment for row in segments.segment_members(summary, AS_OF).collect()
    ] == [1] * members


def test_matching_distinguishes_true_matches_from_name_collisions(spark):
    rng = random.Random(7)

    # Synthetic contacts from a small name pool, so names often collide. The first 600 are in the master list.
    master = []
    signups = [(2, 2, None, " ", None, None)]
    unmatched = set()
    for row_seq in range(3, 903):
        first = f"first{rng.choice('abcdefghij')}"
        last = f"last{'x' * rng.randrange(40)}"
        mailbox = f"{first}.{last}{rng.randrange(10_000)}"
        number = f"{rng.randrange(10**7):07d}"
        domain = rng.choice(["home", "work"])
        area_code = rng.choice([555, 777])
        signups.append(
            (
                1,
                row_seq,
                first.upper(),
                last,
                f"{mailbox}@{domain}.example",
                f"{area_code}{number}",
            )
        )
        if row_seq < 603:
            master.append(
                (row_seq, first, last, f"{mailbox}@home.example", f"555{number}")
            )
        if row_seq >= 603 or (domain, area_code) == ("work", 777):
            unmatched.add(row_seq)

    signups_df = spark.createDataFrame(
        signups, ["source_seq", "row_seq", *CONTACT_COLUMNS]
    )
    scored = matching.score_matches(
        signups_df, create_df(spark, "master_contacts", master)
    ).toPandas()
    assert sorted(scored.row_seq) == [2, *sorted(unmatched)]
    scored = scored[scored.source_seq == 1]
    is_true_match = scored.master_row == scored.row_seq
    assert is_true_match.equals(scored.row_seq < 603) and (~is_true_match).sum() > 100
    assert ((scored.p_match > 0.5) == is_true_match).mean() >= 0.98


def test_matching_finds_candidate_when_only_similar_value_is_common(spark):
    # Synthetic contacts: 30 with the same name, and 30 whose phone numbers differ only in the area code.
    master = [
        (3 + n, "Maria", "Garcia", None, f"555{n * 111_111:07d}") for n in range(30)
    ]
    master += [(40 + n, None, None, None, f"{600 + n}9081726") for n in range(30)]
    signups = [
        (1, 2, "Maria", "Garcia", "unheard@example.org", None),
        (1, 3, "Marja", "Garcia", "elsewhere@example.org", None),
        (1, 4, "Quinn", "Zed", None, "6009081725"),
        (1, 5, "Nobody", "Known", "stranger@example.org", None),
    ]
    signups_df = spark.createDataFrame(
        signups, ["source_seq", "row_seq", *CONTACT_COLUMNS]
    )
    scored = (
        matching.score_matches(signups_df, create_df(spark, "master_contacts", master))
        .orderBy("row_seq")
        .collect()
    )
    assert [(row.master_row, row.p_match > 0) for row in scored] == [
        (3, True),
        (3, True),
        (40, True),
        (None, False),
    ]


def test_match_report_handles_typos_with_many_name_collisions(spark, tmp_path):
    rng = random.Random(3)

    def add_typo(text):
        pos = rng.randrange(len(text))
        return (
            text[:pos]
            + (str((int(text[pos]) + 1) % 10) if text[pos].isdigit() else "q")
            + text[pos + 1 :]
        )

    # Synthetic contacts sharing 9 names and 100 mailboxes. The first 900 are in the master list.
    master = []
    rows = [["First Name", "Last Name", "Email", "Phone"]]
    expected = {}
    for person in range(1100):
        first, last = rng.choice(["Jonathan", "Margaret", "Alexander"]), rng.choice(
            ["Smith", "Garcia", "Nguyen"]
        )
        mailbox = "".join(random.Random(person % 100).choices("abcdefghijklmnop", k=9))
        number, domain = f"{rng.randrange(10**7):07d}", f"@home{person}.example"
        if person < 900:
            master.append((3 + person, first, last, mailbox + domain, f"555{number}"))
        typo_flags = [rng.random() < 0.4 for _ in range(3)]
        first, mailbox, number = (
            add_typo(text) if has_typo else text
            for text, has_typo in zip((first, mailbox, number), typo_flags)
        )
        rows.append([first, last, mailbox + domain, f"555{number}"])
        if person >= 900 or all(typo_flags[1:]):
            expected[len(rows)] = 3 + person if person < 900 else None
    rows.append(["Nobody", "Known", "stranger@example.org"])
    sheet_rows = [
        ("book", "tab", row_seq, cells) for row_seq, cells in enumerate(rows, start=1)
    ]
    data_dir = write_tables(
        tmp_path,
        source_registry=[(1, "book", "tab")],
        sheet_rows=sheet_rows,
        master_contacts=master,
    )

    scored = {
        row.row_seq: row
        for row in predictions.contact_match_model(spark, data_dir).collect()
    }
    assert (
        tuple(scored.pop(len(rows))) == (1, len(rows), None, 0.0)
        and scored.keys() == expected.keys()
    )
    assert all(
        scored[row_seq].master_row == master_row
        for row_seq, master_row in expected.items()
        if master_row
    )
    is_correct = [
        (scored[row_seq].p_match > 0.5) == bool(master_row)
        for row_seq, master_row in expected.items()
    ]
    assert sum(is_correct) >= 0.98 * len(is_correct)


def test_coincidental_candidate_pairs_are_not_materialized_individually(spark):
    # Unrelated synthetic contacts with consecutive phone numbers, so each has dozens of candidates one digit away.
    master = create_df(
        spark,
        "master_contacts",
        [(3 + n, None, None, None, f"5554816{n:03d}") for n in range(1000)],
    )
    signups = [
        (1, n, "", "", "stranger@example.org", f"7774816{n:03d}") for n in range(1000)
    ]
    shared_dir = Path(urlsplit(get_shared_folder(spark)).path)
    existing = set(shared_dir.iterdir())

    scored = matching.score_matches(
        spark.createDataFrame(signups, ["source_seq", "row_seq", *CONTACT_COLUMNS]),
        master,
    )
    bytes_written = sum(
        file.stat().st_size
        for path in set(shared_dir.iterdir()) - existing
        for file in path.glob("part-*")
    )
    assert scored.dropna().count() == 1000
    assert 0 < bytes_written < 250 * 2000


def test_candidate_pairs_are_counted_once_across_blocks(spark):
    rng = random.Random(5)

    def random_string(alphabet, min_length, max_length):
        return "".join(rng.choices(alphabet, k=rng.randint(min_length, max_length)))

    def make_contacts(alias):
        # Synthetic contacts built from small alphabets, so many values are within a short edit distance.
        rows = [
            (
                n,
                random_string("aé", 0, 3),
                random_string("cd", 1, 2),
                f"{random_string('ef1', 0, 5)}@example.org",
                random_string("12", 8, 8),
            )
            for n in range(150)
        ]
        return spark.createDataFrame(rows, ["id", *CONTACT_COLUMNS]).select(
            "id", matching._build_match_record().alias(alias)
        )

    signups = make_contacts("signup").withColumn("unmatched", F.col("id") % 2 == 0)
    contacts = make_contacts("contact").withColumnRenamed("id", "master_row")
    fields = ["name", "mailbox", "number", "mailbox_digits"]
    distances = (
        F.levenshtein(f"signup.{field}", f"contact.{field}") for field in fields
    )
    all_pairs = (
        signups.crossJoin(contacts)
        .select(*(F.when(d > 3, 3).otherwise(d) for d in distances))
        .toDF(*fields)
    )
    expected = all_pairs.where(F.least(*fields[:3]) <= 1).groupBy(*fields).count()
    comparisons = matching._compare_candidate_pairs(
        signups, contacts, block_contacts=150
    ).where("pairs > 0")
    assert_results_equal(
        comparisons.groupBy(*fields).agg(F.sum("pairs").alias("count")), expected
    )
