"""Tests for cohort boundary conditions and deterministic sampling."""

import math
from datetime import datetime

import pytest
from pyspark.sql.functions import desc

from tests.invented import timestamp_at, make_dataframes
from tests.settings import physical_plan
from wardsight.operators import sampling
from wardsight.plans import cohorts


def test_observation_window_bounds_are_exclusive(spark):
    one_second = 1 / 3600
    cases = [
        (-5, 48),
        (24 - one_second, 24 + one_second),
        (24, 48),
        (1, 24),
        (None, 48),
        (1, None),
    ]
    rows = [
        {
            "row_id": key,
            "subject_id": key,
            "hadm_id": key,
            "intime": timestamp_at(0),
            "outtime": timestamp_at(out_hour),
            "charttime": timestamp_at(chart_hour),
        }
        for key, (chart_hour, out_hour) in enumerate(cases)
    ]
    source = make_dataframes(spark, noteevents=rows, icustays=rows)
    assert sorted(
        row.note_id for row in cohorts.early_notes(spark, source).collect()
    ) == [0, 1]
    assert sorted(
        row.note_id for row in cohorts.early_notes(spark, source, hours=12).collect()
    ) == [0, 3]


def test_adult_cohort_requires_age_over_6570_days_on_first_scored_day(spark, caplog):
    stays = {
        1: [(datetime(2017, 12, 27, 23), 10)],
        2: [(datetime(2017, 12, 28), 20)],
        3: [(datetime(2010, 1, 1), 30), (datetime(2030, 1, 1), 31)],
        4: [(datetime(2030, 1, 1, 1), 40), (datetime(2030, 1, 1, 20), 41), (None, 42)],
        5: [(datetime(2030, 1, 1), None), (datetime(2031, 1, 1), 51)],
    }
    patients = [
        {"subject_id": subject_id, "gender": "M", "dob": datetime(2000, 1, 1)}
        for subject_id in stays
    ]
    scores = [
        {"subject_id": subject_id, "intime": intime, "sapsii": score}
        for subject_id in stays
        for intime, score in stays[subject_id]
    ]
    with caplog.at_level("INFO", "wardsight"):
        examples_df = cohorts.baseline_examples(
            spark, make_dataframes(spark, patients=patients, sapsiiicu=scores)
        )
    assert sorted(examples_df.collect()) == [
        (2, 0, 18, 20, 0),
        (4, 0, 30, 40, 0),
        (4, 0, 30, 41, 0),
    ]
    assert "1 rows of the adult cohort are left out" in caplog.text


@pytest.fixture
def admissions(spark):
    rows = [
        {
            "hadm_id": hadm_id,
            "subject_id": hadm_id // 3,
            "admittime": timestamp_at(0),
            "deathtime": None if hadm_id % 10 else timestamp_at(1),
        }
        for hadm_id in range(6000)
    ]
    return make_dataframes(spark, admissions=rows)["admissions"]


@pytest.mark.parametrize("fraction", [0.5, 0.2])
def test_rebalancing_keeps_all_deaths_and_downsamples_survivors(
    spark, admissions, fraction
):
    rows = cohorts.rebalanced_admissions(
        spark, {"admissions": admissions}, fraction
    ).collect()
    n_alive = sum(row.kept for row in rows if row.label == 0)
    assert all(row.kept for row in rows if row.label == 1)
    assert abs(n_alive - fraction * 5400) < 2 * math.sqrt(5400)
    assert {(row.n_dead, row.n_alive) for row in rows} == {(600, n_alive)}


def test_split_is_grouped_by_patient_and_deterministic_per_seed(spark, admissions):
    def collect_assignments(df, seed=11):
        split_df = cohorts.train_test_split(spark, {"admissions": df}, seed=seed)
        return {(row.subject_id, row.split) for row in split_df.collect()}

    assignments = collect_assignments(admissions)
    assert len(assignments) == 2000
    assert abs(
        sum(split == "train" for _, split in assignments) - 1400
    ) < 2 * math.sqrt(2000)
    assert (
        collect_assignments(admissions.orderBy(desc("hadm_id")).repartition(7))
        == assignments
    )
    assert collect_assignments(admissions, seed=12) != assignments


def test_sampling_rejects_out_of_range_fraction(spark):
    with pytest.raises(ValueError, match="between 0 and 1"):
        sampling.is_sampled(50)


def test_note_counts_prune_text_column(spark, small_tables):
    for job in (cohorts.cohort_by_horizon, cohorts.cohort_attrition):
        assert "text#" not in physical_plan(job(spark, small_tables))
