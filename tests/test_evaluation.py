"""Check AUROC, confidence intervals and calibration against brute force, and sketches against exact counts."""

import numpy as np
import pytest

from tests.brute_force import brute_force_auroc
from tests.comparing import run_sql
from tests.invented import make_dataframes, make_synthetic_study
from wardsight.operators import evaluation
from wardsight.operators.calibration import calibrate
from wardsight.operators.frames import create_local_df
from wardsight.plans import (
    data_quality,
    keywords,
    shared_sql,
    validation,
    validation_sql,
)


def scored(spark, pairs):
    return create_local_df(spark, pairs, "score double, label int")


@pytest.mark.parametrize(
    ("pairs", "expected"),
    [
        ([(0.9, 1), (0.5, 1), (0.5, 0), (0.1, 0)], 0.875),
        ([(0.0, 1), (-0.0, 0)], 0.5),
        ([(1.0, 1)], None),
        ([], None),
    ],
)
def test_auroc_counts_ties_as_half_and_is_null_without_both_classes(
    spark, pairs, expected
):
    assert evaluation.auroc(scored(spark, pairs)).first().auroc == expected


def test_auroc_across_range_partitions_matches_brute_force(spark, as_if_large):
    rng = np.random.default_rng(2)
    labels = rng.integers(2, size=4000)
    scores = np.where(
        rng.random(4000) < 1 / 3,
        1e6,
        1e6 + (labels + rng.normal(size=4000)).round(2) * 1e-6,
    )
    df = scored(spark, zip(scores.tolist(), labels.tolist(), strict=True))
    expected = brute_force_auroc(scores, labels)
    assert evaluation.auroc(df).first().auroc == pytest.approx(expected, abs=1e-12)
    assert evaluation.approximate_auroc(df, []).first().auroc == pytest.approx(
        expected, abs=0.008
    )


def test_auroc_interval_matches_patient_level_bootstrap(spark, small_tables):
    scores_pdf = validation.baseline_margin_scores(spark, small_tables).toPandas()
    patient_indices = list(scores_pdf.groupby("subject_id").indices.values())
    rng = np.random.default_rng(0)
    scores = scores_pdf.score.to_numpy()
    labels = scores_pdf.label.to_numpy()
    aurocs = []
    for _ in range(4000):
        sample = np.concatenate(
            [
                patient_indices[index]
                for index in rng.integers(
                    len(patient_indices), size=len(patient_indices)
                )
            ]
        )
        aurocs.append(brute_force_auroc(scores[sample], labels[sample]))
    lower, upper = np.percentile(aurocs, [2.5, 97.5])
    auroc, *bounds = validation.auroc_bootstrap_interval(spark, small_tables).first()
    assert auroc == pytest.approx(brute_force_auroc(scores, labels))
    assert bounds == pytest.approx([lower, upper], abs=0.1 * (upper - lower))


@pytest.mark.parametrize("coefficient", [1.0, -1.0])
def test_model_comparison_is_paired_by_patient(spark, coefficient):
    tables = make_synthetic_study(120)

    # Each note's word count equals the SAPS II score, so the models rank patients identically or in reverse.
    notes = [
        {
            **stay,
            "row_id": stay["hadm_id"],
            "charttime": stay["intime"],
            "text": "ill " * stay["sapsii"],
        }
        for stay in tables["sapsiiicu"]
    ]
    source = make_dataframes(
        spark,
        **{**tables, "noteevents": notes},
        topic_weights=[{"term": "ill", "weights": [1.0]}],
    )
    row = validation.model_auroc_difference(
        spark, source, {"sapsii": 1}, [coefficient]
    ).first()
    assert row.baseline_auroc > 0.8
    if coefficient > 0:
        assert row[1:] == (row.baseline_auroc, 0, 0, 0)
    else:
        assert row.notes_auroc == pytest.approx(1 - row.baseline_auroc)
        assert row.lower_bound < row.difference < row.upper_bound < 0


def test_auroc_difference_interval_matches_patient_level_bootstrap(spark, as_if_large):
    rng = np.random.default_rng(4)
    labels = rng.integers(2, size=200)
    shared_noise = rng.normal(size=200)
    weak_scores, strong_scores = (
        (shared_noise + rng.normal(size=200) + effect_size * labels).round(1)
        for effect_size in (0.5, 1.5)
    )

    def auroc_difference(indices):
        return brute_force_auroc(
            strong_scores[indices], labels[indices]
        ) - brute_force_auroc(weak_scores[indices], labels[indices])

    # Duplicate every patient's row; this must not narrow the interval.
    patients = list(
        zip(
            range(200),
            labels.tolist(),
            weak_scores.tolist(),
            strong_scores.tolist(),
            strict=True,
        )
    )
    df = create_local_df(
        spark, patients * 2, "subject_id bigint, label int, weak double, strong double"
    )
    *_, difference, lower, upper = evaluation.compare_aurocs(
        df, "weak", "strong"
    ).first()
    expected = np.percentile(
        [auroc_difference(rng.integers(200, size=200)) for _ in range(2000)],
        [2.5, 97.5],
    )
    assert difference == pytest.approx(auroc_difference(slice(None)))
    assert [lower, upper] == pytest.approx(expected, abs=0.07 * np.ptp(expected))


def test_calibration_maximises_likelihood(spark, medium_tables):
    pdf = validation.risk_calibration(spark, medium_tables).toPandas()
    residuals = pdf.n_dead - pdf.n_examples * pdf.probability
    log_odds = -np.log(1 / pdf.probability - 1)
    assert [residuals.sum(), residuals @ pdf.score] == pytest.approx([0, 0], abs=1e-7)
    assert np.corrcoef(log_odds, pdf.score)[0, 1] == pytest.approx(1, abs=1e-12)


@pytest.mark.parametrize(
    "pairs",
    [
        [(1.0, 1), (2.0, 1)],
        [(1.0, 1), (2.0, 0)],
        [(1.0, 0), (2.0, 0), (2.0, 1), (3.0, 1)],
        [(1.0, 0), (1.0, 1)],
    ],
    ids=["one class", "separable", "touching", "one score"],
)
def test_calibration_is_null_without_unique_finite_mle(spark, pairs):
    assert {row.probability for row in calibrate(scored(spark, pairs)).collect()} == {
        None
    }


@pytest.fixture(params=["medium_tables", "awkward", "empty_tables"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_approx_note_auroc_is_within_tolerance(spark, folder):
    exact = run_sql(folder, validation_sql.EXACT_NOTE_AUROC).to_pylist()
    estimated = {
        row.category: row.asDict()
        for row in validation.approx_note_auroc(spark, folder).collect()
    }
    assert estimated == {
        row["category"]: pytest.approx(row, abs=0.008) for row in exact
    }


def test_approx_vocabulary_size_is_within_tolerance(spark, folder):
    query = f"""
        WITH {shared_sql.TERMS}
        SELECT year(chartdate) AS chart_year, count(DISTINCT row_id) AS n_notes, list(DISTINCT term) AS words
        FROM noteevents LEFT JOIN unlisted_terms ON note_id = row_id
        WHERE chartdate IS NOT NULL GROUP BY ALL ORDER BY chart_year"""
    estimates = sorted(keywords.approx_vocabulary_size(spark, folder).collect())
    cumulative_terms = set()
    for estimate, exact in zip(
        estimates, run_sql(folder, query).to_pylist(), strict=True
    ):
        terms = set(exact["words"]) - {None}
        cumulative_terms |= terms
        assert estimate[:2] == (exact["chart_year"], exact["n_notes"])
        assert estimate[2:] == pytest.approx(
            (len(terms), len(cumulative_terms)), rel=0.03
        )


def test_approx_frequent_terms_are_within_tolerance(spark, folder):
    query = f"""
        WITH {shared_sql.TERMS}
        SELECT term, count(*) AS n, term IN (SELECT term FROM stop_words) AS listed FROM terms GROUP BY term"""
    exact = {row["term"]: row for row in run_sql(folder, query).to_pylist()}
    total = sum(row["n"] for row in exact.values())
    estimates = keywords.approx_frequent_terms(spark, folder).collect()
    assert {row.term for row in estimates} >= {
        term for term, row in exact.items() if row["n"] >= 0.001 * total
    }
    for row in estimates:
        assert exact[row.term]["n"] >= 0.0005 * total
        assert row[1:] == (
            pytest.approx(exact[row.term]["n"], abs=0.0002 * total),
            total,
            exact[row.term]["listed"],
        )


def test_approx_stay_quantiles_are_within_tolerance(spark, folder):
    query = """
        SELECT first_careunit, list((epoch_us(outtime) - epoch_us(intime)) / 36e8) AS hours
        FROM icustays WHERE outtime > intime GROUP BY ALL"""
    stay_lengths = {
        row["first_careunit"]: np.array(row["hours"])
        for row in run_sql(folder, query).to_pylist()
    }
    rows = data_quality.approx_stay_quantiles(spark, folder).collect()
    assert len(rows) == 5 * len(stay_lengths)
    for unit, pct, n_stays, hours in rows:
        assert n_stays == len(stay_lengths[unit])
        assert hours in stay_lengths[unit]
        assert (
            (stay_lengths[unit] < hours).sum() - 1
            <= n_stays * pct / 100
            <= (stay_lengths[unit] <= hours).sum() + 1
        )
