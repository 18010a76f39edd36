"""Select, label, sample and describe study cohorts."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    lit,
    median,
    stddev_samp,
    struct,
)

from wardsight.operators import cohort, sampling
from wardsight.operators.frames import union_by_name, add_placeholder_rows
from wardsight.operators.skew import lookup_join
from wardsight.plans.shared import (
    load_adult_cohort_with_incomplete_count,
    load_baseline_examples,
)
from wardsight.sources.scratch import checkpoint
from wardsight.sources.tables import SourceLike, Tables

CANDIDATE_HORIZONS = tuple(range(12, 241, 12))


def first_icu_stays(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Select each patient's first ICU stay. Stays that tie for first are all kept."""
    return cohort.first_stays(Tables(spark, source).stays)


def adult_first_stay_cohort(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Select patients who were over 18 at their first scored stay, with their age and severity at that stay."""
    tables = Tables(spark, source)
    return cohort.adult_cohort(tables.patients, tables.severity)


def baseline_examples(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Encode the adult cohort as numeric examples labelled by any recorded death.

    Rows with a missing gender or severity are dropped, and their count is logged.
    """
    adults, _ = load_adult_cohort_with_incomplete_count(Tables(spark, source))
    return cohort.baseline_examples(adults)


def early_notes(
    spark: SparkSession, source: SourceLike, hours: int = cohort.OBSERVATION_HOURS
) -> DataFrame:
    """Select the notes available ``hours`` into a first stay, for patients still in the ICU at that time."""
    tables = Tables(spark, source)
    stay_notes = cohort.early_notes(tables.notes, tables.stays, hours)
    return stay_notes.select(
        "note_id", "stay_id", "subject_id", "hadm_id", "intime", "charttime", "text"
    )


def rebalanced_admissions(
    spark: SparkSession,
    source: SourceLike,
    fraction: float = sampling.SURVIVOR_FRACTION,
    seed: int = sampling.SEED,
) -> DataFrame:
    """Flag all deaths and a reproducible random ``fraction`` of survivors as ``kept``, and add their class counts."""
    labelled = cohort.label_admissions(Tables(spark, source).admissions)
    flagged = labelled.withColumn("kept", sampling.is_sampled(fraction, seed))
    counts = (
        sampling.class_counts(flagged.filter("kept"))
        .select(struct("n_dead", "n_alive"))
        .scalar()
    )
    return flagged.withColumn("counts", counts).select(
        *flagged.columns, "counts.n_dead", "counts.n_alive"
    )


def train_test_split(
    spark: SparkSession,
    source: SourceLike,
    train_fraction: float = sampling.TRAIN_FRACTION,
    seed: int = sampling.SEED,
) -> DataFrame:
    """Split labelled admissions by patient into reproducible training and test sets."""
    labelled = cohort.label_admissions(Tables(spark, source).admissions)
    return labelled.withColumn("split", sampling.patient_split(train_fraction, seed))


def cohort_attrition(
    spark: SparkSession, source: SourceLike, hours: int = cohort.OBSERVATION_HOURS
) -> DataFrame:
    """Count the rows and patients remaining after each inclusion criterion.

    Baseline cohort steps: scored stays, matched to a patient, at the lowest age, adults only, complete
    features. Notes cohort steps: all stays, first stays, longer than ``hours``, admitted with an early note.
    """
    tables = Tables(spark, source)
    include_all = lit(True)
    known_patients = tables.patients.select("subject_id", include_all.alias("is_known"))
    scores = lookup_join(tables.severity, known_patients, "subject_id", "left")
    first_scored_stays = cohort.first_scored_stays(tables.patients, tables.severity)
    is_eligible = cohort.is_adult() & cohort.has_all_features()

    earliest_notes = tables.notes.groupBy("hadm_id").agg(
        F.min("charttime").alias("charttime")
    )
    admission_notes = earliest_notes.join(tables.admissions, "hadm_id", "left_semi")
    first_stays = lookup_join(
        cohort.first_stays(tables.stays), admission_notes, "hadm_id", "left"
    )
    is_observed = cohort.stay_exceeds_hours(hours)
    return union_by_name(
        [
            _count_attrition_steps(
                "baseline", scores, {1: include_all, 2: col("is_known")}
            ),
            _count_attrition_steps(
                "baseline",
                first_scored_stays,
                {3: include_all, 4: cohort.is_adult(), 5: is_eligible},
            ),
            _count_attrition_steps("notes", tables.stays, {1: include_all}),
            _count_attrition_steps(
                "notes",
                first_stays,
                {
                    2: include_all,
                    3: is_observed,
                    4: is_observed & cohort.charted_within(hours),
                },
            ),
        ]
    )


def cohort_by_horizon(
    spark: SparkSession,
    source: SourceLike,
    horizons: Sequence[int] = CANDIDATE_HORIZONS,
) -> DataFrame:
    """Compute the notes cohort's size and class counts per candidate horizon, to help choose which to model."""
    tables = Tables(spark, source)
    range_cols = ("first_horizon", "last_horizon")
    stays = cohort.observed_stays(tables.stays, min(horizons)).withColumns(
        {
            "first_horizon": lit(min(horizons)),
            "last_horizon": cohort.last_horizon(horizons),
        }
    )
    stay_counts = cohort.explode_horizons(
        stays.groupBy(*range_cols).agg(count("*").alias("n_stays")), horizons
    )

    stay_notes = cohort.early_notes_by_horizon(tables.notes, tables.stays, horizons)
    note_counts = cohort.explode_horizons(
        stay_notes.groupBy("hadm_id", *range_cols).agg(F.sum("copies").alias("count")),
        horizons,
    )
    per_admission = note_counts.groupBy("hadm_id", "horizon_hours").agg(
        F.sum("count").alias("n_notes")
    )
    labelled = per_admission.join(
        cohort.label_admissions(tables.admissions), "hadm_id", "left"
    )

    rows = add_placeholder_rows(
        union_by_name([stay_counts, labelled]), "horizon_hours", horizons
    )
    return rows.groupBy("horizon_hours").agg(
        *[coalesce(F.sum(name), lit(0)).alias(name) for name in ("n_stays", "n_notes")],
        *sampling.class_count_columns(),
    )


def cohort_characteristics(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Summarise the baseline cohort's size, gender, age and severity by outcome.

    The medians are exact. Spark computes them from value counts, and ages and scores have low cardinality.
    """
    examples = checkpoint(load_baseline_examples(Tables(spark, source)))
    counts = examples.groupBy("label").agg(
        count("*").alias("n_examples"), count_distinct("subject_id").alias("n_patients")
    )
    statistics = examples.groupBy("label").agg(
        avg("gender_code").alias("mean_gender_code"),
        median("age_years").alias("median_age_years"),
        avg("sapsii").alias("mean_sapsii"),
        median("sapsii").alias("median_sapsii"),
        stddev_samp("sapsii").alias("sd_sapsii"),
    )
    return counts.join(statistics, "label")


def _count_attrition_steps(
    cohort_name: str, df: DataFrame, steps: Mapping[int, Column]
) -> DataFrame:
    """Count the rows and patients that satisfy each step's condition, in a single pass."""
    per_patient = df.groupBy("subject_id").agg(
        *[count_if(condition).alias(f"n{step}") for step, condition in steps.items()]
    )
    count_exprs = (
        f"named_struct('step_no', {step}, 'n_rows', coalesce(sum(n{step}), 0), "
        f"'n_patients', count_if(n{step} > 0 AND subject_id IS NOT NULL))"
        for step in steps
    )
    totals = per_patient.selectExpr(f"array({', '.join(count_exprs)}) AS steps")
    return totals.select(lit(cohort_name).alias("cohort"), inline("steps"))
