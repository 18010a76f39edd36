"""Data quality reports for the clinical tables. Review them before relying on a model trained on this data."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    lit,
    map_from_arrays,
    percentile_approx,
    when,
)

from wardsight.functions.clinical import add_hours, hours_between
from wardsight.operators import cohort
from wardsight.operators.frames import union_by_name
from wardsight.operators.skew import lookup_join
from wardsight.sources.tables import SourceLike, Tables

STAY_PERCENTILES = (5, 25, 50, 75, 95)


def source_integrity_report(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Count, per integrity rule, the rows that joins and filters would silently drop, duplicate or mislabel.

    Raises a ``SchemaError`` naming the column if one is missing or has the wrong type.
    """
    tables = Tables(spark, source)
    patient_lookup = tables.patients.select(
        "subject_id", lit(True).alias("has_patient")
    )
    admission_lookup = tables.admissions.select(
        "hadm_id", col("subject_id").alias("admitted_patient")
    )
    missing_patient = "has_patient IS NULL"
    missing_admission = "admitted_patient IS NULL"

    def count_failures(condition: str) -> Column:
        return count_if(expr(condition))

    patient_rules = {
        "patient_incomplete": count_failures("gender IS NULL OR dob IS NULL"),
        "gender_unexpected": count_failures("gender NOT IN ('M', 'F')"),
    }
    admission_rules = {
        "admission_without_patient": count_failures(missing_patient),
        "death_before_admission": count_failures("deathtime < admittime"),
    }
    stay_rules = {
        "stay_without_admission": count_failures(missing_admission),
        "stay_untimed": count_failures("intime IS NULL OR outtime IS NULL"),
        "stay_reversed": count_failures("outtime < intime"),
        "stay_repeated": count("intime") - count_distinct("subject_id", "intime"),
    }
    score_rules = {
        "score_missing": count_failures("sapsii IS NULL"),
        "score_without_patient": count_failures(missing_patient),
    }
    note_rules = {
        "note_without_admission": count_failures(missing_admission),
        "note_wrong_patient": count_failures("admitted_patient != subject_id"),
        "note_untimed": count_failures("charttime IS NULL"),
    }
    return union_by_name(
        [
            _check("patients", tables.patients, patient_rules),
            _check(
                "admissions",
                lookup_join(tables.admissions, patient_lookup, "subject_id", "left"),
                admission_rules,
            ),
            _check(
                "icustays",
                lookup_join(tables.stays, admission_lookup, "hadm_id", "left"),
                stay_rules,
            ),
            _check(
                "sapsiiicu",
                lookup_join(tables.severity, patient_lookup, "subject_id", "left"),
                score_rules,
            ),
            _check(
                "noteevents",
                lookup_join(tables.notes, admission_lookup, "hadm_id", "left"),
                note_rules,
            ),
        ]
    )


def death_label_agreement(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Cross-tabulate patients by the three mortality label definitions that the models use."""
    tables = Tables(spark, source)
    deaths = tables.admissions.filter(col("deathtime").isNotNull())
    first_stay_deaths = lookup_join(
        cohort.first_stays(tables.stays),
        deaths.select("hadm_id"),
        "hadm_id",
        "left_semi",
    )
    flag_dfs = [
        tables.patients.select("subject_id", col("dod").isNotNull().alias("has_dod")),
        deaths.select("subject_id", lit(True).alias("died_in_hospital")),
        first_stay_deaths.select("subject_id", lit(True).alias("died_at_first_stay")),
    ]
    flags = ("has_dod", "died_in_hospital", "died_at_first_stay")
    per_subject = (
        union_by_name(flag_dfs)
        .groupBy("subject_id")
        .agg(*[bool_or(flag).alias(flag) for flag in flags])
    )
    patients = per_subject.filter(col("has_dod").isNotNull()).fillna(False)
    return patients.groupBy(*flags).agg(count("*").alias("n_patients"))


def note_timing_profile(
    spark: SparkSession, source: SourceLike, hours: int = cohort.OBSERVATION_HOURS
) -> DataFrame:
    """Profile note timing relative to the observation cutoff, per note category.

    ``n_saved_late`` counts notes charted before the cutoff but stored at or after it. These leak into
    training, as they would not be available at inference time.
    """
    tables = Tables(spark, source)
    notes = tables.notes.select("hadm_id", "category", "charttime", "storetime")
    pairs = lookup_join(
        notes,
        cohort.deduplicate_tied_stays(cohort.observed_stays(tables.stays, hours)),
        "hadm_id",
    )
    before_cutoff = cohort.charted_within(hours)
    before_entry = col("charttime") < col("intime")
    conditions = {
        "n_pairs": lit(True),
        "n_untimed": col("charttime").isNull(),
        "n_before_entry": before_entry,
        "n_first_day": before_cutoff & ~before_entry,
        "n_after": ~before_cutoff,
        "n_saved_late": before_cutoff
        & (col("storetime") >= add_hours("intime", hours)),
    }
    counts = [
        F.sum(when(cond, col("copies")).otherwise(0)).alias(name)
        for name, cond in conditions.items()
    ]
    return pairs.groupBy("category").agg(*counts)


def approx_stay_quantiles(
    spark: SparkSession,
    source: SourceLike,
    percentiles: Sequence[int] = STAY_PERCENTILES,
) -> DataFrame:
    """Estimate length-of-stay percentiles per care unit, to assess the effect of a minimum-stay filter.

    Each value is an observed length of stay, with a rank error of at most 0.01% of the unit's stays.
    """
    stays = Tables(spark, source).stays.filter(col("outtime") > col("intime"))
    lengths = percentile_approx(
        hours_between("intime", "outtime"), [pct / 100 for pct in percentiles], 10_000
    )
    per_unit = stays.groupBy("first_careunit").agg(
        count("*").alias("n_stays"), lengths.alias("lengths")
    )
    quantiles = explode(map_from_arrays(lit(list(percentiles)), "lengths")).alias(
        "pct", "stay_hours"
    )
    return per_unit.select("*", quantiles).select(
        "first_careunit", "pct", "n_stays", "stay_hours"
    )


def _check(table_name: str, df: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    counts = df.agg(
        count("*").alias("n_checked"),
        *[n_failed.alias(name) for name, n_failed in rules.items()],
    )
    per_rule = counts.unpivot("n_checked", list(rules), "rule_name", "n_failed")
    return per_rule.select(
        "rule_name", lit(table_name).alias("table_name"), "n_checked", "n_failed"
    )
