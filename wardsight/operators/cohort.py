"""Cohort selection, features available at prediction time, and mortality labels."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    floor,
    lit,
    sequence,
    to_date,
    unix_date,
    when,
)

from wardsight.functions.clinical import age_at, death_label, gender_code, add_hours
from wardsight.operators.ranking import get_earliest_rows
from wardsight.operators.skew import lookup_join

OBSERVATION_HOURS = 24
ADULT_AGE = 18
STAY_PERIOD = ("hadm_id", "intime", "outtime")
BASELINE_FEATURES = ("gender_code", "age_years", "sapsii")
DEMOGRAPHIC_FEATURES = ("gender_code", "age", "sapsii")


def first_stays(stays: DataFrame) -> DataFrame:
    """Return each patient's stays with the earliest ``intime``, including ties."""
    stays = stays.select("stay_id", "subject_id", "hadm_id", "intime", "outtime")
    return get_earliest_rows(stays, "subject_id", col("intime"))


def stay_exceeds_hours(hours: int) -> Column:
    """Return whether the length of stay exceeds ``hours``."""
    return add_hours("intime", hours) < col("outtime")


def charted_within(hours: int) -> Column:
    """Return whether a note was charted before ``intime`` plus ``hours``, including before the stay began."""
    return col("charttime") < add_hours("intime", hours)


def observed_stays(stays: DataFrame, hours: int = OBSERVATION_HOURS) -> DataFrame:
    """Return the first stays that extend past the observation window."""
    return first_stays(stays).filter(stay_exceeds_hours(hours))


def deduplicate_tied_stays(stays: DataFrame, *extra_keys: str) -> DataFrame:
    """Deduplicate stays by admission, ``intime`` and ``extra_keys``, storing the row count in ``copies``."""
    grouped = stays.groupBy("hadm_id", "intime", *extra_keys)
    return grouped.agg(F.min("stay_id").alias("stay_id"), count("*").alias("copies"))


def join_notes_before_cutoff(
    notes: DataFrame, stays: DataFrame, hours: int = OBSERVATION_HOURS
) -> DataFrame:
    """Join notes to stays on admission, keeping those charted before the stay's observation cutoff."""
    valid_notes = notes.drop("subject_id").dropna(subset=["hadm_id", "charttime"])
    return lookup_join(valid_notes, stays, "hadm_id").filter(charted_within(hours))


def early_notes(
    notes: DataFrame, stays: DataFrame, hours: int = OBSERVATION_HOURS
) -> DataFrame:
    """Return the notes available ``hours`` into a first stay, for patients still in the unit at that time.

    A note appears once per tied first stay, and ``subject_id`` is taken from the stay.
    """
    return join_notes_before_cutoff(notes, observed_stays(stays, hours), hours)


def early_notes_with_counts(
    notes: DataFrame, stays: DataFrame, hours: int = OBSERVATION_HOURS
) -> DataFrame:
    """Like :func:`early_notes`, but return each note once, with the number of tied stays in ``copies``.

    The keyword and topic operators weight each note by ``copies`` while reading it only once.
    """
    return join_notes_before_cutoff(
        notes, deduplicate_tied_stays(observed_stays(stays, hours)), hours
    )


def early_notes_by_horizon(
    notes: DataFrame, stays: DataFrame, horizons: Sequence[int]
) -> DataFrame:
    """Return one row, with ``copies``, per early note that qualifies for any of the horizons.

    A note qualifies from ``first_horizon`` to ``last_horizon``. Aggregate by those two columns and
    then call :func:`explode_horizons` to avoid rereading the text for each horizon.
    """
    first_horizon = coalesce(
        *[when(charted_within(hours), hours) for hours in sorted(horizons)]
    )
    observed = observed_stays(stays, min(horizons)).withColumn(
        "last_horizon", last_horizon(horizons)
    )
    joined = join_notes_before_cutoff(
        notes, deduplicate_tied_stays(observed, "last_horizon"), max(horizons)
    )
    return joined.withColumn("first_horizon", first_horizon).filter(
        col("first_horizon") <= col("last_horizon")
    )


def last_horizon(horizons: Sequence[int]) -> Column:
    """Return the longest horizon that a stay exceeds, or null if there is none."""
    return coalesce(
        *[
            when(stay_exceeds_hours(hours), hours)
            for hours in sorted(horizons, reverse=True)
        ]
    )


def explode_horizons(df: DataFrame, horizons: Sequence[int]) -> DataFrame:
    """Explode each row into one row per ``horizon_hours`` from its ``first_horizon`` to its ``last_horizon``."""
    exploded = df.withColumn("horizon_hours", explode(lit(sorted(set(horizons)))))
    in_range = col("horizon_hours").between(col("first_horizon"), col("last_horizon"))
    return exploded.filter(in_range).drop("first_horizon", "last_horizon")


def join_notes_during_stays(notes: DataFrame, stays: DataFrame) -> DataFrame:
    """Join each note to every ``STAY_PERIOD`` of its admission that contains its chart time.

    Stays are deduplicated by period. The range join is binned by admission and week, so an admission
    with many stays and many notes only compares those that are close in time.
    """

    def week_bin(time_col: str) -> Column:
        return floor(unix_date(to_date(time_col)) / 7)

    periods = (
        stays.filter(col("intime") < col("outtime")).select(*STAY_PERIOD).distinct()
    )
    stay_weeks = periods.withColumn(
        "week", explode(sequence(week_bin("intime"), week_bin("outtime")))
    )
    note_weeks = notes.dropna(subset=["hadm_id", "charttime"]).withColumn(
        "week", week_bin("charttime")
    )
    during_stay = (col("intime") <= col("charttime")) & (
        col("charttime") < col("outtime")
    )
    return (
        lookup_join(note_weeks, stay_weeks, ["hadm_id", "week"])
        .filter(during_stay)
        .drop("week")
    )


def first_scored_stays(patients: DataFrame, severity: DataFrame) -> DataFrame:
    """Return each patient's earliest scored stays, keeping all that begin on the same day."""
    earliest_stays = get_earliest_rows(severity, "subject_id", to_date("intime"))
    joined = lookup_join(
        earliest_stays, patients.filter(col("dob").isNotNull()), "subject_id"
    )
    return joined.select(
        "subject_id",
        "gender",
        age_at("intime", "dob").alias("age"),
        "sapsii",
        "dod",
        "outtime",
    )


def is_adult(min_age: float = ADULT_AGE) -> Column:
    """Return whether ``age`` is strictly greater than ``min_age``."""
    return col("age") > min_age


def adult_cohort(
    patients: DataFrame, severity: DataFrame, min_age: float = ADULT_AGE
) -> DataFrame:
    """Return the first scored stays of adults. Patients first scored as children are excluded entirely."""
    return first_scored_stays(patients, severity).filter(is_adult(min_age))


def has_all_features() -> Column:
    """Return whether a cohort row has the non-null features required for encoding."""
    return col("gender").isNotNull() & col("sapsii").isNotNull()


def count_incomplete(cohort: DataFrame) -> int:
    """Count the cohort rows that :func:`encode_demographics` drops because of a null feature."""
    return cohort.filter(~has_all_features()).count()


def encode_demographics(cohort: DataFrame) -> DataFrame:
    """Keep the complete cohort rows, adding ``gender_code`` and the truncated ``age_years``."""
    encoded_cols = {
        "gender_code": gender_code("gender"),
        "age_years": col("age").cast("int"),
    }
    return cohort.filter(has_all_features()).withColumns(encoded_cols)


def baseline_examples(cohort: DataFrame) -> DataFrame:
    """Return baseline features for the complete cohort rows, labelled by any recorded death."""
    return encode_demographics(cohort).select(
        "subject_id", *BASELINE_FEATURES, death_label("dod").alias("label")
    )


def label_admissions(admissions: DataFrame, *extra_cols: str) -> DataFrame:
    """Return ``(hadm_id, subject_id, label)`` and ``extra_cols``. The label indicates death during that admission."""
    return admissions.select(
        "hadm_id", "subject_id", death_label("deathtime").alias("label"), *extra_cols
    )


def relabel_by_patient(
    examples: DataFrame, records: DataFrame, death_time_col: str
) -> DataFrame:
    """Set ``label`` to whether any of the patient's records has a time of death."""
    deaths = (
        records.groupBy("subject_id")
        .agg(F.min(death_time_col).alias("_death"))
        .dropna()
    )
    joined = lookup_join(examples, deaths, "subject_id", "left")
    return joined.withColumn("label", death_label("_death")).select(*examples.columns)


def build_feature_vector(columns: Sequence[str]) -> Column:
    """Numeric columns as one unscaled array<double>."""
    return array(*[col(column).cast("double") for column in columns])
