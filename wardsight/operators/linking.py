"""Link exported notes to admissions and assign ids that don't collide with those in the note table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, struct, when

from wardsight.operators.dump import EXPORT_ORDER, NOTE_KEY_COLUMNS
from wardsight.operators.frames import union_by_name
from wardsight.operators.ranking import add_row_numbers
from wardsight.operators.skew import lookup_join
from wardsight.sources.store import StoredTable


def link_to_admissions(
    exported_notes: DataFrame, admissions: DataFrame, stays: DataFrame
) -> DataFrame:
    """Add each note's ``admission`` and that admission's ``patient``, or the ``reason`` it can't be linked.

    A note without a ``hadm_id`` is matched to the unique admission in which its patient entered a unit at the
    note's ``intime``. The reasons are 'no_stay', 'several_admissions', 'unknown_admission' and 'other_patient'.
    """
    stay_lookup = stays.groupBy("subject_id", "intime").agg(
        F.min("hadm_id").alias("one"), F.max("hadm_id").alias("other")
    )
    with_admission = lookup_join(
        exported_notes, stay_lookup, ["subject_id", "intime"], "left"
    )
    with_admission = with_admission.withColumn(
        "admission", expr("coalesce(hadm_id, IF(one = other, one, NULL))")
    )
    patient_lookup = admissions.selectExpr(
        "hadm_id AS admission", "subject_id AS patient"
    )
    linked = lookup_join(with_admission, patient_lookup, "admission", "left")
    reason = (
        when(
            col("admission").isNull(),
            expr("IF(one IS NULL, 'no_stay', 'several_admissions')"),
        )
        .when(col("patient").isNull(), "unknown_admission")
        .when(col("patient") != col("subject_id"), "other_patient")
    )
    return linked.select(
        *exported_notes.columns, "admission", "patient", reason.alias("reason")
    )


def assign_stable_ids(
    exported_notes: DataFrame, reserved_ids: DataFrame, registry: StoredTable
) -> DataFrame:
    """Add a surrogate ``row_id`` that isn't in ``reserved_ids`` and is stable across versions of a note.

    Ids are persisted in the registry, keyed by ``identity``. New ids descend from below both zero and all
    existing ids, so they can't collide with the note table's own increasing ids.
    """
    notes = exported_notes.withColumn("identity", struct(*NOTE_KEY_COLUMNS))
    unassigned_notes, used_ids = notes, reserved_ids
    if registry.exists():
        unassigned_notes = notes.join(
            registry.read().join(reserved_ids, "row_id", "left_anti"),
            "identity",
            "left_anti",
        )
        used_ids = union_by_name([reserved_ids, registry.read()])
    min_id = min(used_ids.agg(F.min("row_id")).first()[0] or 0, 0)
    numbered = add_row_numbers(
        unassigned_notes.select("identity", *EXPORT_ORDER),
        struct(*EXPORT_ORDER),
        "number",
        start=1,
    )
    registry.merge(
        numbered.select("identity", (min_id - col("number")).alias("row_id"))
    )
    return notes.join(registry.read(), "identity").drop("identity")
