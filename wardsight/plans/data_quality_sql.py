"""DuckDB reference queries for the data quality reports."""

from wardsight.plans.shared_sql import FIRST_STAYS, early_notes_cte

_MISSING_PATIENT = (
    "NOT EXISTS (SELECT 1 FROM patients p WHERE p.subject_id = t.subject_id)"
)
_MISSING_ADMISSION = (
    "NOT EXISTS (SELECT 1 FROM admissions a WHERE a.hadm_id = t.hadm_id)"
)
_PATIENT_MISMATCH = "EXISTS (SELECT 1 FROM admissions a WHERE a.hadm_id = t.hadm_id AND a.subject_id <> t.subject_id)"
_RULES = (
    ("patient_incomplete", "patients", "gender IS NULL OR dob IS NULL"),
    ("gender_unexpected", "patients", "gender <> 'M' AND gender <> 'F'"),
    ("admission_without_patient", "admissions", _MISSING_PATIENT),
    ("death_before_admission", "admissions", "deathtime < admittime"),
    ("stay_without_admission", "icustays", _MISSING_ADMISSION),
    ("stay_untimed", "icustays", "intime IS NULL OR outtime IS NULL"),
    ("stay_reversed", "icustays", "outtime < intime"),
    (
        "stay_repeated",
        "icustays",
        "intime IS NOT NULL AND row_number() OVER (PARTITION BY subject_id, intime) > 1",
    ),
    ("score_missing", "sapsiiicu", "sapsii IS NULL"),
    ("score_without_patient", "sapsiiicu", _MISSING_PATIENT),
    ("note_without_admission", "noteevents", _MISSING_ADMISSION),
    ("note_wrong_patient", "noteevents", _PATIENT_MISMATCH),
    ("note_untimed", "noteevents", "charttime IS NULL"),
)

INTEGRITY_FAILURES = "\nUNION ALL\n".join(
    f"SELECT '{rule}' AS rule_name, '{table}' AS table_name, count(*) AS n_checked, "
    f"count(*) FILTER (fails) AS n_failed FROM (SELECT {condition} AS fails FROM {table} t)"
    for rule, table, condition in _RULES
)

LABEL_AGREEMENT = f"""
WITH {FIRST_STAYS},
fatal AS (SELECT * FROM admissions WHERE deathtime IS NOT NULL),
flags AS (
    SELECT dod IS NOT NULL AS has_dod,
           subject_id IN (SELECT subject_id FROM fatal) AS died_in_hospital,
           subject_id IN (SELECT s.subject_id FROM first_stays s JOIN fatal USING (hadm_id)) AS died_at_first_stay
    FROM patients
)
SELECT *, count(*) AS n_patients FROM flags GROUP BY ALL
"""

NOTE_TIMING = f"""
WITH {early_notes_cte(24)}
SELECT category, count(*) AS n_pairs,
       count(*) FILTER (charttime IS NULL) AS n_untimed,
       count(*) FILTER (charttime < intime) AS n_before_entry,
       count(*) FILTER (charttime >= intime AND charttime < cutoff) AS n_first_day,
       count(*) FILTER (charttime >= cutoff) AS n_after,
       count(*) FILTER (charttime < cutoff AND storetime >= cutoff) AS n_saved_late
FROM noteevents JOIN observed USING (hadm_id)
GROUP BY category
"""
