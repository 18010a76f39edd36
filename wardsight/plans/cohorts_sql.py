"""DuckDB SQL reference queries for the cohort jobs."""

from wardsight.plans.shared_sql import (
    ADULTS,
    FIRST_STAYS,
    LABELLED,
    early_notes_cte,
    uniform_draw_sql,
)

FIRST_ICU_STAYS = f"WITH {FIRST_STAYS} SELECT * FROM first_stays"

ADULT_COHORT = f"WITH {ADULTS} SELECT * FROM adults"

BASELINE_EXAMPLES = f"WITH {ADULTS} SELECT subject_id, gender_code, age_years, sapsii, label FROM examples"

EARLY_NOTES = f"""
WITH {early_notes_cte(24)}
SELECT note_id, stay_id, subject_id, hadm_id, intime, charttime, text FROM early
"""

REBALANCED_ADMISSIONS = f"""
WITH {LABELLED},
marked AS (SELECT *, label = 1 OR {uniform_draw_sql("hadm_id", "keep")} < 0.5 AS kept FROM labelled)
SELECT *, count(*) FILTER (label = 1) OVER () AS n_dead, count(*) FILTER (label = 0 AND kept) OVER () AS n_alive
FROM marked
"""

PATIENT_SPLIT = f"""
WITH {LABELLED}
SELECT *, if({uniform_draw_sql("subject_id", "split")} < 0.7, 'train', 'test') AS split FROM labelled
"""

ATTRITION = f"""
WITH {ADULTS}, {early_notes_cte(24)},
remaining (cohort, step_no, subject_id) AS (
    SELECT 'baseline', 1, subject_id FROM sapsiiicu
    UNION ALL SELECT 'baseline', 2, subject_id FROM sapsiiicu JOIN patients USING (subject_id)
    UNION ALL SELECT 'baseline', 3, subject_id FROM youngest
    UNION ALL SELECT 'baseline', 4, subject_id FROM adults
    UNION ALL SELECT 'baseline', 5, subject_id FROM examples
    UNION ALL SELECT 'notes', 1, subject_id FROM icustays
    UNION ALL SELECT 'notes', 2, subject_id FROM first_stays
    UNION ALL SELECT 'notes', 3, subject_id FROM observed
    UNION ALL SELECT 'notes', 4, subject_id FROM observed
              WHERE stay_id IN (SELECT stay_id FROM early JOIN admissions USING (hadm_id))
),
steps (cohort, step_no) AS (
    SELECT 'baseline', unnest([1, 2, 3, 4, 5]) UNION ALL SELECT 'notes', unnest([1, 2, 3, 4])
)
SELECT steps.cohort, steps.step_no, count(remaining.step_no) AS n_rows, count(DISTINCT subject_id) AS n_patients
FROM steps LEFT JOIN remaining USING (cohort, step_no)
GROUP BY steps.cohort, steps.step_no
"""

SIZES_BY_HORIZON = f"""
WITH {early_notes_cte(*range(12, 241, 12))}, {LABELLED},
included AS (SELECT DISTINCT horizon_hours, hadm_id, label FROM early JOIN labelled USING (hadm_id))
SELECT horizon_hours,
       (SELECT count(*) FROM observed WHERE horizon_hours = h.horizon_hours) AS n_stays,
       (SELECT count(*) FROM early WHERE horizon_hours = h.horizon_hours) AS n_notes,
       (SELECT count(*) FROM included WHERE horizon_hours = h.horizon_hours AND label = 1) AS n_dead,
       (SELECT count(*) FROM included WHERE horizon_hours = h.horizon_hours AND label = 0) AS n_alive
FROM horizons h
"""

CHARACTERISTICS = f"""
WITH {ADULTS}
SELECT label, count(*) AS n_examples, count(DISTINCT subject_id) AS n_patients, avg(gender_code) AS mean_gender_code,
       median(age_years::DOUBLE) AS median_age_years, avg(sapsii) AS mean_sapsii,
       median(sapsii::DOUBLE) AS median_sapsii, stddev_samp(sapsii) AS sd_sapsii
FROM examples
GROUP BY label
"""
