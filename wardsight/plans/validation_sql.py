"""DuckDB reference queries for the jobs that evaluate pretrained classifiers."""

from wardsight.plans.shared_sql import (
    ADULTS,
    FIRST_STAYS,
    LABELLED,
    NOTE_SCORES,
    auroc_by_ranks_sql,
    early_notes_cte,
)

_SCORED = f"""{ADULTS},
scored AS (
    SELECT *, (0.75 * sapsii + 0.0625 * age_years - 0.125 * gender_code)::DOUBLE AS score,
           age_years // 10 * 10 AS age_decade
    FROM examples
)"""

RISK_RANKS = f"""
WITH {_SCORED}
SELECT subject_id, label, score, rank() OVER (ORDER BY score DESC) AS risk_rank FROM scored
"""

AUROC_BY_PREDICTOR = f"""
WITH {_SCORED},
predictors AS (SELECT unnest(['score', 'sapsii', 'age_years', 'gender_code']) AS predictor),
ranked_by AS (
    SELECT label, unnest(['score', 'sapsii', 'age_years', 'gender_code']) AS predictor,
           unnest([scored.score, sapsii, age_years, gender_code]) AS score
    FROM scored
)
SELECT predictor, coalesce(n_dead, 0) AS n_dead, coalesce(n_alive, 0) AS n_alive, auroc
FROM predictors LEFT JOIN ({auroc_by_ranks_sql("ranked_by", "predictor")}) USING (predictor)
"""

ROC_CURVE = f"""
WITH {_SCORED},
alarms AS (
    SELECT DISTINCT score AS threshold,
           count(*) FILTER (label = 1) OVER (ORDER BY score DESC) AS tp,
           count(*) FILTER (label = 0) OVER (ORDER BY score DESC) AS fp
    FROM scored
)
SELECT *, tp / nullif(max(tp) OVER (), 0) AS tpr, fp / nullif(max(fp) OVER (), 0) AS fpr, tp / (tp + fp) AS ppv
FROM alarms
"""

AUROC_BY_SUBGROUP = (
    f"""WITH {_SCORED} {auroc_by_ranks_sql("scored", "gender_code, age_decade")}"""
)

AUROC_BY_HORIZON = f"""
WITH {NOTE_SCORES}, {early_notes_cte(12, 24, 48, 72)}, {LABELLED},
scored AS (
    SELECT horizon_hours, hadm_id, label, sum(score) / count(*) AS score
    FROM early JOIN note_scores USING (note_id) JOIN labelled USING (hadm_id)
    GROUP BY horizon_hours, hadm_id, label
)
SELECT horizon_hours, coalesce(n_dead, 0) AS n_dead, coalesce(n_alive, 0) AS n_alive, auroc
FROM horizons LEFT JOIN ({auroc_by_ranks_sql("scored", "horizon_hours")}) USING (horizon_hours)
"""

FIRST_ALARMS = f"""
WITH {NOTE_SCORES}, {FIRST_STAYS},
stays AS (
    SELECT first_stays.*, deathtime FROM first_stays JOIN admissions USING (hadm_id) WHERE intime < outtime
),
risks AS (
    SELECT stay_id, greatest(storetime, intime) AS moment,
           avg(score) OVER (PARTITION BY stay_id ORDER BY moment) AS risk
    FROM stays JOIN noteevents USING (hadm_id) JOIN note_scores ON note_id = row_id
    WHERE storetime < outtime
)
SELECT stay_id, hadm_id, (deathtime IS NOT NULL)::INTEGER AS label, count(moment) AS n_notes, max(risk) AS peak_risk,
       min(moment) FILTER (risk > 0) AS alarm_time, (epoch_us(deathtime) - epoch_us(alarm_time)) / 3.6e9 AS lead_hours
FROM stays LEFT JOIN risks USING (stay_id)
GROUP BY stay_id, hadm_id, deathtime
"""

EXACT_NOTE_AUROC = f"""
WITH {NOTE_SCORES}, {LABELLED},
scored AS (
    SELECT category, label, score FROM noteevents JOIN labelled USING (hadm_id) JOIN note_scores ON note_id = row_id
)
{auroc_by_ranks_sql("scored", "category")}
"""

TERM_EXPLANATIONS = f"""
WITH {NOTE_SCORES},
sizes AS (SELECT hadm_id, count(*) AS n_notes FROM noteevents GROUP BY hadm_id),
contributions AS (
    SELECT hadm_id, term, count(*) AS n_occurrences, count(*) * effect / n_notes AS contribution
    FROM tokens JOIN effects USING (term) JOIN sizes USING (hadm_id)
    GROUP BY hadm_id, term, effect, n_notes
)
SELECT hadm_id,
       (row_number() OVER (PARTITION BY hadm_id ORDER BY round(contribution, 9) DESC, term))::INTEGER AS term_rank,
       term, n_occurrences, contribution
FROM contributions
WHERE contribution > 0
QUALIFY term_rank <= 5
"""
