"""DuckDB reference queries for the jobs that apply a stored topic model."""

from wardsight.plans.shared_sql import (
    ADULTS,
    LABELLED,
    NOTE_VALUES,
    TOKENS,
    TOPIC_ENTRIES,
    early_notes_cte,
)

TOP_TERMS = f"""
WITH {TOPIC_ENTRIES},
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY topic ORDER BY weight DESC, term) AS place,
           sum(weight) OVER (PARTITION BY topic) AS total
    FROM entries
    WHERE weight > 0
)
SELECT topic, place::INTEGER AS term_rank, term, weight / total AS weight FROM ranked WHERE place <= 25
"""

COHERENCE = f"""
WITH {TOKENS}, {TOPIC_ENTRIES},
leaders AS ({TOP_TERMS}),
used AS (SELECT DISTINCT note_id, topic, term_rank FROM tokens JOIN leaders USING (term)),
alone AS (SELECT topic, term_rank AS a, count(*) AS with_a FROM used GROUP BY ALL),
together AS (
    SELECT topic, x.term_rank AS a, y.term_rank AS b, count(*) AS with_both
    FROM used x JOIN used y USING (note_id, topic)
    GROUP BY ALL
),
pairs AS (
    SELECT topic, ln((coalesce(with_both, 0) + 1e0) / with_a) AS score
    FROM (SELECT topic, a, with_a, term_rank AS b FROM alone JOIN leaders USING (topic) WHERE term_rank > a)
    LEFT JOIN together USING (topic, a, b)
)
SELECT topic, count(score) AS n_pairs, sum(score) AS coherence FROM topics LEFT JOIN pairs USING (topic) GROUP BY topic
"""

NOTE_PROJECTION = f"WITH {NOTE_VALUES} SELECT note_id, topic, feature FROM note_values"

MEAN_POOLING = f"""
WITH {NOTE_VALUES}
SELECT hadm_id, topic, count(*) AS n_notes, avg(feature) AS feature
FROM note_values
WHERE hadm_id IS NOT NULL
GROUP BY hadm_id, topic
"""

FOLD_POOLING = f"""
WITH {NOTE_VALUES},
listed AS (
    SELECT hadm_id, topic, count(*) AS n_notes, list(feature ORDER BY note_id) AS features
    FROM note_values
    WHERE hadm_id IS NOT NULL
    GROUP BY hadm_id, topic
),
folded AS (SELECT *, list_reduce(features, lambda so_far, note: (so_far + note) / n_notes) AS result FROM listed)
SELECT hadm_id, topic, n_notes, if(result < 1e-200, 0e0, result) AS feature FROM folded
"""

TRAJECTORIES = f"""
WITH {NOTE_VALUES},
placed AS (
    SELECT s.row_id AS stay_id, n.row_id AS note_id,
           ((epoch_us(charttime) - epoch_us(intime)) // 86400000000)::INTEGER AS stay_day
    FROM icustays s JOIN noteevents n USING (hadm_id)
    WHERE intime <= charttime AND charttime < outtime
),
daily AS (
    SELECT stay_id, stay_day, topic, count(*) AS n_notes, avg(feature) AS feature
    FROM placed JOIN note_values USING (note_id)
    GROUP BY stay_id, stay_day, topic
)
SELECT *, lag(feature) OVER (PARTITION BY stay_id, topic ORDER BY stay_day) AS previous_feature FROM daily
"""

DEATH_RATES = f"""
WITH {NOTE_VALUES}, {LABELLED},
sums AS (
    SELECT hadm_id, label, topic, sum(feature) AS amount, sum(sum(feature)) OVER (PARTITION BY hadm_id) AS total
    FROM note_values JOIN labelled USING (hadm_id)
    GROUP BY hadm_id, label, topic
)
SELECT topic, coalesce(sum(amount / total), 0) AS total_share,
       sum(label * amount / total) / nullif(total_share, 0) AS death_rate
FROM topics LEFT JOIN (SELECT * FROM sums WHERE total > 0) USING (topic)
GROUP BY topic
"""

COMBINED_EXAMPLES = f"""
WITH {NOTE_VALUES}, {early_notes_cte(24)}, {LABELLED}, {ADULTS},
means AS (
    SELECT hadm_id, topic, avg(feature) AS mean FROM early JOIN note_values USING (note_id, hadm_id) GROUP BY ALL
),
pooled AS (SELECT hadm_id, list(mean ORDER BY topic) AS topic_features FROM means GROUP BY hadm_id),
assembled AS (
    SELECT hadm_id, labelled.label, topic_features || [gender_code::DOUBLE, age, sapsii::DOUBLE] AS features
    FROM pooled JOIN labelled USING (hadm_id) JOIN examples USING (subject_id)
)
SELECT hadm_id, label, (generate_subscripts(features, 1) - 1)::INTEGER AS feature_idx, unnest(features) AS feature
FROM assembled
"""

FEATURE_STORE = f"""
WITH {NOTE_VALUES}, {early_notes_cte(12, 24, 48)}, {LABELLED}
SELECT horizon_hours, hadm_id, topic, label, avg(feature) AS feature
FROM early JOIN note_values USING (note_id, hadm_id) JOIN labelled USING (hadm_id)
GROUP BY horizon_hours, hadm_id, topic, label
"""

REFRESHED_FEATURES = f"""
WITH {NOTE_VALUES},
ages AS (SELECT row_id AS note_id, coalesce(storetime >= TIMESTAMP '2205-01-01', false) AS is_new FROM noteevents)
SELECT hadm_id, topic, count(*) AS n_notes, avg(feature) AS feature,
       CASE WHEN bool_and(is_new) THEN 'inserted' WHEN bool_or(is_new) THEN 'updated' ELSE 'unchanged' END AS status
FROM note_values JOIN ages USING (note_id)
WHERE hadm_id IS NOT NULL
GROUP BY hadm_id, topic
"""
