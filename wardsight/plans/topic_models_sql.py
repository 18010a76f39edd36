"""DuckDB reference queries for invariants that every fitted topic model must satisfy."""

from wardsight.plans.keywords_sql import VOCABULARY
from wardsight.plans.shared_sql import TERMS, TOKENS, early_notes_cte

CORPUS_COUNTS = f"""
WITH {TOKENS}
SELECT term, count(note_id) AS corpus_count, corpus_count::DOUBLE AS weight_sum
FROM ({VOCABULARY}) LEFT JOIN (SELECT * FROM tokens WHERE hadm_id IS NOT NULL) USING (term)
GROUP BY term
"""

FEATURE_SUMS = f"""
WITH {TERMS}, {TOKENS}, {early_notes_cte(24)},
pairs AS (SELECT note_id, stay_id, count(*) OVER (PARTITION BY hadm_id) AS n_notes FROM early),
scores AS (
    SELECT hadm_id, term, count(*) * (1 + ln(n_notes / (count(DISTINCT (note_id, stay_id)) + 1e0))) AS score
    FROM unlisted_terms JOIN pairs USING (note_id)
    GROUP BY hadm_id, term, n_notes
),
vocabulary AS (
    SELECT term FROM scores QUALIFY row_number() OVER (PARTITION BY hadm_id ORDER BY score DESC, term) <= 500
),
counted AS (
    SELECT hadm_id, count(*) OVER (PARTITION BY term) AS corpus_count
    FROM tokens JOIN pairs USING (note_id)
    WHERE term IN (SELECT term FROM vocabulary)
)
SELECT hadm_id, n_notes, coalesce(total, 0) / n_notes AS feature_sum
FROM (SELECT hadm_id, count(*) AS n_notes FROM early GROUP BY hadm_id)
LEFT JOIN (SELECT hadm_id, sum(corpus_count)::DOUBLE AS total FROM counted GROUP BY hadm_id) USING (hadm_id)
"""
