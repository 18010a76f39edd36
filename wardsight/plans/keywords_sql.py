"""DuckDB reference queries for the keyword and vocabulary jobs."""

from wardsight.plans.shared_sql import LABELLED, TERMS, TOKENS, early_notes_cte


def _term_scores_sql(condition: str = "true") -> str:
    """Build the TF-IDF query for the notes that match ``condition``."""
    return f"""
WITH {TERMS},
sized AS (
    SELECT row_id AS note_id, count(*) OVER (PARTITION BY hadm_id) AS n_notes
    FROM noteevents
    WHERE hadm_id IS NOT NULL AND ({condition})
)
SELECT hadm_id, term, n_notes, count(DISTINCT note_id) AS df, count(*) AS tf,
       tf * (1 + ln(n_notes / (df + 1e0))) AS score
FROM unlisted_terms JOIN sized USING (note_id)
GROUP BY hadm_id, term, n_notes
"""


def _keywords_sql(condition: str = "true") -> str:
    return f"""
SELECT hadm_id, term, score, (row_number() OVER (PARTITION BY hadm_id ORDER BY score DESC, term))::INTEGER AS term_rank
FROM ({_term_scores_sql(condition)})
QUALIFY term_rank <= 500
"""


TERM_COUNTS = f"WITH {TERMS} SELECT note_id, term, hadm_id, count(*) AS tf FROM terms GROUP BY ALL"

TERM_SCORES = _term_scores_sql()

KEYWORDS = _keywords_sql()

VOCABULARY = f"""
SELECT term, row_number() OVER (ORDER BY term) - 1 AS term_idx, count(*) AS n_admissions
FROM ({KEYWORDS})
GROUP BY term
"""

CAPPED_VOCABULARY = f"""
SELECT term, row_number() OVER (ORDER BY term) - 1 AS term_idx, n_admissions
FROM (SELECT * FROM ({VOCABULARY}) ORDER BY n_admissions DESC, term LIMIT 5000)
"""

BAGS_OF_WORDS = f"""
WITH {TOKENS},
counts AS (SELECT note_id, term_idx, count(*) AS n FROM tokens JOIN ({VOCABULARY}) USING (term) GROUP BY ALL),
bags AS (
    SELECT note_id, list(term_idx ORDER BY term_idx) AS indices, list(n ORDER BY term_idx) AS occurrences
    FROM counts
    GROUP BY note_id
)
SELECT row_id AS note_id, hadm_id, coalesce(indices, []) AS term_indices, coalesce(occurrences, []) AS term_counts
FROM noteevents LEFT JOIN bags ON note_id = row_id
WHERE hadm_id IS NOT NULL
"""

EXTENDED_VOCABULARY = f"""
WITH earlier AS (
    SELECT DISTINCT term, true AS is_old FROM ({_keywords_sql("storetime IS NULL OR storetime < TIMESTAMP '2205-01-01'")})
),
present AS (SELECT DISTINCT term, true AS is_current FROM ({KEYWORDS}))
SELECT term, row_number() OVER (ORDER BY is_old NULLS LAST, term) - 1 AS term_idx,
       CASE WHEN is_old AND is_current THEN 'kept' WHEN is_old THEN 'retired' ELSE 'added' END AS status
FROM earlier FULL JOIN present USING (term)
"""

COVERAGE = f"""
WITH {TOKENS},
vocabulary AS ({VOCABULARY}),
per_note AS (
    SELECT note_id, count(*) AS n_all,
           count(*) FILTER (term IN (SELECT term FROM vocabulary)) AS n_exact,
           count(*) FILTER (lower(term) IN (SELECT term FROM vocabulary)) AS n_lower
    FROM tokens
    GROUP BY note_id
)
SELECT category, count(*) AS n_notes, coalesce(sum(n_all), 0)::BIGINT AS n_tokens,
       coalesce(sum(n_exact), 0)::BIGINT AS n_counted, coalesce(sum(n_lower), 0)::BIGINT AS n_counted_lower,
       count(*) FILTER (coalesce(n_exact, 0) = 0) AS n_empty_notes
FROM noteevents LEFT JOIN per_note ON note_id = row_id
WHERE hadm_id IS NOT NULL
GROUP BY category
"""

STOP_WORD_CANDIDATES = f"""
WITH {TERMS}
SELECT term, (row_number() OVER (ORDER BY count(DISTINCT hadm_id) DESC, term))::INTEGER AS term_rank,
       count(DISTINCT hadm_id) AS n_admissions, count(DISTINCT note_id) AS n_notes, count(*) AS n_occurrences
FROM unlisted_terms
WHERE hadm_id IS NOT NULL
GROUP BY term
QUALIFY term_rank <= 200
"""

TERM_DEATH_ODDS = f"""
WITH {TERMS}, {early_notes_cte(24)}, {LABELLED},
cohort_notes AS (SELECT note_id, hadm_id, label FROM early JOIN labelled USING (hadm_id)),
counts AS (
    SELECT term, count(DISTINCT hadm_id) FILTER (label = 1) AS n_dead,
           count(DISTINCT hadm_id) FILTER (label = 0) AS n_alive,
           (SELECT count(DISTINCT hadm_id) FROM cohort_notes WHERE label = 1) AS all_dead,
           (SELECT count(DISTINCT hadm_id) FROM cohort_notes WHERE label = 0) AS all_alive
    FROM unlisted_terms JOIN cohort_notes USING (note_id, hadm_id)
    GROUP BY term
)
SELECT term, n_dead, n_alive,
       ((n_dead + 5e-1) / (all_dead - n_dead + 5e-1)) / ((n_alive + 5e-1) / (all_alive - n_alive + 5e-1)) AS odds_ratio
FROM counts
"""
