"""DuckDB reference queries for the model streams' output tables after all notes have been processed."""

from wardsight.plans.shared_sql import NOTE_SCORES, early_notes_cte

RISK_SCORES = f"""
WITH {NOTE_SCORES}, {early_notes_cte(24)}
SELECT hadm_id, count(*) AS n_notes, avg(score) AS score, max(charttime) AS last_charttime
FROM early JOIN note_scores USING (note_id)
GROUP BY hadm_id
"""
