"""DuckDB reference queries for the feed streams' output tables after all input has been processed."""

from wardsight.plans.shared_sql import early_notes_cte

ROUTED_NOTES = f"WITH {early_notes_cte(24)} SELECT note_id, stay_id, hadm_id, charttime, text FROM early"

DAILY_FEED = """
SELECT date_trunc('day', charttime)::TIMESTAMP AS window_start, category, count(*) AS n_notes,
       count(*) FILTER (storetime > charttime + INTERVAL 24 HOUR) AS n_late,
       count(*) FILTER (hadm_id IS NULL) AS n_unlinked,
       count(*) FILTER (text IS NULL OR NOT regexp_matches(text, '[a-zA-Z]{2}')) AS n_wordless
FROM noteevents
WHERE charttime IS NOT NULL
GROUP BY window_start, category
"""
