"""Common table expressions (CTEs) shared by the DuckDB reference queries."""

FIRST_STAYS = """
first_stays AS (
    SELECT row_id AS stay_id, subject_id, hadm_id, intime, outtime
    FROM icustays
    WHERE intime IS NOT NULL
    QUALIFY rank() OVER (PARTITION BY subject_id ORDER BY intime) = 1
)"""

LABELLED = """
labelled AS (
    SELECT hadm_id, subject_id, (deathtime IS NOT NULL)::INTEGER AS label FROM admissions
)"""

ADULTS = """
youngest AS (
    SELECT subject_id, gender, date_diff('day', dob::DATE, intime::DATE) / 365e0 AS age, sapsii, dod, outtime
    FROM sapsiiicu JOIN patients USING (subject_id)
    WHERE dob IS NOT NULL AND intime IS NOT NULL
    QUALIFY rank() OVER (PARTITION BY subject_id ORDER BY age) = 1
),
adults AS (
    SELECT * FROM youngest WHERE age > 18
),
examples AS (
    SELECT subject_id, (gender <> 'M')::INTEGER AS gender_code, age, floor(age)::INTEGER AS age_years, sapsii,
           (dod IS NOT NULL)::INTEGER AS label
    FROM adults
    WHERE gender IS NOT NULL AND sapsii IS NOT NULL
)"""

TERMS = """
terms AS (
    SELECT row_id AS note_id, hadm_id, lower(word) AS term
    FROM (SELECT row_id, hadm_id, unnest(regexp_extract_all(text, '[a-zA-Z]{2,}')) AS word FROM noteevents)
),
unlisted_terms AS (
    SELECT * FROM terms WHERE term NOT IN (SELECT term FROM stop_words)
)"""

TOKENS = """
tokens AS (
    SELECT row_id AS note_id, hadm_id, unnest(regexp_extract_all(text, '[a-zA-Z]+')) AS term FROM noteevents
)"""

TOPIC_ENTRIES = """
topics AS (
    SELECT range::INTEGER AS topic FROM range(35)
),
entries AS (
    SELECT term, (generate_subscripts(weights, 1) - 1)::INTEGER AS topic, unnest(weights) AS weight FROM topic_weights
)"""

NOTE_VALUES = f"""{TOKENS}, {TOPIC_ENTRIES},
nonzero_values AS (
    SELECT note_id, topic, sum(weight) AS feature FROM tokens JOIN entries USING (term) WHERE weight > 0 GROUP BY ALL
),
note_values AS (
    SELECT note_id, hadm_id, topic, coalesce(feature, 0) AS feature
    FROM (SELECT row_id AS note_id, hadm_id, unnest(range(35))::INTEGER AS topic FROM noteevents)
    LEFT JOIN nonzero_values USING (note_id, topic)
)"""

NOTE_SCORES = f"""{TOKENS}, {TOPIC_ENTRIES},
effects AS (
    SELECT term, sum((topic - 17) * weight) AS effect FROM entries GROUP BY term
),
note_scores AS (
    SELECT row_id AS note_id, coalesce(sum(effect), 0) AS score
    FROM noteevents LEFT JOIN (tokens JOIN effects USING (term)) ON note_id = row_id
    GROUP BY row_id
)"""


def early_notes_cte(*horizons: int) -> str:
    """Build the CTEs for ``early``, which joins first stays to notes charted before the cutoff, per horizon."""
    return f"""{FIRST_STAYS},
horizons AS (
    SELECT unnest({list(horizons)})::INTEGER AS horizon_hours
),
observed AS (
    SELECT *, intime + to_hours(horizon_hours) AS cutoff
    FROM first_stays JOIN horizons ON intime + to_hours(horizon_hours) < outtime
),
early AS (
    SELECT horizon_hours, row_id AS note_id, stay_id, observed.subject_id, hadm_id, intime, charttime, text
    FROM noteevents JOIN observed USING (hadm_id)
    WHERE charttime < cutoff
)"""


def uniform_draw_sql(key: str, salt: str) -> str:
    """Build an expression that hashes a salted key to a deterministic uniform value in [0, 1), using seed 11."""
    return f"('0x' || substr(md5('{salt}:11:' || {key}), 1, 8))::BIGINT / 4294967296e0"


def auroc_by_ranks_sql(table: str, group_by: str) -> str:
    """Build a query for the class counts and mid-rank AUROC per group of a table with ``score`` and ``label``."""
    return f"""
    SELECT {group_by}, count(*) FILTER (label = 1) AS n_dead, count(*) FILTER (label = 0) AS n_alive,
           (sum(mid_rank * label) - n_dead * (n_dead + 1) / 2e0) / nullif(n_dead * n_alive, 0) AS auroc
    FROM (
        SELECT *, rank() OVER (PARTITION BY {group_by} ORDER BY score)
                  + (count(*) OVER (PARTITION BY {group_by}, score) - 1) / 2e0 AS mid_rank
        FROM {table}
    )
    GROUP BY {group_by}"""
