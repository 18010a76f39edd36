"""DuckDB reference queries for the exact deduplication reports. Document ids must be unique."""

_WORD_PATTERN = r"'[^\x20\x09-\x0D]+'"

REPEATED_WINDOWS = f"""
WITH split AS (SELECT doc_id, regexp_extract_all(coalesce(text, ''), {_WORD_PATTERN}) AS words FROM documents),
placed AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split),
windows AS (
    SELECT doc_id, place, string_agg(word, ' ') OVER ahead AS sequence
    FROM placed
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING)
    QUALIFY count(*) OVER ahead = 20
),
later AS (
    SELECT doc_id, place, true AS is_later
    FROM windows
    QUALIFY row_number() OVER (PARTITION BY sequence ORDER BY doc_id, place) > 1
),
judged AS (
    SELECT *, count(is_later) OVER (PARTITION BY doc_id ORDER BY place ROWS 19 PRECEDING) > 0 AS is_removed
    FROM placed LEFT JOIN later USING (doc_id, place)
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (is_removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT is_removed), '')) AS kept_sha256
FROM documents LEFT JOIN judged USING (doc_id)
GROUP BY doc_id
"""

TEXTS_WITHOUT_TEMPLATES = f"""
WITH split AS (SELECT doc_id, md5(text) AS version, string_split(text, chr(10)) AS parts FROM documents),
lines AS (SELECT doc_id, version, unnest(parts) AS line, generate_subscripts(parts, 1) AS line_no FROM split),
parsed AS (
    SELECT *, regexp_extract_all(line, {_WORD_PATTERN}) AS words,
           [if(regexp_matches(word, '[0-9@]|://'), NULL, word) FOR word IN words] AS plain,
           if(list_count(plain) > 0, [coalesce(word, '<*>') FOR word IN plain], words) AS tokens
    FROM lines
),
voters AS (
    SELECT *, count(*) OVER (PARTITION BY leaf) AS n_voters
    FROM (SELECT DISTINCT version, tokens, (len(tokens), tokens[1:2]) AS leaf FROM parsed WHERE len(tokens) > 0)
),
fields AS (
    SELECT leaf, tokens, place, token,
           count(*) OVER (PARTITION BY leaf, place, token) >= greatest(5, 0.1e0 * n_voters) AS is_constant
    FROM (SELECT *, unnest(tokens) AS token, generate_subscripts(tokens, 1) AS place FROM voters)
    WHERE place > 2 AND token <> '<*>'
),
generalised AS (
    SELECT tokens, list((place, token) ORDER BY place) FILTER (is_constant) AS template
    FROM (SELECT DISTINCT * FROM fields)
    GROUP BY tokens
    HAVING count(*) FILTER (is_constant) >= greatest(2, 0.6e0 * count(*))
),
recurring AS (
    SELECT tokens, true AS is_dropped FROM voters GROUP BY tokens HAVING count(*) >= 5
    UNION
    SELECT tokens, true
    FROM voters JOIN generalised USING (tokens)
    QUALIFY count(DISTINCT version) OVER (PARTITION BY leaf, template) >= 5
)
SELECT doc_id, count(line) AS n_lines, count(is_dropped) AS n_dropped,
       coalesce(
           string_agg(line, chr(10) ORDER BY line_no) FILTER (is_dropped IS NULL), if(n_lines > 0, '', NULL)
       ) AS text
FROM documents LEFT JOIN parsed USING (doc_id) LEFT JOIN recurring USING (tokens)
GROUP BY doc_id
"""

JACCARD_COMPONENTS = f"""
WITH RECURSIVE split AS (
    SELECT doc_id, translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS lowered,
           regexp_extract_all(lowered, {_WORD_PATTERN}) AS words
    FROM documents
),
shingles AS (
    SELECT DISTINCT doc_id, string_agg(word, ' ') OVER ahead AS shingle
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split)
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 3 FOLLOWING)
    QUALIFY count(*) OVER ahead = 4 OR place = 1
),
sized AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles),
links AS (
    SELECT one.doc_id, other.doc_id AS partner
    FROM sized AS one JOIN sized AS other ON one.shingle = other.shingle AND one.doc_id <> other.doc_id
    GROUP BY one.doc_id, other.doc_id, one.size, other.size
    HAVING 100 * count(*) >= 85 * (one.size + other.size - count(*))
),
reached AS (
    SELECT doc_id, doc_id AS member FROM documents
    UNION
    SELECT reached.doc_id, partner FROM reached JOIN links ON links.doc_id = member
)
SELECT doc_id, (SELECT count(*) FROM shingles WHERE shingles.doc_id = reached.doc_id) AS n_shingles,
       min(member) AS component_id, (SELECT count(*) FROM links WHERE links.doc_id = reached.doc_id) AS n_links
FROM reached
GROUP BY doc_id
"""
