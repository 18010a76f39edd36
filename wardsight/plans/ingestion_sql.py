"""DuckDB reference queries for the ingestion jobs."""

from wardsight.sources.schemas import CLINICAL_TABLES, SCHEMAS


def _parse_id_sql(field: str) -> str:
    return f"CASE WHEN regexp_full_match({field}, '[0-9]{{1,18}}') THEN TRY_CAST({field} AS BIGINT) END"


def _parse_timestamp_sql(field: str) -> str:
    pattern = "[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
    return (
        f"CASE WHEN regexp_full_match({field}, '{pattern}') AND {field} NOT LIKE '0000%' "
        f"THEN TRY_CAST({field} AS TIMESTAMP) END"
    )


_LINES = r"""
lines AS (
    SELECT *, string_split(line_text, '|') AS parts,
           line_no > 2 AND len(parts) >= 8 AS is_data,
           line_no > 2 AND regexp_full_match(line_text, '\([0-9]{1,18} rows?\)') AS is_footer,
           line_no > 2 AND NOT is_data AND NOT is_footer AND trim(line_text, ' ') <> '' AS is_stray
    FROM note_dump
),
data_lines AS (
    SELECT file_name, line_no, [trim(part, ' ') FOR part IN parts[1:7]] AS fields,
           trim(array_to_string(parts[8:], '|'), ' ') AS fragment
    FROM lines
    WHERE is_data
),
marked AS (
    SELECT *, NOT (fields[1] = '' AND coalesce(ends_with(lag(fragment) OVER in_file, '+'), false)) AS starts
    FROM data_lines
    WINDOW in_file AS (PARTITION BY file_name ORDER BY line_no)
)"""

PARSED_NOTES = f"""
WITH {_LINES},
numbered AS (
    SELECT *, sum(starts::INTEGER) OVER in_file AS record, coalesce(lead(starts) OVER in_file, true) AS ends
    FROM marked
    WINDOW in_file AS (PARTITION BY file_name ORDER BY line_no)
),
records AS (
    SELECT file_name, min(line_no) AS first_line, arg_min(fields, line_no) AS head,
           string_agg(
               CASE WHEN ends THEN fragment ELSE trim(left(fragment, length(fragment) - 1), ' ') END,
               ' ' ORDER BY line_no
           ) AS text
    FROM numbered
    GROUP BY file_name, record
)
SELECT file_name, first_line AS line_no, {_parse_id_sql("head[1]")} AS subject_id, {_parse_id_sql("head[2]")} AS hadm_id,
       {_parse_timestamp_sql("head[3]")} AS chartdate, {_parse_timestamp_sql("head[4]")} AS charttime, nullif(head[6], '') AS category,
       {_parse_timestamp_sql("head[7]")} AS intime, text
FROM records
"""

LATEST_NOTES = f"""
SELECT * FROM ({PARSED_NOTES})
QUALIFY row_number() OVER (
    PARTITION BY subject_id, hadm_id, chartdate, charttime, category ORDER BY file_name DESC, line_no DESC
) = 1
"""

MERGED_NOTES = f"""
WITH entries AS (
    SELECT subject_id, intime, min(hadm_id) AS entered FROM icustays GROUP BY ALL HAVING count(DISTINCT hadm_id) = 1
)
SELECT file_name, line_no AS source_no,
       (SELECT least(min(row_id), 0) FROM noteevents) - row_number() OVER (ORDER BY file_name, line_no) AS row_id,
       admissions.subject_id, admissions.hadm_id, chartdate, charttime, category, text
FROM ({LATEST_NOTES}) AS exported
LEFT JOIN entries USING (subject_id, intime)
JOIN admissions ON admissions.hadm_id = coalesce(exported.hadm_id, entered)
WHERE exported.subject_id IS NULL OR exported.subject_id = admissions.subject_id
UNION ALL
SELECT NULL, row_id, row_id, subject_id, hadm_id, chartdate, charttime, category, text FROM noteevents
"""

EXPORT_AUDIT = f"""
WITH {_LINES}
SELECT file_name, count(*) AS n_lines, count(*) FILTER (starts) AS n_records, count(*) FILTER (is_stray) AS n_stray,
       (arg_max(regexp_extract(line_text, '[0-9]+'), line_no) FILTER (is_footer))::BIGINT AS declared_rows,
       coalesce(declared_rows = n_records, false) AS is_complete
FROM lines LEFT JOIN marked USING (file_name, line_no)
GROUP BY file_name
"""

EXPORT_PARSE_ERRORS = f"""
WITH {_LINES},
checked AS (
    SELECT file_name, line_no,
           unnest(['subject_id', 'hadm_id', 'chartdate', 'charttime', 'intime']) AS field_name,
           unnest([fields[1], fields[2], fields[3], fields[4], fields[7]]) AS raw_value
    FROM marked
    WHERE starts
)
SELECT * FROM checked
WHERE (raw_value <> '' OR field_name = 'subject_id')
  AND if(ends_with(field_name, '_id'), ({_parse_id_sql("raw_value")}) IS NULL, ({_parse_timestamp_sql("raw_value")}) IS NULL)
UNION ALL
SELECT file_name, line_no, 'line', line_text FROM lines WHERE is_stray
"""

COLUMN_PROFILE = "\nUNION ALL\n".join(
    f"SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS n_rows, "
    f"count(*) - count({column}) AS n_null, count(DISTINCT {column}) AS n_distinct FROM {table}"
    for table in CLINICAL_TABLES
    for column in SCHEMAS[table]
)
