"""Parse the lines of pipe-delimited note exports into records.

An export has two header lines, then records of eight space-padded fields, then a footer such as
``(12 rows)``. Text that ends in ``+`` continues on the next data line if that line's first field is
blank. The functions here take ``(file_name, line_no, line_text)`` rows in any order.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    create_map,
    explode,
    expr,
    get,
    lag,
    lead,
    left,
    length,
    lit,
    max_by,
    min_by,
    octet_length,
    regexp_extract,
    replace,
    rtrim,
    sort_array,
    split,
    struct,
    substr,
    trim,
    when,
)

from wardsight.functions.fields import parse_id, parse_text, parse_time
from wardsight.operators.frames import union_by_name
from wardsight.operators.skew import estimate_input_bytes

HEADER_LINES = 2
N_FIELDS = 8
CONTINUATION_MARK = "+"
FOOTER_PATTERN = r"\A\(([0-9]{1,18}) rows?\)\z"

# The position and parser of each field before the text. The field at position 4 is not used.
FIELDS = {
    "subject_id": (0, parse_id),
    "hadm_id": (1, parse_id),
    "chartdate": (2, parse_time),
    "charttime": (3, parse_time),
    "category": (5, parse_text),
    "intime": (6, parse_time),
}
REQUIRED_FIELD = "subject_id"

# Records with the same key are versions of one note; the one exported last is the latest.
NOTE_KEY_COLUMNS = ("subject_id", "hadm_id", "chartdate", "charttime", "category")
EXPORT_ORDER = ("file_name", "line_no")

# Lines are first merged within spans. A span size near the square root of the line count keeps both
# the spans and the number of boundary fragments small.
_MIN_SPAN, _MAX_SPAN = 2**12, 2**20
_STORED_BYTES_PER_LINE = 16


def parse_notes(lines: DataFrame) -> DataFrame:
    """Parse each record into a typed note. Blank or unparseable fields become null."""
    parsed_cols = [
        parse(_field(position)).alias(name)
        for name, (position, parse) in FIELDS.items()
    ]
    return assemble_records(lines).select(*EXPORT_ORDER, *parsed_cols, "text")


def assemble_records(lines: DataFrame, span: int | None = None) -> DataFrame:
    """Return one row per record with its starting position, its first line's raw ``fields`` and its full ``text``.

    A file of any size is distributed across tasks. Each ``span`` of lines is merged independently. Only
    its first and last fragments, which may cross span boundaries, are then merged at the file level.
    """
    span = span or min(
        max(
            math.isqrt(estimate_input_bytes(lines) // _STORED_BYTES_PER_LINE), _MIN_SPAN
        ),
        _MAX_SPAN,
    )
    fragments = _merge_fragments(
        _parse_data_lines(lines).withColumn("span", expr(f"line_no div {span:d}")),
        ["file_name", "span"],
    )
    at_boundary = col("may_continue") | col("is_last")
    records = union_by_name(
        [
            fragments.filter(~at_boundary),
            _merge_fragments(fragments.filter(at_boundary), ["file_name"]),
        ]
    )
    return records.select(
        *EXPORT_ORDER, "fields", concat("body", "ending").alias("text")
    )


def audit_files(lines: DataFrame) -> DataFrame:
    """Count lines, records and malformed lines per file, and check the record count against the last footer."""
    footer_count = _footer_row_count()
    line_stats = lines.groupBy("file_name").agg(
        count("*").alias("n_lines"),
        count_if(_is_malformed_line()).alias("n_stray"),
        max_by(footer_count, when(footer_count.isNotNull(), col("line_no"))).alias(
            "declared_rows"
        ),
    )
    record_counts = (
        assemble_records(lines).groupBy("file_name").agg(count("*").alias("n_records"))
    )
    is_complete = col("declared_rows").eqNullSafe(col("n_records")).alias("is_complete")
    file_stats = line_stats.join(record_counts, "file_name", "left").fillna(
        {"n_records": 0}
    )
    return file_stats.select(
        "file_name", "n_lines", "n_records", "n_stray", "declared_rows", is_complete
    )


def find_parse_errors(lines: DataFrame) -> DataFrame:
    """Return one row per malformed line and per unparseable field on the first line of a record."""
    error_entries = []
    for name, (position, parse) in FIELDS.items():
        raw = _field(position)
        is_invalid = parse(raw).isNull() & ((raw != "") | lit(name == REQUIRED_FIELD))
        error_entries += [lit(name), when(is_invalid, raw)]
    error_cols = explode(create_map(*error_entries)).alias("field_name", "raw_value")
    field_errors = (
        assemble_records(lines)
        .select(*EXPORT_ORDER, error_cols)
        .filter(col("raw_value").isNotNull())
    )
    line_errors = lines.filter(_is_malformed_line()).withColumns(
        {"field_name": lit("line"), "raw_value": col("line_text")}
    )
    return field_errors.unionByName(line_errors.select(*field_errors.columns))


def get_latest_versions(notes: DataFrame) -> DataFrame:
    """Return the latest version of each parsed note."""
    non_key_cols = [
        column for column in notes.columns if column not in NOTE_KEY_COLUMNS
    ]
    latest = max_by(struct(*non_key_cols), struct(*EXPORT_ORDER)).alias("newest")
    return (
        notes.groupBy(*NOTE_KEY_COLUMNS)
        .agg(latest)
        .select(*NOTE_KEY_COLUMNS, "newest.*")
        .select(*notes.columns)
    )


def filter_new_or_updated(notes: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the notes that are missing from ``stored`` or were exported after the stored version."""
    note_key = struct(*NOTE_KEY_COLUMNS)
    version = struct(*EXPORT_ORDER)
    stored_versions = stored.select(
        note_key.alias("known"), version.alias("known_version")
    )
    return notes.join(
        stored_versions,
        (note_key == col("known")) & (version <= col("known_version")),
        "left_anti",
    )


def _parse_data_lines(lines: DataFrame) -> DataFrame:
    """Parse each data line into a record fragment.

    The text is split into its ``body`` and an ``ending`` made of the continuation mark and the padding
    before it. The ending is dropped if the record continues, and is kept as part of the text otherwise.
    """
    split_lines = lines.filter(_is_data_line()).withColumn(
        "fields", split("line_text", r"\|", N_FIELDS)
    )
    text = col("text")
    stripped_text = rtrim(left(text, length(text) - 1))
    body = when(text.endswith(CONTINUATION_MARK), stripped_text).otherwise(text)
    parsed_lines = split_lines.withColumn("text", _field(N_FIELDS - 1)).withColumn(
        "body", body
    )
    return parsed_lines.select(
        *EXPORT_ORDER,
        F.slice("fields", 1, N_FIELDS - 1).alias("fields"),
        "body",
        substr(text, length("body") + 1).alias("ending"),
        (_field(0) == "").alias("may_continue"),
    )


def _merge_fragments(fragments: DataFrame, group_cols: list[str]) -> DataFrame:
    """Merge continuation fragments within each group. Only a group's first result may still be a continuation."""
    window = Window.partitionBy(*group_cols).orderBy("line_no")
    previous_ending = lag("ending").over(window)
    is_continuation = col("may_continue") & coalesce(previous_ending != "", lit(False))
    flagged = fragments.withColumns(
        {
            "start": when(~is_continuation, col("line_no")),
            "is_undecided": col("may_continue") & previous_ending.isNull(),
            "is_last": lead("line_no").over(window).isNull(),
        }
    )
    bodies = sort_array(collect_list(struct("line_no", "body")))["body"]
    records = flagged.withColumn("start", F.max("start").over(window)).groupBy(
        *group_cols, "start"
    )
    return records.agg(
        min_by("fields", "line_no").alias("fields"),
        array_join(bodies, " ").alias("body"),
        max_by("ending", "line_no").alias("ending"),
        bool_or("is_undecided").alias("may_continue"),
        bool_or("is_last").alias("is_last"),
    ).withColumnRenamed("start", "line_no")


def _field(position: int) -> Column:
    return trim(get("fields", position))


def _is_below_header() -> Column:
    return col("line_no") > HEADER_LINES


def _is_data_line() -> Column:
    n_separators = octet_length("line_text") - octet_length(
        replace("line_text", lit("|"))
    )
    return _is_below_header() & (n_separators >= N_FIELDS - 1)


def _footer_row_count() -> Column:
    digits = regexp_extract("line_text", FOOTER_PATTERN, 1)
    return when(_is_below_header() & (digits != ""), digits).cast("bigint")


def _is_malformed_line() -> Column:
    return (
        _is_below_header()
        & ~_is_data_line()
        & _footer_row_count().isNull()
        & (trim("line_text") != "")
    )
