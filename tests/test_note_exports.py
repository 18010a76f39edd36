"""Tests for parsing note exports. All exports are synthetic, and many are deliberately malformed."""

import random
from datetime import datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tests.invented import (
    EXPORT_HEADER,
    export_lines,
    make_dataframes,
    more_line,
    make_record_line,
)
from tests.settings import changed_settings
from wardsight.operators import dump
from wardsight.sources.exports import read_export_lines


def make_export_lines_df(spark, **files):
    return make_dataframes(spark, note_dump=export_lines(**files))["note_dump"]


def parse_sequentially(lines):
    """Parse a file line by line and return each record's text, keyed by its starting line number."""
    records, start_line = {}, None
    for line_no, line in enumerate(lines[2:], start=3):
        fields = [field.strip(" ") for field in line.split("|", 7)]
        if len(fields) < 8:
            continue
        if start_line and not fields[0] and records[start_line][-1].endswith("+"):
            records[start_line][-1:] = [
                records[start_line][-1][:-1].strip(" "),
                fields[7],
            ]
        else:
            start_line, records[line_no] = line_no, [fields[7]]
    return {line_no: " ".join(parts) for line_no, parts in records.items()}


def assert_matches_sequential_parse(spark, files, span):
    records = dump.assemble_records(
        make_export_lines_df(spark, **files).repartition(4), span
    ).collect()
    expected = [
        (name, *record)
        for name, lines in files.items()
        for record in parse_sequentially(lines).items()
    ]
    assert sorted((row.file_name, row.line_no, row.text) for row in records) == sorted(
        expected
    )


def test_parses_well_formed_export(spark):
    body = [
        make_record_line(1, "alpha+"),
        more_line("beta+"),
        more_line("gamma"),
        make_record_line(2, "K+ low | recheck", ""),
    ]
    notes = sorted(
        dump.parse_notes(
            make_export_lines_df(spark, f=[*EXPORT_HEADER, *body, "(2 rows)", ""])
        ).collect()
    )
    chartdate = datetime(2100, 1, 1)
    intime = datetime(2100, 1, 1, 6)
    assert notes == [
        (
            "f",
            3,
            1,
            10,
            chartdate,
            datetime(2100, 1, 1, 8),
            "Nursing",
            intime,
            "alpha beta gamma",
        ),
        ("f", 6, 2, 10, chartdate, None, "Nursing", intime, "K+ low | recheck"),
    ]


@pytest.mark.parametrize("span", [1, 2, 5])
def test_assembles_records_across_span_boundaries(spark, span):
    rng = random.Random(span)
    texts = ["a+", "b +", "+", "c++", "d", "", "e|f+"]
    candidate_lines = [
        *map(more_line, texts * 3),
        *[make_record_line(1, text) for text in texts],
        *["stray+"] * 12,
    ]
    assert_matches_sequential_parse(
        spark, {f"f{i}": rng.choices(candidate_lines, k=60) for i in range(40)}, span
    )


_TEXTS = st.text(" +|a\té😀", max_size=4)
_LINES = st.one_of(
    _TEXTS, _TEXTS.map(more_line), _TEXTS.map(lambda text: make_record_line(1, text))
)


@settings(max_examples=4, deadline=None, database=None, derandomize=True)
@given(
    files=st.lists(st.lists(_LINES, min_size=10, max_size=25), min_size=3, max_size=5),
    span=st.integers(1, 9),
)
def test_arbitrary_lines_match_sequential_parse(spark, files, span):
    assert_matches_sequential_parse(
        spark, {f"f{i}": lines for i, lines in enumerate(files)}, span
    )


def test_line_order_is_preserved_across_input_splits(spark, tmp_path):
    long_file = [f"line {i}" for i in range(3000)]
    files = {
        "long 1+1%.txt": long_file,
        "short.txt": ["", "é", ""],
        "later/short.txt": ["of the same name"],
    }
    (tmp_path / "later").mkdir()
    for name, lines in files.items():
        (tmp_path / name).write_text("\r\n".join(lines) + "\r\n")
    (tmp_path / "file_name=in%3Aparts").mkdir()
    for part, text in [("part-2", "c\n"), ("part-1", "a\nb\n")]:
        (tmp_path / "file_name=in%3Aparts" / part).write_text(text)
    with changed_settings(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
        actual = read_export_lines(spark, str(tmp_path)).collect()
    expected = export_lines(**files, **{"in:parts": ["a", "b", "c"]})
    assert sorted(actual) == sorted(tuple(row.values()) for row in expected)
