"""Edge-case tests for column expressions."""

from datetime import datetime

import pytest
from pyspark.sql.functions import avg, col, corr, var_pop

from tests.settings import changed_settings
from wardsight.functions import clinical, draws, fields, text, vectors
from wardsight.operators.frames import create_local_df


def evaluate(spark, expression, values, schema="value string"):
    rows = [value if isinstance(value, tuple) else (value,) for value in values]
    return [
        row[0]
        for row in create_local_df(spark, rows, schema).select(expression).collect()
    ]


def test_keyword_terms_are_lowercased_ascii_letter_sequences(spark):
    cases = {
        "Fever, B12 x-ray": ["fever", "ray"],
        "café don't snake_case": ["caf", "don", "snake", "case"],
        "\u212aelvin \u0130ce": ["elvin", "ce"],
        "": [],
        None: None,
    }
    assert evaluate(spark, text.extract_keyword_terms("value"), cases) == list(
        cases.values()
    )


def test_tokenizer_keeps_single_letters_and_preserves_case_by_default(spark):
    assert evaluate(spark, text.tokenize_for_counting("value"), ["Fever x\u212a"]) == [
        ["Fever", "x"]
    ]
    assert evaluate(
        spark, text.tokenize_for_counting("value", lowercase=True), ["Fever x\u212a"]
    ) == [["fever", "x"]]


def test_detects_text_without_terms(spark):
    assert evaluate(spark, text.has_no_terms("value"), [None, "", "a 1 é", "ok"]) == [
        True,
        True,
        True,
        False,
    ]


def test_gender_code_is_zero_only_for_exact_m(spark):
    assert evaluate(
        spark, clinical.gender_code("value"), ["M", "m", "M ", "F", None]
    ) == [0, 1, 1, 1, None]


def test_parse_id_accepts_up_to_eighteen_ascii_digits(spark):
    invalid_ids = ["9" * 19, "+5", "-1", "7.5", "1 2", "\u0663", "1\u2028", "", None]
    parsed = evaluate(
        spark, fields.parse_id(col("value")), ["007", "9" * 18, *invalid_ids]
    )
    assert parsed == [7, 10**18 - 1, *[None] * len(invalid_ids)]


def test_parse_time_returns_null_for_partial_or_invalid_timestamps(spark):
    invalid_times = [
        "2203-02-29 10:00:00",
        "2204-06-11 24:00:00",
        "2204-06-11 23:59:60",
        "2204-06-11",
        "2204-6-1 1:2:3",
    ]
    parsed = evaluate(
        spark, fields.parse_time(col("value")), ["2204-02-29 23:59:59", *invalid_times]
    )
    assert parsed == [datetime(2204, 2, 29, 23, 59, 59), *[None] * len(invalid_times)]


def test_time_arithmetic_ignores_daylight_saving(spark):
    dst_rows = [(datetime(2021, 3, 13, 2, 30), datetime(2021, 3, 15, 2, 30))]
    schema = "a timestamp_ntz, b timestamp_ntz"
    with changed_settings(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        assert evaluate(spark, clinical.hours_between("a", "b"), dst_rows, schema) == [
            48.0
        ]
        assert evaluate(
            spark, clinical.whole_days_between("a", "b"), dst_rows, schema
        ) == [2]
        assert evaluate(spark, clinical.add_hours("a", 24), dst_rows, schema) == [
            datetime(2021, 3, 14, 2, 30)
        ]


def test_draws_are_uniform_and_independent_across_salts(spark):
    keep_draw = draws.uniform_draw("id", "keep", 11)
    split_draw = draws.uniform_draw("id", "split", 11)
    stats = (
        spark.range(20_000)
        .agg(
            avg(keep_draw),
            var_pop(keep_draw),
            corr(keep_draw, split_draw),
            corr(keep_draw, "id"),
        )
        .first()
    )
    assert list(stats) == pytest.approx([1 / 2, 1 / 12, 0, 0], abs=0.02)


def test_poisson_draws_have_unit_mean_and_variance(spark):
    draw = draws.poisson_draw("id", seed=11)
    assert list(
        spark.range(100_000).agg(avg(draw), var_pop(draw)).first()
    ) == pytest.approx([1, 1], abs=0.02)


def test_vector_arithmetic(spark):
    rows = [([1.0, 2.0, 4.0], 2.0), (None, 1.0)]
    schema = "v array<double>, n double"
    assert evaluate(spark, vectors.vector_sum("v", 3, "n"), rows, schema) == [
        [2.0, 4.0, 8.0]
    ]
    assert evaluate(spark, vectors.dot("v", [-1e-20, 0.5], start=1), rows, schema) == [
        2.0,
        None,
    ]
    assert evaluate(
        spark,
        vectors.divide_elements(vectors.slice_vector("v", range(1, 3)), "n"),
        rows,
        schema,
    ) == [[1.0, 2.0], None]
