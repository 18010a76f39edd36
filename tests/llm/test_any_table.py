"""Contract tests for all operators: empty input, invalid UTF-8 and passthrough columns."""

import pytest
from pyspark.sql.functions import concat, create_map, lit, make_valid_utf8

from tests.llm.corpora import (
    BENCHMARK_SCHEMA,
    make_dataframe,
    make_documents,
    generate_text,
    rows_of,
)
from wardsight.llm.decontamination import find_contamination
from wardsight.llm.languages import identify_languages, train_tagger
from wardsight.llm.line_templates import drop_template_lines
from wardsight.llm.mixing import build_mixed_texts, plan_mixture
from wardsight.llm.near_duplicates import drop_near_duplicates
from wardsight.llm.pseudo_likelihood import TrainingConfig, score_documents, train_model
from wardsight.llm.quality import assess_quality
from wardsight.llm.repeated_passages import remove_repeated_passages
from wardsight.llm.secret_scanning import find_secrets
from wardsight.llm.token_counting import UnigramVocabulary, count_tokens

PASSAGE = generate_text("passage", 30)

OPERATORS = {
    "quality": assess_quality,
    "secrets": find_secrets,
    "passages": remove_repeated_passages,
    "leaks": lambda docs: find_contamination(
        docs, make_dataframe(docs.sparkSession, [{"text": PASSAGE}], BENCHMARK_SCHEMA)
    ),
    "lines": drop_template_lines,
    "tokens": lambda docs: count_tokens(docs, UnigramVocabulary({"ka": -1.0})),
    "mix": lambda docs: build_mixed_texts(docs, plan_mixture(docs, {"web": 1})),
    "languages": lambda docs: identify_languages(docs, train_tagger(docs)),
    "likelihood": lambda docs: score_documents(
        docs, train_model(docs, TrainingConfig(n_phases=1, n_steps=2))
    ),
    "copies": drop_near_duplicates,
}

# Names that the operators use for output and intermediate columns.
CONFLICTING_COLUMNS = """
    a b base_failed block bucket contaminated copies count end first key kept label lang_pred leaf leaks limits line
    line_no log_likelihood lot n n_dropped n_lines n_removed N_Tokens n_words outliers passages perplexity rank removed
    root score secrets set_id shard signal size start taken target text_key weight words
""".split()


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_input_returns_empty_result(spark, name):
    assert rows_of(OPERATORS[name](make_dataframe(spark, []))) == []


@pytest.mark.parametrize("name", OPERATORS)
def test_handles_extra_columns_and_invalid_utf8(spark, name):
    docs = make_dataframe(
        spark,
        make_documents(
            [f"{PASSAGE}\n{generate_text(seed % 6, 25)}" for seed in range(8)]
        ),
    )

    # Deliberately invalid UTF-8: each text ends with the lead byte of a multi-byte character.
    docs = docs.withColumn("text", concat("text", lit(b"\xe2").cast("string")))
    extra_columns = {column: lit("mine") for column in CONFLICTING_COLUMNS} | {
        "odd.name": create_map(lit(1), lit(2))
    }
    results = (OPERATORS[name](df) for df in (docs, docs.withColumns(extra_columns)))
    baseline, with_extras = (
        result.withColumn("text", make_valid_utf8("text")).toArrow()
        for result in results
    )
    assert sorted(
        map(str, with_extras.select(baseline.column_names).to_pylist())
    ) == sorted(map(str, baseline.to_pylist()))
    passthrough_columns = (
        set()
        if name == "mix"
        else {
            column
            for column in extra_columns
            if column.lower() not in baseline.column_names
        }
    )
    assert sorted(with_extras.column_names) == sorted(
        [*baseline.column_names, *passthrough_columns]
    )
    assert all(
        with_extras[column].unique().to_pylist() == ["mine"]
        for column in passthrough_columns - {"odd.name"}
    )
