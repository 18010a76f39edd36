"""Tests for template-based line deduplication, using hand-written cases and a reference parse tree."""

import random
import re
from collections import Counter, defaultdict

from tests.llm.corpora import (
    make_dataframe,
    collect_by_doc_id,
    make_document,
    make_documents,
    make_edge_case_documents,
    generate_text,
    read_rows,
    rows_of,
    split_on_whitespace,
)
from tests.settings import physical_plan, capture_write_plans
from wardsight.llm import line_templates, queries
from wardsight.llm.line_templates import TemplateTree, drop_template_lines

NAMES = "ada bob cyd dee eli fay gus hal".split()


def masked(line):
    tokens = [
        "<*>" if re.search("[0-9@]|://", word) else word
        for word in split_on_whitespace(line)
    ]
    return tuple(
        tokens
        if any(not re.search("[0-9@]|://", word) for word in split_on_whitespace(line))
        else split_on_whitespace(line)
    )


def template_fields(tokens, depth):
    return [
        (position, token)
        for position, token in enumerate(tokens)
        if position >= depth and token != "<*>"
    ]


def reference_line_dedup(texts, tree):
    """Map each text to a copy with its recurring template lines removed."""
    leaves, recurring = defaultdict(set), set()
    for text in texts:
        for tokens in filter(None, map(masked, text.split("\n"))):
            leaves[len(tokens), tokens[: tree.depth]].add((text, tokens))
    for lines in leaves.values():
        fields = {tokens: template_fields(tokens, tree.depth) for _, tokens in lines}
        field_counts = Counter(field for _, tokens in lines for field in fields[tokens])
        min_count = max(tree.min_documents, tree.support * len(lines))
        templates = defaultdict(set)
        for text, tokens in lines:
            templates[tokens].add((text, tokens))
            constant_fields = [
                field for field in fields[tokens] if field_counts[field] >= min_count
            ]
            if len(constant_fields) >= max(
                tree.min_constants, tree.similarity * len(fields[tokens])
            ):
                templates[frozenset(constant_fields)].add((text, tokens))
        for occurrences in templates.values():
            if len({text for text, _ in occurrences}) >= tree.min_documents:
                recurring.update(tokens for _, tokens in occurrences)
    return {
        text: "\n".join(
            line for line in text.split("\n") if masked(line) not in recurring
        )
        for text in texts
    }


def assert_matches_reference(result_df, documents, tree=TemplateTree()):
    cleaned = reference_line_dedup({row["text"] for row in documents} - {None}, tree)
    expected = Counter((row["doc_id"], cleaned.get(row["text"])) for row in documents)
    assert (
        Counter((row["doc_id"], row["text"]) for row in rows_of(result_df)) == expected
    )
    assert any(text != cleaned_text for text, cleaned_text in cleaned.items())


def test_drops_templates_with_variable_fields_and_keeps_prose(spark):
    bodies = [
        f"It was {generate_text(name, 6)}\n \n{i} {i * 7}"
        for i, name in enumerate(NAMES)
    ]
    texts = [
        f"Posted by {name} in the forum\n{bodies[i]}\nPage {i}  of 9\nAll rights reserved.\r"
        for i, name in enumerate(NAMES)
    ]
    rows = collect_by_doc_id(
        drop_template_lines(make_dataframe(spark, make_documents(texts)))
    )
    assert [rows[doc_id]["text"] for doc_id in range(8)] == bodies
    assert (rows[0]["n_lines"], rows[0]["n_dropped"]) == (6, 3)


def test_template_must_recur_across_distinct_texts(spark):
    log_text = "\n".join(f"Login of {name} was accepted today" for name in NAMES * 2)
    texts = [
        log_text,
        *["a much copied text\nin two lines"] * 9,
        *(f"{name}\nseen four times" for name in NAMES[:4]),
    ]
    assert not any(
        row["n_dropped"]
        for row in rows_of(
            drop_template_lines(make_dataframe(spark, make_documents(texts)))
        )
    )


def test_keep_first_preserves_lines_of_lowest_doc_id(spark):
    documents = [
        make_document(doc_id, f"{doc_id}\nthe footer")
        for doc_id in (None, 9, 3, 4, 5, 3)
    ]
    rows = rows_of(
        drop_template_lines(make_dataframe(spark, documents), keep_first=True)
    )
    assert [row["doc_id"] for row in rows if row["text"].endswith("footer")] == [3, 3]


def test_skewed_leaves_and_edge_cases_match_reference(spark, as_if_large):
    rng = random.Random(3)
    tree = TemplateTree(min_documents=3, depth=1, support=0.2)

    def generate_line():
        return " ".join(
            rng.choices(
                ["on", "of", "7", *NAMES], [9, 6, 2, *[1] * 8], k=rng.randint(0, 9)
            )
        )

    documents = (
        make_documents("\n".join(generate_line() for _ in range(4)) for _ in range(250))
        + make_edge_case_documents()
    )
    assert_matches_reference(
        drop_template_lines(make_dataframe(spark, documents), tree), documents, tree
    )


def test_line_text_is_joined_only_for_frequent_leaves(spark, monkeypatch):
    joined_row_counts = []
    original_join_back = line_templates.join_back

    def spy_join_back(df, *args):
        if "masked" in df.columns:
            joined_row_counts.append(df.count())
        return original_join_back(df, *args)

    monkeypatch.setattr(line_templates, "join_back", spy_join_back)
    texts = [
        f"Posted by {name} in the forum\n"
        + "\n".join(f"{name} {other}" for other in NAMES)
        for name in NAMES
    ]
    assert_matches_reference(
        drop_template_lines(make_dataframe(spark, make_documents(texts))),
        make_documents(texts),
    )
    assert max(joined_row_counts) == len(NAMES)


def test_sample_corpus_matches_reference_without_python_udfs(
    spark, medium_tables, monkeypatch
):
    plans = capture_write_plans(monkeypatch)
    result_df = queries.line_dedup(spark, medium_tables)
    assert_matches_reference(result_df, read_rows(medium_tables))
    assert not re.search(
        "Python|Pandas|Arrow|RDD", "".join([*plans, physical_plan(result_df)])
    )
