"""Tests for the multi-pattern automaton and secret scanning. All keys and passwords here are fake."""

import hashlib
import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    make_dataframe,
    collect_by_doc_id,
    make_documents,
    make_edge_case_documents,
    read_rows,
    rows_of,
    write_corpus,
)
from wardsight.llm import queries
from wardsight.llm.automaton import SEPARATOR, compile_patterns
from wardsight.llm.secret_scanning import (
    DEFAULT_RULES,
    SecretRule,
    find_secrets,
    redact_secrets,
)

PATTERNS = [r"(ab|a)c*", r"a[^a]{2,3}b", r"(?i)A+(bC)?", r"c.\d*\s?c", r"(a*b)+"]
FORWARDS = compile_patterns(PATTERNS)
BACKWARDS = compile_patterns(PATTERNS, search_backwards=True)

# Fake test values that only mimic the format of real credentials.
EXAMPLES = {
    "assign": "Api_Key': \"not-a-real-value",
    "access": "AKIA" + "X" * 14,
    "hex": "0123456789abcdef",
    "private_key": "-----BEGIN TEST PRIVATE KEY-----\nbm90IGEga2V5\n-----END TEST PRIVATE KEY-----",
    "github": "ghp_" + "x" * 36,
    "slack": "xoxb-" + "x" * 15,
    "stripe": "sk_live_" + "x" * 24,
    "google": "AIza" + "x" * 35,
    "jwt": "eyJ" + "x" * 12 + ".eyJ" + "x" * 12 + "." + "x" * 12,
    "bearer": "Bearer " + "x" * 32,
    "url_login": "://someone:made-up@",
}


def reference_scan(text, rules=DEFAULT_RULES):
    matches = [
        (match.start(), rule_index, match.end())
        for rule_index, rule in enumerate(rules)
        for match in re.finditer(rule.pattern, text or "", re.ASCII)
        if len(match.groupdict().get("value", match[0]).encode()) >= rule.min_bytes
    ]
    return [
        {"kind": rules[rule_index].kind, "start": start, "end": end}
        for start, rule_index, end in sorted(matches)
    ]


@given(st.text("abc1 \n", max_size=14))
@settings(deadline=None, max_examples=300)
def test_forward_and_backward_automata_match_python_regex(text):
    data = text.encode() + bytes([SEPARATOR])
    start_masks = BACKWARDS.accepts[
        BACKWARDS.states_along(np.frombuffer(data, np.uint8)[::-1])
    ][::-1]
    for pattern_index, pattern in enumerate(map(re.compile, PATTERNS)):
        for start in range(len(text)):
            ends = [
                end
                for end in range(start, len(text) + 1)
                if pattern.fullmatch(text, start, end)
            ]
            assert bool(start_masks[start] >> pattern_index & 1) == bool(ends)
            assert FORWARDS.longest_match(data, start, pattern_index) == max(
                ends, default=start
            )


def test_vectorised_scan_matches_sequential_scan_when_states_never_converge():
    parity_automaton = compile_patterns(["(aa)+b"], search_backwards=True)
    data = np.frombuffer(b"xb" + b"a" * 1500 + b"b" + b"a" * 777, np.uint8)
    state, expected = parity_automaton.start, []
    for byte in data:
        expected.append(
            state := parity_automaton.transitions[
                state, parity_automaton.byte_class[byte]
            ]
        )
    assert parity_automaton.states_along(data).tolist() == expected


def test_automaton_is_minimal():
    n_states_including_dead = 5
    assert len(compile_patterns(["(a|b)*abb"]).transitions) == n_states_including_dead
    assert (
        len(compile_patterns(["(a*b*)*ab{2}"]).transitions) == n_states_including_dead
    )


@pytest.mark.parametrize("pattern", [r"(a)\1", r"^a", r"a(?=b)", r"a+?", r"a*", r"[é]"])
def test_rejects_unsupported_patterns(pattern):
    with pytest.raises(ValueError):
        compile_patterns([pattern])


def test_find_secrets_matches_per_rule_regex_search(spark):
    rng = random.Random(0)
    parts = [
        *EXAMPLES.values(),
        "token",
        "SECRET",
        "ſecret",
        "toKen",
        "=",
        ": ",
        "'",
        " ",
        "é😀",
        "AKIA",
        "abcdef01",
    ]
    texts = ["".join(rng.choices(parts, k=rng.randint(1, 12))) for _ in range(1500)]
    texts += ["token=secret: swallowed-by-a-short-match", "01234567", "89abcdef"]
    texts += ["0" * 5000, "token" + " " * 900 + "=x" * 9]
    documents = make_documents(texts, 2000) + make_edge_case_documents()
    rows = rows_of(find_secrets(make_dataframe(spark, documents)))
    assert len(rows) == len(documents)
    assert [row["secrets"] for row in rows] == [
        reference_scan(row["text"]) for row in rows
    ]


def test_detects_every_secret_kind_with_code_point_offsets(spark, tmp_path):
    corpus_dir = write_corpus(
        tmp_path, make_documents(f"é😀 {example} !" for example in EXAMPLES.values())
    )
    rows = collect_by_doc_id(queries.secret_scan(spark, corpus_dir))
    for doc_id, (kind, example) in enumerate(EXAMPLES.items()):
        assert rows[doc_id]["spans"] == f"{kind}:3:{3 + len(example)}"
        assert [
            rows[doc_id][f"n_{base_kind}"] for base_kind in ("assign", "access", "hex")
        ] == [doc_id == n for n in range(3)]


def test_overlapping_secrets_are_redacted_with_single_mask(spark):
    rules = [SecretRule("letters", "[a-c]+"), SecretRule("mixed", "c[0-9]+")]
    secrets_df = find_secrets(
        make_dataframe(spark, make_documents(["é abc12 - b", "none", None])), rules
    )
    redacted = collect_by_doc_id(
        secrets_df.select("doc_id", redact_secrets("#").alias("text"))
    )
    assert [redacted[doc_id]["text"] for doc_id in range(3)] == [
        "é # - #",
        "none",
        None,
    ]


def test_base_kind_digest_matches_reference_on_sample_corpus(spark, medium_tables):
    rows = collect_by_doc_id(queries.secret_scan(spark, medium_tables))
    for row in read_rows(medium_tables):
        spans = ",".join(
            "{kind}:{start}:{end}".format(**span)
            for span in reference_scan(row["text"], DEFAULT_RULES[:3])
        )
        assert (
            rows[row["doc_id"]]["base_sha256"]
            == hashlib.sha256(spans.encode()).hexdigest()
        )
    assert any(row["n_assign"] for row in rows.values())
