"""Detect credentials in text using a single automaton for all rules.

One reverse pass over the bytes finds every offset where a match of any rule starts. Only those few
offsets are then scanned forwards to find where the matches end.
"""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    concat,
    greatest,
    lit,
    struct,
    substr,
    when,
)

from wardsight.llm import words as W
from wardsight.llm.automaton import SEPARATOR, Automaton, compile_patterns
from wardsight.llm.documents import Columns, with_text_batch_columns


@dataclass(frozen=True)
class SecretRule:
    """A detection rule for one kind of secret.

    The ``value`` group, or the whole match if the pattern has none, must be at least ``min_bytes`` long.
    Avoid length constraints in the pattern, because counted repetition multiplies the automaton's states.
    """

    kind: str
    pattern: str
    min_bytes: int = 0

    def long_enough(self, matched: bytes) -> bool:
        """Return whether a match meets the minimum length."""
        if "(?P<value>" in self.pattern:
            matched = re.fullmatch(self.pattern.encode(), matched)["value"] or b""
        return len(matched) >= self.min_bytes


# Assignments to credential-like names, cloud access key ids, and long hexadecimal strings.
BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?(?P<value>[A-Za-z0-9+/_.=-]+)""",
        min_bytes=12,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]+", min_bytes=18),
    SecretRule("hex", r"[0-9a-f]{16,}"),
)

# Publicly documented key and token formats.
FORMAT_RULES = (
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----([A-Za-z0-9+/=\s]+-----END [A-Z ]*PRIVATE KEY-----)?",
    ),
    SecretRule("github", r"gh[oprsu]_[A-Za-z0-9]+", min_bytes=40),
    SecretRule("slack", r"xox[abprs]-[A-Za-z0-9-]+", min_bytes=20),
    SecretRule("stripe", r"[rs]k_live_[A-Za-z0-9]+", min_bytes=32),
    SecretRule("google", r"AIza[A-Za-z0-9_-]+", min_bytes=39),
    SecretRule(
        "jwt", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+", min_bytes=40
    ),
    SecretRule("bearer", r"Bearer (?P<value>[A-Za-z0-9+/_.=-]+)", min_bytes=32),
    SecretRule("url_login", r"://[^\s:/@]+:(?P<value>[^\s:/@]+)@", min_bytes=4),
)

DEFAULT_RULES = BASE_RULES + FORMAT_RULES


def find_secrets(
    docs: DataFrame, rules: Sequence[SecretRule] = DEFAULT_RULES
) -> DataFrame:
    """Add a ``secrets`` array with each match's ``kind``, ``start`` and exclusive ``end``, in code points.

    Each rule finds its non-overlapping leftmost-longest matches, then drops those below its minimum
    length. Matches of different rules may overlap; spans are sorted by start, then by rule. Each row
    is scanned independently and in full, and a null or empty text yields an empty array.
    """
    patterns = [rule.pattern for rule in rules]
    scanner = _Scanner(
        rules,
        compile_patterns(patterns, search_backwards=True),
        compile_patterns(patterns),
    )
    return with_text_batch_columns(
        docs, scanner.scan, "secrets array<struct<kind: string, start: int, end: int>>"
    )


def redact_secrets(mask: str = "[SECRET]") -> Column:
    """Return ``text`` with the spans from :func:`find_secrets` masked. Overlapping spans share one mask."""

    def merge(acc: Column, secret: Column) -> Column:
        preceding_text = substr(
            col("text"), acc["end"] + 1, secret["start"] - acc["end"]
        )
        segment = when(secret["start"] < acc["end"], "").otherwise(
            concat(preceding_text, lit(mask))
        )
        end = greatest(acc["end"], secret["end"])
        return struct(concat(acc["text"], segment).alias("text"), end.alias("end"))

    def finish(acc: Column) -> Column:
        return concat(acc["text"], substr(col("text"), acc["end"] + 1))

    return aggregate(
        "secrets", struct(lit("").alias("text"), lit(0).alias("end")), merge, finish
    )


@dataclass(frozen=True)
class _Scanner:
    rules: Sequence[SecretRule]
    finder: Automaton
    matcher: Automaton

    def scan(self, texts: pa.Array) -> Columns:
        data, bounds = W.encode_texts(texts)
        data = data.copy()
        data[bounds[1:] - 1] = SEPARATOR
        starts, rule_indices, ends = (
            np.array(sorted(self._spans(data)), np.int64).reshape(-1, 3).T
        )
        counts = np.diff(np.searchsorted(starts, bounds))
        kinds = pa.array([rule.kind for rule in self.rules]).take(rule_indices)
        fields = kinds, *(
            W.count_code_points(data, np.repeat(bounds[:-1], counts), offsets)
            for offsets in (starts, ends)
        )
        return {
            "secrets": W.to_list_array(
                pa.StructArray.from_arrays(fields, ["kind", "start", "end"]), counts
            )
        }

    def _spans(self, data: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """Yield ``(start, rule_index, end)`` for each secret, using byte offsets."""
        states = self.finder.states_along(data[::-1])
        accepting_indices = np.flatnonzero((self.finder.accepts != 0).take(states))[
            ::-1
        ]
        starts = len(data) - 1 - accepting_indices
        rule_bitmasks = self.finder.accepts[states[accepting_indices]]
        content = data.tobytes()
        for rule_index, rule in enumerate(self.rules):
            end = 0
            for start in starts[rule_bitmasks >> rule_index & 1 == 1].tolist():
                if start >= end:
                    end = self.matcher.longest_match(content, start, rule_index)
                    if rule.long_enough(content[start:end]):
                        yield start, rule_index, end
