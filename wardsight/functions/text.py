"""Tokenizers for keyword extraction and topic modelling."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    lit,
    lower,
    regexp_extract_all,
    regexp_like,
    replace,
)

# Keyword extraction uses terms; topic models count tokens.
TERM_PATTERN = "[a-zA-Z]{2,}"
TOKEN_PATTERN = "[a-zA-Z]+"

# The only non-ASCII characters whose lowercase form contains an ASCII letter.
_DOTTED_CAPITAL_I = "\u0130"
_KELVIN_SIGN = "\u212a"


def extract_keyword_terms(text: Column | str) -> Column:
    """Extract lowercased runs of two or more ASCII letters. Null text returns null."""
    return regexp_extract_all(_ascii_lower(text), lit(TERM_PATTERN), 0)


def tokenize_for_counting(text: Column | str, lowercase: bool = False) -> Column:
    """Extract runs of ASCII letters. Case is preserved by default, so 'Fever' and 'fever' are distinct."""
    return regexp_extract_all(
        _ascii_lower(text) if lowercase else text, lit(TOKEN_PATTERN), 0
    )


def has_no_terms(text: Column | str) -> Column:
    """Return true if the text is null or contains no keyword terms."""
    return ~coalesce(regexp_like(text, lit(TERM_PATTERN)), lit(False))


def _ascii_lower(text: Column | str) -> Column:
    for character in (_DOTTED_CAPITAL_I, _KELVIN_SIGN):
        text = replace(text, lit(character), lit(" "))
    return lower(text)
