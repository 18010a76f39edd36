"""Count unigram tokenizer tokens without materializing them.

An Aho-Corasick automaton finds all vocabulary matches in a text, and the Viterbi algorithm tracks
only two values per position: the best score and the token count of the best path.
"""

import math
import re
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from wardsight.llm.documents import Columns, with_text_batch_columns

# SentencePiece's whitespace symbol, and its penalty for unknown characters relative to the lowest piece score.
SPACE_MARKER = "\u2581"
UNKNOWN_PENALTY = 10.0

# Limits of the per-task token count cache: maximum number of entries and maximum word length.
_REMEMBERED_WORDS = 500_000
_MAX_CACHED_LENGTH = 40


@dataclass(frozen=True)
class UnigramVocabulary:
    """Subword piece scores and the normaliser applied before tokenization.

    With ``byte_fallback``, an unknown character counts as one token per byte. Otherwise, consecutive
    unknown characters count as a single token.
    """

    scores: Mapping[str, float]
    normalise: Callable[[str], str] = str
    byte_fallback: bool = False

    @classmethod
    def from_sentencepiece(cls, model_file: str) -> "UnigramVocabulary":
        """Load the pieces, scores and normaliser from a SentencePiece model file on the driver.

        BPE models store integer ranks instead of log-probabilities, so their pieces are scored with
        :func:`zipf_scores`. The resulting segmentation may differ from the model's own BPE output.
        """
        model = SentencePieceProcessor(model_file=str(model_file))
        piece_ids = range(model.get_piece_size())
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_unused,
            model.is_byte,
        )
        regular_ids = [
            piece_id
            for piece_id in piece_ids
            if not any(check(piece_id) for check in special_checks)
        ]
        scores = {
            model.id_to_piece(piece_id): model.get_score(piece_id)
            for piece_id in regular_ids
        }
        if all(score.is_integer() for score in scores.values()):
            scores = zipf_scores(list(scores))
        return cls(
            scores,
            lambda text: model.normalize(text),
            any(map(model.is_byte, piece_ids)),
        )


def zipf_scores(pieces: Sequence[str]) -> dict[str, float]:
    """Return Zipf log-probabilities for pieces sorted by descending frequency.

    Scores are rounded to multiples of 1/16, which sum exactly, so all tokenizers see the same ties.
    """
    total = sum(1 / rank for rank in range(1, len(pieces) + 1))
    return {
        piece: -round(16 * math.log(rank * total)) / 16
        for rank, piece in enumerate(pieces, start=1)
    }


def count_tokens(docs: DataFrame, vocabulary: UnigramVocabulary) -> DataFrame:
    """Add ``n_tokens``, the length of the best-scoring segmentation of the whole text, excluding BOS/EOS.

    Ties go to the path whose last piece starts earlier, as in the unigram models of SentencePiece and
    the tokenizers library. Scores are summed in double precision, as in the latter. Rows are counted
    independently, and a null or empty text has 0 tokens.
    """
    return with_text_batch_columns(
        docs, PieceCounter(vocabulary).count_texts, "n_tokens long"
    )


class PieceCounter(dict):
    """Lazily populated cache that maps segments of normalised text to their token counts."""

    def __init__(self, vocabulary: UnigramVocabulary):
        super().__init__()
        self.normalise = vocabulary.normalise
        self.byte_fallback = vocabulary.byte_fallback
        self.unknown_score = min(vocabulary.scores.values()) - UNKNOWN_PENALTY
        self.characters = frozenset(
            piece for piece in vocabulary.scores if len(piece) == 1
        )
        self.matcher = ahocorasick.Automaton()
        for piece, score in vocabulary.scores.items():
            self.matcher.add_word(piece, (len(piece), score, 1))
        self.matcher.make_automaton()

        # Words can be tokenized independently unless a piece or a run of unknown characters can span a word boundary.
        crosses_words = any(
            SPACE_MARKER in piece.lstrip(SPACE_MARKER) for piece in vocabulary.scores
        )
        crosses_words |= SPACE_MARKER not in self.characters
        self.stretch = re.compile(
            "(?s).+"
            if crosses_words
            else f"{SPACE_MARKER}+[^{SPACE_MARKER}]*|[^{SPACE_MARKER}]+"
        )

    def count_texts(self, texts: pa.Array) -> Columns:
        """Return the ``n_tokens`` column for a batch of texts."""
        return {"n_tokens": [self.count(text) for text in texts.to_pylist()]}

    def count(self, text: str | None) -> int:
        """Return the number of tokens in a single text."""
        return (
            sum(map(self.__getitem__, self.stretch.findall(self.normalise(text))))
            if text
            else 0
        )

    def __missing__(self, segment: str) -> int:
        count = self._viterbi(segment)
        if len(self) >= _REMEMBERED_WORDS:
            self.clear()
        if len(segment) <= _MAX_CACHED_LENGTH:
            self[segment] = count
        return count

    def _viterbi(self, segment: str) -> int:
        """Return the token count of the best-scoring segmentation.

        Matches are ordered by end position, longest first, so a strict comparison breaks ties correctly.
        Entry i of each table covers the text through character i. The extra entry at -1 is the initial state.
        """
        matches = self.matcher.iter(segment)
        if not self.characters.issuperset(segment):
            unknown_piece = (1, self.unknown_score, 0)
            unknown_matches = [
                (end, unknown_piece)
                for end, char in enumerate(segment)
                if char not in self.characters
            ]
            matches = sorted([*matches, *unknown_matches], key=lambda match: match[0])

        best_scores = [-math.inf] * len(segment) + [0.0]
        counts = [0] * (len(segment) + 1)
        last_unknown = None
        for end, (length, score, n_tokens) in matches:
            score += best_scores[end - length]
            if score > best_scores[end]:
                if not n_tokens:
                    n_tokens = (
                        len(segment[end].encode())
                        if self.byte_fallback
                        else int(last_unknown != end - 1)
                    )
                    last_unknown = end
                best_scores[end], counts[end] = score, counts[end - length] + n_tokens
        return counts[len(segment) - 1]
