"""Count the tokens of a unigram tokenizer without materializing them.

An Aho-Corasick automaton finds vocabulary matches, and a Viterbi pass tracks only the best
score and its piece count, so no lattice or backtracking is needed.
"""

import re
from collections.abc import Mapping
from typing import NamedTuple

import ahocorasick
import sentencepiece
from pyspark.sql import DataFrame

from halocline.llm.frames import TEXT
from halocline.llm.workers import MemoCache, apply_elementwise, broadcast_cached_model

# As in SentencePiece: the space marker, and the penalty subtracted from the lowest piece score for unknown characters.
SPACE_MARKER = "▁"
UNKNOWN_PENALTY = 10.0


class Vocabulary(NamedTuple):
    """The scores of the non-special pieces, and whether unknown characters fall back to byte pieces.

    ``normalizer`` is a serialized SentencePiece model used to normalize text before matching. If omitted,
    normalization only prepends a space and replaces spaces with `SPACE_MARKER`.
    """

    scores: Mapping[str, float]
    byte_fallback: bool = False
    normalizer: bytes | None = None


def read_vocabulary(model_file: str) -> Vocabulary:
    """Load the pieces, scores and normalizer of a SentencePiece model. Control and byte pieces never match text."""
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    ids = range(model.get_piece_size())
    special_checks = (
        model.is_unknown,
        model.is_control,
        model.is_unused,
        model.is_byte,
    )
    normal_ids = [
        piece_id
        for piece_id in ids
        if not any(check(piece_id) for check in special_checks)
    ]
    scores = {
        model.id_to_piece(piece_id): model.get_score(piece_id)
        for piece_id in normal_ids
    }
    return Vocabulary(
        scores, any(map(model.is_byte, ids)), model.serialized_model_proto()
    )


def count_tokens(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add or replace ``n_tokens``, the piece count of the best segmentation of the full normalized ``text``.

    Ties go to the segmentation whose last piece starts earliest, as in SentencePiece and the
    ``tokenizers`` library. With byte fallback, an unknown character counts as one token per byte; otherwise
    a run of unknown characters counts as one token. Null or empty text has 0 tokens. All rows, including
    duplicates, and all other columns are preserved. Empty input gives empty output.
    """
    get_counter = broadcast_cached_model(
        documents.sparkSession, PieceCounter, *vocabulary
    )
    return documents.withColumn(
        "n_tokens",
        apply_elementwise(TEXT, lambda text: get_counter().count(text), "long"),
    )


class PieceCounter:
    """Unigram token counter. Counts are computed and cached per word if no piece can span a word boundary."""

    def __init__(
        self,
        scores: Mapping[str, float],
        byte_fallback: bool,
        normalizer: bytes | None = None,
    ):
        model = normalizer and sentencepiece.SentencePieceProcessor(
            model_proto=normalizer
        )
        self._normalize = model.normalize if normalizer else _mark_spaces
        self._automaton = ahocorasick.Automaton()
        for piece, score in scores.items():
            if len(piece) > 1:
                self._automaton.add_word(piece, (len(piece), score))
        self._automaton.make_automaton()
        self._singles = {
            piece: score for piece, score in scores.items() if len(piece) == 1
        }
        self._unknown_score = min(scores.values(), default=0.0) - UNKNOWN_PENALTY
        self._byte_fallback = byte_fallback
        can_split_by_word = SPACE_MARKER in scores and not any(
            SPACE_MARKER in piece.lstrip(SPACE_MARKER) for piece in scores
        )
        self._stretch = re.compile(
            f"{SPACE_MARKER}+[^{SPACE_MARKER}]*|[^{SPACE_MARKER}]+"
            if can_split_by_word
            else "(?s).+"
        )
        self._counts = MemoCache(self._viterbi)

    def count(self, text: str) -> int:
        return sum(
            map(self._counts.__getitem__, self._stretch.findall(self._normalize(text)))
        )

    def _viterbi(self, span: str) -> int:
        """Return the piece count of the best segmentation of ``span``.

        Matches are ordered by end position, longest first, so a later match needs a strictly higher score to win.
        """
        matches = self._automaton.iter(span) if len(self._automaton) else iter(())
        match = next(matches, None)
        scores = [0.0]
        counts = [0]
        prev_is_unknown = False
        for position, char in enumerate(span):
            best_score, count = float("-inf"), 0
            while match and match[0] == position:
                length, score = match[1]
                if (path_score := scores[-length] + score) > best_score:
                    best_score = path_score
                    count = counts[-length] + 1
                match = next(matches, None)
            is_unknown = False
            if (
                path_score := scores[-1] + self._singles.get(char, self._unknown_score)
            ) > best_score:
                best_score = path_score
                count = counts[-1] + 1
                is_unknown = char not in self._singles
                if is_unknown:
                    count = counts[-1] + (
                        len(char.encode())
                        if self._byte_fallback
                        else not prev_is_unknown
                    )
            prev_is_unknown = is_unknown
            scores.append(best_score)
            counts.append(count)
        return counts[-1]


def _mark_spaces(text: str) -> str:
    return text and f" {text}".replace(" ", SPACE_MARKER)
