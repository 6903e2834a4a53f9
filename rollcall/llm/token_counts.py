"""Count unigram tokenizer tokens without materializing them.

An Aho-Corasick automaton finds every vocabulary piece in a word. A Viterbi pass then tracks only the
best score and its token count at each position, so no lattice or backtracking is needed. Behaviour
matches the unigram model in the ``tokenizers`` library: scores are summed in double precision, and
ties go to the path whose last piece starts earliest.
"""

import math
import re
import string
from collections.abc import Callable, Collection, Iterable, Iterator, Mapping
from pathlib import Path

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from rollcall.llm.corpus import sanitize_text

# SentencePiece's whitespace marker, and the penalty it subtracts from the lowest piece score for unknown characters.
SPACE_MARKER = "▁"
UNKNOWN_PENALTY = 10.0

_MAX_CACHED_WORDS = 500_000
_MAX_CACHED_WORD_LENGTH = 64


class _TokenCountCache(dict):
    """Cache of token counts for short words, cleared when it reaches capacity."""

    def __init__(self, count_fn: Callable[[str], int]):
        self._count = count_fn

    def __missing__(self, word: str) -> int:
        count = self._count(word)
        if len(self) >= _MAX_CACHED_WORDS:
            self.clear()
        if len(word) <= _MAX_CACHED_WORD_LENGTH:
            self[word] = count
        return count


class UnigramCounter:
    """Counts tokens in normalized text using the given piece scores.

    With ``byte_fallback``, an out-of-vocabulary character counts as one token per byte. Without it,
    consecutive out-of-vocabulary characters count as a single token.
    """

    def __init__(self, scores: Mapping[str, float], byte_fallback: bool):
        self._pieces = ahocorasick.Automaton()
        for piece, score in scores.items():
            self._pieces.add_word(piece, (len(piece), score))
        self._pieces.make_automaton()
        self._characters = {piece for piece in scores if len(piece) == 1}
        self._unknown_score = min(scores.values()) - UNKNOWN_PENALTY
        self._byte_fallback = byte_fallback
        self._words = re.compile(_build_word_pattern(scores, byte_fallback)).findall

    def count_each(self, texts: Iterable[str]) -> Iterator[int]:
        get_cached_count = _TokenCountCache(self._viterbi).__getitem__
        return (sum(map(get_cached_count, self._words(text))) for text in texts)

    def _viterbi(self, word: str) -> int:
        best_scores = [0.0] + [-math.inf] * len(word)
        counts = [0] * (len(word) + 1)
        last_unknown_end = None
        for last_index, (length, score) in self._matches(word):
            end = last_index + 1
            start = end - length
            if best_scores[start] + score > best_scores[end]:
                best_scores[end] = best_scores[start] + score
                if score != self._unknown_score:
                    counts[end] = counts[start] + 1
                else:
                    num_tokens = (
                        len(word[last_index].encode())
                        if self._byte_fallback
                        else int(last_unknown_end != start)
                    )
                    counts[end], last_unknown_end = counts[start] + num_tokens, end
        return counts[-1]

    def _matches(self, word: str) -> Iterator[tuple[int, tuple[int, float]]]:
        """Return matched pieces and unknown characters ordered by end position, then by descending length."""
        matches = self._pieces.iter(word)
        if self._characters.issuperset(word):
            return matches
        unknown = [
            (i, (1, self._unknown_score))
            for i, char in enumerate(word)
            if char not in self._characters
        ]
        return iter(sorted([*matches, *unknown], key=lambda match: match[0]))


def piece_scores(model: SentencePieceProcessor) -> dict[str, float]:
    """Return the score of each piece that can match text, excluding control, unknown, unused and byte pieces."""
    reserved_checks = (
        model.is_control,
        model.is_unknown,
        model.is_unused,
        model.is_byte,
    )
    piece_ids = (
        i
        for i in range(len(model))
        if not any(is_reserved(i) for is_reserved in reserved_checks)
    )
    return {
        model.id_to_piece(piece_id): model.get_score(piece_id) for piece_id in piece_ids
    }


def count_tokens(
    docs_df: DataFrame, model_file: str, column: str = "n_tokens"
) -> DataFrame:
    """Add or replace ``column`` with the number of tokens in each row's ``text``, without a shuffle.

    ``model_file`` is the path to a SentencePiece model on the driver. It supplies the normalizer,
    pieces and scores. It is always treated as a unigram model, so counts for a BPE model reflect
    the highest-scoring segmentation rather than its merge rules.

    Null or empty text has zero tokens, long text is not truncated, and no BOS or EOS token is added.
    Rows are processed independently, other columns are preserved, and empty input gives empty output.
    """
    model_bytes = Path(model_file).read_bytes()

    @F.arrow_udf("long")
    def count_unigram_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = SentencePieceProcessor(model_proto=model_bytes)
        counter = UnigramCounter(
            piece_scores(model),
            byte_fallback=any(map(model.is_byte, range(len(model)))),
        )
        for texts in batches:
            yield pa.array(
                counter.count_each(model.normalize(text.as_py()) for text in texts),
                pa.int64(),
            )

    return docs_df.withColumn(column, count_unigram_tokens(sanitize_text()))


def _build_word_pattern(pieces: Collection[str], byte_fallback: bool) -> str:
    """Build a regex that splits text into independently countable words, never inside a piece or unknown run.

    Where safe, it splits at space markers and at transitions between letters and symbols. Symbols are
    ASCII punctuation, digits and whitespace, plus any character that shares a piece with a symbol.
    """
    charsets = [set(piece.lstrip(SPACE_MARKER)) for piece in pieces]
    if SPACE_MARKER not in pieces or any(SPACE_MARKER in chars for chars in charsets):
        return "(?s).+"
    if not byte_fallback:
        return f"{SPACE_MARKER}*[^{SPACE_MARKER}]+|{SPACE_MARKER}+"
    symbols = set(string.punctuation + string.digits + string.whitespace)
    while overlapping := [
        chars
        for chars in charsets
        if not symbols.isdisjoint(chars) and not symbols >= chars
    ]:
        symbols.update(*overlapping)
    symbol_class = re.escape("".join(sorted(symbols)))
    return f"{SPACE_MARKER}*[^{SPACE_MARKER}{symbol_class}]+|{SPACE_MARKER}*[{symbol_class}]+|{SPACE_MARKER}+"
