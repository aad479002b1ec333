"""Token counts for a unigram vocabulary, without building the tokens.

An Aho-Corasick automaton lists every vocabulary piece that ends at each
character of a word. Viterbi's algorithm then carries two numbers along: the
best score so far and how many pieces it took. Ties and unknown characters
follow the rules of the usual unigram tokenizers, so counts equal theirs: of
equal scores the path whose last piece is longest stays, and an unknown character
costs ten more than the worst piece and is spelled in byte pieces, if the
vocabulary has them.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WORD_START = "▁"
UNKNOWN_PENALTY = 10.0
# Counts of words that one Python worker remembers.
WORDS_REMEMBERED = 1_000_000


class TokenCounter:
    """Counts the pieces of words for a list of (piece, score)."""

    def __init__(self, pieces: list[tuple[str, float]]):
        self.automaton = ahocorasick.Automaton()
        for piece, score in pieces:
            if piece:
                self.automaton.add_word(piece, (len(piece), score))
        self.automaton.make_automaton()
        self.unknown = min(score for _, score in pieces) - UNKNOWN_PENALTY
        self.has_bytes = all(f"<0x{b:02X}>" in self.automaton for b in range(256))
        self.known: dict[bytes, int] = {}

    def count_word(self, word: str) -> int:
        """Pieces of the best path through one word."""
        n = len(word)
        score, count = [0.0] + [-np.inf] * n, [0] * (n + 1)
        after_unknown = [False] * (n + 1)
        single = [False] * (n + 1)
        done = 0

        def settle(end: int) -> None:
            # A character that is no piece by itself can still be passed as unknown.
            nonlocal done
            while done < end:
                done += 1
                if not single[done] and (other := score[done - 1] + self.unknown) > score[done]:
                    size = len(word[done - 1].encode()) if self.has_bytes else 0 if after_unknown[done - 1] else 1
                    score[done], count[done], after_unknown[done] = other, count[done - 1] + size, True

        for last, (length, value) in self.automaton.iter(word):
            end = last + 1
            settle(last)
            single[end] |= length == 1
            if (other := score[end - length] + value) > score[end]:
                score[end], count[end], after_unknown[end] = other, count[end - length] + 1, False
        settle(n)
        return count[n]

    def count(self, text: bytes) -> int:
        """Pieces of a UTF-8 text, whose words begin with a mark and end at ASCII white space."""
        words = text.split()
        known = self.known
        if len(known) > WORDS_REMEMBERED:
            known.clear()
        for word in set(words).difference(known):
            known[word] = self.count_word(WORD_START + word.decode())
        return sum(map(known.__getitem__, words))


def ranked_pieces(model_path: str) -> list[tuple[str, float]]:
    """The pieces of a SentencePiece file with log-probabilities from their ranks (Zipf's law).

    Files of merge-based vocabularies hold ranks instead of probabilities. Pieces
    come in order of frequency, so the piece at rank r gets the probability of
    a 1 / r law.
    """
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_path)
    n = model.get_piece_size()
    total = np.log((1 / np.arange(1, n + 1)).sum())
    return [(model.id_to_piece(i), float(-np.log(i + 1) - total)) for i in range(n)]


def default_pieces() -> list[tuple[str, float]]:
    """``ranked_pieces`` of the 32,000-piece vocabulary in the folder TOKENIZER_DIR."""
    return ranked_pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def count_tokens(docs: DataFrame, pieces: list[tuple[str, float]]) -> DataFrame:
    """(doc_id, n_tokens) for every row of ``docs``.

    Null, empty and blank texts have no tokens. Repeated rows stay; other columns
    are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(pieces)

    def run(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = TokenCounter(shared.value)
        for column in columns:
            yield pa.array([counter.count(t.as_py() or b"") for t in column.cast(pa.binary())], pa.int64())

    return docs.select("doc_id", F.arrow_udf(run, "bigint")(F.col("text")).alias("n_tokens"))
