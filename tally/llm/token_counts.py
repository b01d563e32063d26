"""Count the tokens of texts under a unigram vocabulary, without building the tokens.

A word is segmented so that the scores of its pieces add up to the most. An Aho-Corasick automaton
lists the pieces that end at each character; dynamic programming carries the best score so far and
how many pieces it took. Ties go to the longer last piece and unknown characters fall back to their
bytes, as in the ``tokenizers`` library.
"""

from __future__ import annotations

import math
import os

import ahocorasick
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, SparkSession, functions as F

SPACE = "▁"
UNKNOWN_PENALTY = 10.0
LONGEST_KEPT = 40  # characters of a word whose count is remembered
WORDS_KEPT = 700_000


def read_vocabulary(path: str) -> list[tuple[str, float]]:
    """Pieces and log-probabilities of a SentencePiece file, single bytes and controls left out.

    A unigram file holds log-probabilities. A BPE file holds negated merge ranks instead; by Zipf's
    law these stand for log-probabilities of ``-ln(1 + rank)``.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    ids = [
        i for i in range(model.get_piece_size())
        if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))
    ]
    scores = [model.get_score(i) for i in ids]
    if all(s == int(s) for s in scores):
        scores = [-math.log1p(-s) for s in scores]
    return [(model.id_to_piece(i), s) for i, s in zip(ids, scores)]


class PieceCounter(dict):
    """Number of pieces of each word; words are added when they are looked up."""

    def __init__(self, vocabulary: list[tuple[str, float]]):
        super().__init__()
        self._unknown = min(score for _, score in vocabulary) - UNKNOWN_PENALTY
        self._pieces = ahocorasick.Automaton()
        for piece, score in vocabulary:
            self._pieces.add_word(piece, (len(piece), score))
        self._pieces.make_automaton()

    def count(self, word: str) -> int:
        size = len(word)
        score, pieces = [0.0] + [-math.inf] * size, [0] * (size + 1)
        matches = self._pieces.iter(word)
        end, match = next(matches, (size, None))
        for last in range(size):
            best, taken, single = -math.inf, 0, False
            while end == last:  # the longest piece first, which ties leave in place
                length, own = match
                total = own + score[last + 1 - length]
                if total > best:
                    best, taken = total, pieces[last + 1 - length] + 1
                single = single or length == 1
                end, match = next(matches, (size, None))
            if not single and self._unknown + score[last] > best:
                best = self._unknown + score[last]
                taken = pieces[last] + len(word[last].encode("utf-8", "replace"))
            score[last + 1], pieces[last + 1] = best, taken
        return pieces[size]

    def __missing__(self, word: str) -> int:
        found = self.count(SPACE + word)
        if len(word) <= LONGEST_KEPT:
            self[word] = found
        return found

    def tokens(self, text: str | None) -> int:
        """Pieces of a whole text, which is cut before every space; a first word also gets one."""
        if not text:
            return 0
        if len(self) > WORDS_KEPT:
            self.clear()
        found = text.replace(SPACE, " ").split(" ")
        if not found[0]:  # the text begins with a space of its own
            found = found[1:]
        return sum(map(self.__getitem__, found))


def token_count(spark: SparkSession, text: Column | str, vocabulary_path: str) -> Column:
    """The number of tokens of each text, as a long; 0 if it is null or empty."""
    shared = spark.sparkContext.broadcast(read_vocabulary(vocabulary_path))  # a fixed file
    made: list[PieceCounter] = []

    @F.arrow_udf("long")
    def count(texts: pa.Array) -> pa.Array:
        if not made:
            made.append(PieceCounter(shared.value))
        return pa.array([made[0].tokens(t.as_py()) for t in texts], pa.int64())

    return count(text)


def default_vocabulary() -> str:
    """The SentencePiece vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
