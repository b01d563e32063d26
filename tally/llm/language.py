"""Language identification with interpolated Kneser-Ney character models.

Every language has a model of the characters in its words, case folded, with the word's edges as
characters of their own. The n-grams of all languages lie in one sorted hash array per order, beside
a column of discounted probabilities for each language. A text gets the language with the lowest
cross-entropy per character, unless even that is far above what the language's own texts have.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession, functions as F

from tally.llm.storage import bound_batches
from tally.llm.text_arrays import Vocabulary, blocks, mix, vocabulary

ORDER = 4
TEXTS_PER_LANGUAGE = 400
UNDETERMINED = "und"
ALPHABET = 1 << 16  # what is left for unseen characters is spread over so many
SHORT_TEXT_DEVIATIONS = 4.0
BLOCK_BYTES = 2 << 20
CHARACTERS_AT_ONCE = 1 << 15
EDGE = 0x20
_STEP = 0x9E3779B97F4A7C15
_EDGE_ALONE = mix(np.array([EDGE + 1], np.uint64))[0]  # the hash of a leading edge, as a context


@dataclass
class Letters:
    """Characters of a vocabulary's letter runs, each run followed by an edge."""

    codes: np.ndarray
    word: np.ndarray  # the distinct word that a character belongs to
    history: np.ndarray  # characters before it, back to the run's leading edge
    has_letter: np.ndarray  # for each distinct word


def _letters(vocab: Vocabulary) -> Letters:
    raw = np.frombuffer(
        vocab.data.tobytes().decode("utf-8", "replace").encode("utf-32-le"), np.uint32
    )
    kinds, which = np.unique(raw, return_inverse=True)
    letter = np.array([chr(c).isalpha() for c in kinds], bool)[which]
    folded = np.array([ord(chr(c).lower()[0]) for c in kinds], np.uint64)[which]
    between = raw == EDGE
    word = np.cumsum(between) - 1 - between  # a word's closing edge belongs to it
    has_letter = np.zeros(len(vocab.starts), bool)
    has_letter[word[letter]] = True
    codes = np.where(letter, folded, np.uint64(EDGE))
    keep = letter.copy()
    keep[1:] |= letter[:-1]  # the edge after a run
    codes, word = codes[keep], word[keep]
    edges = np.flatnonzero(codes == EDGE)
    run = np.diff(edges, prepend=-1)
    history = np.arange(len(codes)) - np.repeat(edges - run, run)
    return Letters(codes, word, history, has_letter)


def _grams(letters: Letters, order: int) -> list[np.ndarray]:
    """``out[n]``: for each character the hash of it and the n before it, a leading edge included."""
    codes, history = letters.codes, letters.history
    out, sums = [], np.zeros(len(codes), np.uint64)
    for n in range(order):
        before = np.full(len(codes), EDGE, np.uint64)
        before[n:] = codes[: len(codes) - n]
        before[history == n] = EDGE
        sums = sums + (before + np.uint64(1)) * np.uint64(pow(_STEP, n, 1 << 64))
        out.append(mix(sums ^ np.uint64(n)))
    return out


def _find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return at, keys[at] == wanted


@dataclass
class _Level:
    """One order: its n-grams and their contexts, each with a row per hash and a column per language."""

    grams: np.ndarray
    seen: np.ndarray
    contexts: np.ndarray
    passed_on: np.ndarray


@dataclass
class LanguageModel:
    languages: list[str]
    levels: list[_Level]
    limits: np.ndarray  # for each language: the highest cross-entropy of its texts, and
    spread: np.ndarray  # how much that of one character deviates

    def word_scores(self, letters: Letters, words: int) -> tuple[np.ndarray, np.ndarray]:
        """Log-probability of each distinct word in every language, and its number of characters."""
        grams = _grams(letters, len(self.levels))
        logs = np.empty((len(letters.codes), len(self.languages)), np.float32)
        for lo in range(0, len(logs), CHARACTERS_AT_ONCE):
            part = np.arange(lo, min(lo + CHARACTERS_AT_ONCE, len(logs)))
            p = np.full((len(part), len(self.languages)), 1 / ALPHABET, np.float32)
            for n, level in enumerate(self.levels):
                long = part[letters.history[part] >= n]
                at, known = _find(level.contexts, _contexts(grams, letters, n, long))
                long, at = long[known], at[known]
                own = p[long - lo] * level.passed_on[at]
                at, known = _find(level.grams, grams[n][long])
                own[known] += level.seen[at[known]]
                p[long - lo] = own
            logs[lo : lo + len(part)] = np.log(p)
        sums = [np.bincount(letters.word, x, minlength=words) for x in logs.T]
        return np.column_stack(sums), np.bincount(letters.word, minlength=words)

    def cross_entropies(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Nats per character of each text in every language, the characters, and if it has letters."""
        out = [(np.zeros((0, len(self.languages))), np.zeros(0), np.zeros(0, bool))]
        for block in blocks(texts, BLOCK_BYTES):
            vocab = vocabulary(block)
            letters = _letters(vocab)
            scores, sizes = self.word_scores(letters, len(vocab.starts))
            total = vocab.text_sums(np.column_stack([scores, sizes, letters.has_letter]))
            n = total[:, -2]
            out.append((-total[:, :-2] / np.maximum(n, 1)[:, None], n, total[:, -1] > 0))
        return tuple(np.concatenate(x) for x in zip(*out))


def _contexts(grams: list[np.ndarray], letters: Letters, n: int, at: np.ndarray) -> np.ndarray:
    """The hashes of the ``n`` characters before those at ``at``."""
    if n == 0:
        return np.zeros(len(at), np.uint64)
    return np.where(letters.history[at] > 1, grams[n - 1][at - 1], _EDGE_ALONE)


def _count(letters: Letters, weights: np.ndarray, order: int) -> list[tuple[np.ndarray, ...]]:
    """For each order: the n-grams, their contexts and their Kneser-Ney counts.

    The highest order counts occurrences. A lower one counts the distinct characters seen before the
    n-gram; n-grams that begin at a word's edge have none and count occurrences too.
    """
    grams = _grams(letters, order)
    out = []
    for n in range(order):
        long = np.flatnonzero(letters.history >= n)
        keys, first, which = np.unique(grams[n][long], return_index=True, return_inverse=True)
        counts = np.bincount(which, weights[long])
        at = long[first]
        if n + 1 < order:
            further = np.flatnonzero(letters.history > n)
            _, one = np.unique(grams[n + 1][further], return_index=True)
            kinds = np.bincount(np.searchsorted(keys, grams[n][further[one]]), minlength=len(keys))
            counts = np.where(kinds > 0, kinds, counts)
        out.append((keys, _contexts(grams, letters, n, at), counts))
    return out


def fit_languages(texts: list[str], labels: list[str], order: int = ORDER) -> LanguageModel:
    """Fit a model for each distinct label, and what cross-entropy its texts usually have.

    Without labelled texts, or without letters in them, the model knows no language.
    """
    languages = sorted(set(labels))
    unknown = LanguageModel([], [], np.zeros(0), np.zeros(0))
    if not languages:
        return unknown
    counted = []
    for language in languages:
        own = pa.array([t for t, l in zip(texts, labels) if l == language], pa.large_string())
        joined = pa.array([" ".join(own.to_pylist())], pa.large_string())
        vocab = vocabulary(next(blocks(joined)))
        letters = _letters(vocab)
        weights = np.bincount(vocab.which, minlength=len(vocab.starts))[letters.word]
        counted.append(_count(letters, weights, order))
    levels = []
    for n in range(order):
        grams = np.unique(np.concatenate([c[n][0] for c in counted]))
        contexts = np.unique(np.concatenate([c[n][1] for c in counted]))
        if not len(grams):
            return unknown
        seen = np.zeros((len(grams), len(languages)), np.float32)
        passed_on = np.ones((len(contexts), len(languages)), np.float32)
        for i, c in enumerate(counted):
            keys, context, counts = c[n]
            once, twice = (counts == 1).sum(), (counts == 2).sum()
            discount = once / max(1, once + 2 * twice) or 0.5
            which = np.searchsorted(contexts, context)
            total = np.bincount(which, counts, minlength=len(contexts))
            # A count is at least 1, so the discount never exceeds it.
            left = discount * np.bincount(which, minlength=len(contexts))
            known = total > 0
            passed_on[known, i] = left[known] / total[known]
            seen[np.searchsorted(grams, keys), i] = (counts - discount) / total[which]
        levels.append(_Level(grams, seen, contexts, passed_on))
    model = LanguageModel(languages, levels, np.zeros(len(languages)), np.zeros(len(languages)))
    entropies, sizes, _ = model.cross_entropies(pa.array(texts, pa.large_string()))
    which = np.searchsorted(languages, labels)
    for i in range(len(languages)):
        own = entropies[(which == i) & (sizes > 0), i]
        foreign = entropies[(which != i) & (sizes > 0), i]
        usual = np.median(own) if len(own) else 0.0
        # An unknown language looks at best like the nearest of the known ones. The limit lies half way there
        # from the language's own least typical texts. A single language gets twice its usual value.
        least_typical = np.quantile(own, 0.995) if len(own) else usual
        nearest = np.quantile(foreign, 0.05) if len(foreign) else 2 * usual
        model.limits[i] = (least_typical + max(nearest, least_typical)) / 2 if len(foreign) else nearest
        if len(own):
            apart = np.abs(own - usual) * np.sqrt(sizes[(which == i) & (sizes > 0)])
            model.spread[i] = 1.4826 * np.median(apart)
    return model


def identify_language(spark: SparkSession, model: LanguageModel, text: Column | str) -> Column:
    """A struct for each text: ``lang``, ``score``, ``cross_entropy`` and ``accepted``.

    ``score`` is the language's share of the likelihood, flattened to that of 20 characters. A text is
    not accepted if its cross-entropy is nearer to that of a foreign language than to that of the language's own
    texts, with some allowance for short texts. A text without letters, or null, is ``und`` with score 0, and is accepted only
    if it is null or blank: there is nothing in it to reject. A model that knows no language accepts every
    text as ``und``.
    """
    if not model.languages:
        nothing = F.lit(0.0)
        return F.struct(F.lit(UNDETERMINED).alias("lang"), nothing.alias("score"),
                        nothing.alias("cross_entropy"), F.lit(True).alias("accepted"))
    bound_batches(spark)
    shared = spark.sparkContext.broadcast(model)
    kind = "struct<lang: string, score: double, cross_entropy: double, accepted: boolean>"

    @F.arrow_udf(kind)
    def identify(texts: pa.Array) -> pa.Array:
        own = shared.value
        entropies, sizes, has_letter = own.cross_entropies(texts)
        best = entropies.argmin(axis=1) if len(entropies) else np.zeros(0, int)
        rows = np.arange(len(best))
        least = entropies[rows, best]
        share = np.exp((least[:, None] - entropies) * np.minimum(sizes, 20)[:, None])
        score = np.where(has_letter, 1 / share.sum(axis=1), 0.0)
        slack = SHORT_TEXT_DEVIATIONS * own.spread[best] / np.sqrt(np.maximum(sizes, 1))
        limit = own.limits[best] + slack
        blank = np.array([not (t or "").strip() for t in texts.to_pylist()], bool)
        names = np.where(has_letter, np.array(own.languages, object)[best], UNDETERMINED)
        return pa.StructArray.from_arrays(
            [
                pa.array(names, pa.string()),
                pa.array(score, pa.float64()),
                pa.array(np.where(has_letter, least, 0.0), pa.float64()),
                pa.array(np.where(has_letter, least <= limit, blank), pa.bool_()),
            ],
            ["lang", "score", "cross_entropy", "accepted"],
        )

    return identify(text)
