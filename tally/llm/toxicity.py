"""A toxicity score from boosted trees over a few dense features of a text.

The features are how dense words of a lexicon are, how often second persons are addressed near them, and the
rates of capitals, punctuation and obfuscated words. The lexicon is learned with the trees: stems that are
far more frequent in toxic texts than in others, in whatever languages the labelled texts have. Isotonic
regression turns the trees' output into a probability.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession, functions as F

from tally.llm.text_arrays import Vocabulary, blocks, vocabulary

TEXTS_PER_LABEL = 1000
FOLDS = 5  # of the labelled texts, for features and scores of texts that a model has not seen
STEM_LENGTHS = (4, 5, 6, 7, 8, 0)  # in characters; 0 is the whole word
LEAST_TEXTS, LEAST_SHARE = 3, 0.02  # a stem must occur in this many toxic texts, and this share of them
MOST_REPEATS = 10  # further uses of a word in one text do not count for the lexicon
LEAST_ODDS = 2.0  # log-odds of a toxic text's word over another's for a place in the lexicon
NEAR_WORDS = 5
BLOCK_BYTES = 4 << 20

TREES, DEPTH, RATE, BINS, LEAST_ROWS = 60, 3, 0.2, 32, 5

# Pronouns of the second person in English, German, French and Spanish.
SECOND_PERSON = """
you your yours yourself u ur du dich dir dein deine deinen deiner ihr euch euer eure
tu te toi ton tes vous votre vos tú ti tus usted ustedes vosotros vosotras
""".split()
# Characters written in place of letters.
LOOKALIKES = {
    "0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s", "!": "i",
    "*": "", ".": "", "-": "", "_": "",
}
EDGES = " .,;:!?\"'()[]{}<>«»„“”‘’¿¡…*#%&$|/\\-_"


@dataclass
class PlainWords:
    """The distinct words of a block in lower case, without marks around them and lookalikes within."""

    vocab: Vocabulary
    words: pa.Array
    obfuscated: np.ndarray

    @classmethod
    def of(cls, vocab: Vocabulary) -> PlainWords:
        ends = np.append(vocab.starts, len(vocab.data)).astype(np.int64)
        raw = pa.Array.from_buffers(pa.large_string(), len(vocab.starts),
                                    [None, pa.py_buffer(ends), pa.py_buffer(np.ascontiguousarray(vocab.data))])
        words = pc.utf8_trim(pc.utf8_lower(raw), EDGES)
        odd = pc.match_substring_regex(words, r"\pL[0-9@$!*._-]+\pL")
        plain = words.filter(odd)
        for mark, letter in LOOKALIKES.items():
            plain = pc.replace_substring(plain, mark, letter)
        return cls(vocab, pc.replace_with_mask(words, odd, plain), odd.to_numpy(zero_copy_only=False))

    def stems(self, length: int) -> pa.Array:
        """Each word's first characters, null if it is no longer than that; the word itself for 0."""
        if not length:
            return pc.if_else(pc.greater(pc.utf8_length(self.words), 1), self.words, None)
        longer = pc.greater(pc.utf8_length(self.words), length)
        return pc.if_else(longer, pc.utf8_slice_codeunits(self.words, 0, length), None)


def learn_lexicon(words: PlainWords, toxic: np.ndarray, learn: np.ndarray) -> dict[int, dict[str, float]]:
    """Stems by length, with the log-odds that a word with it is from a toxic text.

    ``toxic`` are the labels of the block's texts; those marked in ``learn`` count. A longer stem is left
    out unless it says clearly more than a shorter one.
    """
    vocab = words.vocab
    text = np.repeat(np.arange(len(toxic)), np.diff(vocab.bounds))
    pairs, n = np.unique(text * len(words.words) + vocab.which, return_counts=True)
    text, word = np.divmod(pairs, max(len(words.words), 1))
    text, word, n = text[learn[text]], word[learn[text]], np.minimum(n[learn[text]], MOST_REPEATS)
    total = np.bincount(toxic[text].astype(int), n, 2) + 1
    least = max(LEAST_TEXTS, LEAST_SHARE * toxic[learn].sum())
    found: dict[int, dict[str, float]] = {}
    for length in STEM_LENGTHS:
        stems = words.stems(length).dictionary_encode()
        code = pc.fill_null(stems.indices, -1).to_numpy()[word]
        known = code >= 0
        size = len(stems.dictionary)
        count = lambda label: np.bincount(code[known & (toxic[text] == label)], n[known & (toxic[text] == label)], size)
        odds = np.log((count(1) + 0.5) / total[1]) - np.log((count(0) + 0.5) / total[0])
        marked = known & (toxic[text] == 1)
        spread = np.bincount(np.unique(np.column_stack([code[marked], text[marked]]), axis=0)[:, 0], minlength=size)
        own = {}
        for i in np.flatnonzero((spread >= least) & (odds > LEAST_ODDS)):
            stem = stems.dictionary[i].as_py()
            if odds[i] > 1 + max((found[k].get(stem[:k], -1.0) for k in found), default=-1.0):
                own[stem] = float(odds[i])
        found[length] = own
    return found


def features(words: PlainWords, lexicon: dict[int, dict[str, float]], shares: np.ndarray) -> np.ndarray:
    """One row per text of a block; ``shares`` are the rates of capitals, marks and exclamations."""
    vocab = words.vocab
    odds = np.zeros(len(words.words))
    for length, stems in lexicon.items():
        if stems and len(odds):
            at = pc.index_in(words.stems(length), value_set=pa.array(list(stems), pa.large_string()))
            values = np.append(list(stems.values()), 0.0)
            odds = np.maximum(odds, values[pc.fill_null(at, len(stems)).to_numpy()])
    second = pc.is_in(words.words, value_set=pa.array(SECOND_PERSON, pa.large_string())).to_numpy(zero_copy_only=False)
    sums = vocab.text_sums(np.column_stack([odds > 0, odds, words.obfuscated, second]).astype(float))
    bounds = vocab.bounds
    size = np.maximum(np.diff(bounds), 1)
    # Lexicon words with a second person at most NEAR_WORDS away in the same text.
    hits = np.flatnonzero(odds[vocab.which] > 0)
    text = np.searchsorted(bounds, hits, "right") - 1
    so_far = np.concatenate([[0], np.cumsum(second[vocab.which])])
    low, high = np.maximum(hits - NEAR_WORDS, bounds[text]), np.minimum(hits + NEAR_WORDS + 1, bounds[text + 1])
    near = np.bincount(text[so_far[high] > so_far[low]], minlength=len(size))
    different = np.unique(text * len(odds) + vocab.which[hits]) // max(len(odds), 1)
    different = np.bincount(different, minlength=len(size))
    return np.column_stack([
        different, 100 * different / size, sums[:, 0], 100 * sums[:, 0] / size, sums[:, 1] / size, near, 100 * near / size,
        100 * sums[:, 2] / size, 100 * sums[:, 3] / size, shares, np.log(size),
    ])


def _shares(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Percentages of capitals, ASCII marks and exclamation marks among the bytes of each text."""
    capital = (data >= ord("A")) & (data <= ord("Z"))
    letter = capital | ((data >= ord("a")) & (data <= ord("z"))) | (data >= 0x80)
    mark = ~letter & (data > 0x20) & ~((data >= ord("0")) & (data <= ord("9")))
    size = np.maximum(np.diff(offsets), 1)
    return np.column_stack([
        100 * np.diff(np.searchsorted(np.flatnonzero(kind), offsets)) / size
        for kind in (capital, mark, data == ord("!"))
    ])


@dataclass
class Tree:
    """A full binary tree: node i has the children 2i + 1 and 2i + 2; the leaves come last."""

    feature: np.ndarray
    threshold: np.ndarray
    leaf: np.ndarray

    def __call__(self, rows: np.ndarray) -> np.ndarray:
        node = np.zeros(len(rows), np.int64)
        for _ in range(DEPTH):
            right = rows[np.arange(len(rows)), self.feature[node]] > self.threshold[node]
            node = 2 * node + 1 + right
        return self.leaf[node - len(self.feature)]


def _grow(rows: np.ndarray, binned: np.ndarray, cuts: np.ndarray, slope: np.ndarray, curve: np.ndarray) -> Tree:
    """The tree whose leaves lower the logistic loss most, one level after the other."""
    inner = (1 << DEPTH) - 1
    feature, threshold = np.zeros(inner, np.int64), np.full(inner, np.inf)
    node = np.zeros(len(rows), np.int64)
    for i in range(inner):
        own = np.flatnonzero(node == i)
        best = 1e-6
        for f in range(rows.shape[1]):
            g, h, n = (np.cumsum(np.bincount(binned[own, f], w, BINS + 1)) for w in (slope[own], curve[own], None))
            gain = g**2 / (h + 1) + (g[-1] - g) ** 2 / (h[-1] - h + 1) - g[-1] ** 2 / (h[-1] + 1)
            gain[(n < LEAST_ROWS) | (n[-1] - n < LEAST_ROWS)] = 0
            at = int(gain[:BINS].argmax())
            if gain[at] > best:
                best, feature[i], threshold[i] = gain[at], f, cuts[f, at]
        node[own] = 2 * i + 1 + (rows[own, feature[i]] > threshold[i])
    leaves = [np.bincount(node - inner, w, inner + 1) for w in (slope, curve)]
    return Tree(feature, threshold, RATE * leaves[0] / (leaves[1] + 1))


def boost(rows: np.ndarray, toxic: np.ndarray) -> tuple[float, list[Tree]]:
    """Fit trees one after the other to what the earlier ones leave unexplained."""
    share = np.clip(toxic.mean(), 0.01, 0.99)
    base = float(np.log(share / (1 - share)))
    cuts = np.quantile(rows, np.linspace(0, 1, BINS + 2)[1:-1], axis=0).T
    binned = np.column_stack([np.searchsorted(c, r) for c, r in zip(cuts, rows.T)])
    odds, trees = np.full(len(rows), base), []
    for _ in range(TREES):
        p = 1 / (1 + np.exp(-odds))
        trees.append(_grow(rows, binned, cuts, toxic - p, p * (1 - p)))
        odds += trees[-1](rows)
    return base, trees


def isotonic(odds: np.ndarray, toxic: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The rising step function that fits the labels best: points, and the share of toxic texts at each.

    Every step also counts half a toxic text and half another, so no score is quite 0 or 1.
    """
    order = np.argsort(odds, kind="stable")
    steps: list[list[float]] = []  # sum of labels, texts, sum of odds
    for x, y in zip(odds[order], toxic[order]):
        steps.append([y, 1.0, x])
        while len(steps) > 1 and steps[-2][0] * steps[-1][1] >= steps[-1][0] * steps[-2][1]:
            last = steps.pop()
            steps[-1] = [a + b for a, b in zip(steps[-1], last)]
    y, n, x = np.array(steps).T
    return x / n, np.maximum.accumulate((y + 0.5) / (n + 1))


@dataclass
class ToxicityModel:
    lexicon: dict[int, dict[str, float]]
    base: float
    trees: list[Tree]
    points: np.ndarray
    shares: np.ndarray

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Probability that each text is toxic."""
        out = [np.zeros(0)]
        for block in blocks(texts, BLOCK_BYTES):
            words = PlainWords.of(vocabulary(block))
            rows = features(words, self.lexicon, _shares(block.data, block.offsets))
            odds = sum((tree(rows) for tree in self.trees), np.full(len(rows), self.base))
            out.append(np.interp(odds, self.points, self.shares))
        return np.concatenate(out)


def fit_toxicity(texts: list[str], toxic: list[int], seed: int = 7) -> ToxicityModel:
    """Learn from texts labelled 0 or 1. Without any, or with one label only, every text scores alike.

    The trees learn from features whose lexicon comes from other texts, and the calibration from scores of
    trees that have not seen the text, so both meet the same conditions as later texts do.
    """
    labels = np.array(toxic, float)
    if len(set(toxic)) < 2:
        share = (labels.sum() + 0.5) / (len(labels) + 1) if len(labels) else 0.5
        return ToxicityModel({}, 0.0, [], np.zeros(1), np.array([share]))
    block = next(blocks(pa.array(texts, pa.large_string()), sum(len((t or "").encode()) for t in texts)))
    words, shares = PlainWords.of(vocabulary(block)), _shares(block.data, block.offsets)
    fold = np.random.default_rng(seed).permutation(len(texts)) % FOLDS
    unseen = [features(words, learn_lexicon(words, labels, fold != k), shares) for k in range(FOLDS)]
    rows = np.choose(fold[:, None], unseen)
    odds = np.zeros(len(texts))
    for k in range(FOLDS):
        base, trees = boost(rows[fold != k], labels[fold != k])
        odds[fold == k] = base + sum(tree(rows[fold == k]) for tree in trees)
    lexicon = learn_lexicon(words, labels, fold >= 0)
    return ToxicityModel(lexicon, *boost(rows, labels), *isotonic(odds, labels))


def toxicity_score(spark: SparkSession, model: ToxicityModel, text: Column | str) -> Column:
    """How likely each text is toxic, from 0 to 1. A null text counts as empty."""
    shared = spark.sparkContext.broadcast(model)  # bounded by the number of texts learned from

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(shared.value.scores(texts))

    return score(text)
