"""A supervised text classifier with learned word and character n-gram vectors.

Words as written and the character n-grams inside them are hashed into a table of vectors. A text is
the average of its features' vectors, followed by a softmax layer; both are learned together by
stochastic gradient descent. Once fitted, each feature adds a fixed amount to the log-odds, so a text
is scored by summing over its distinct words.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession, functions as F

from tally.llm.text_arrays import Vocabulary, blocks, mix, vocabulary

BUCKETS = 1 << 17
REPEAT = BUCKETS  # the feature of a word that follows itself
REPEAT_COUNTS = 10  # it weighs about as much as the features of a word together
DIMENSIONS = 16
GRAM_BYTES = (2, 3, 4)
TEXTS_PER_LABEL = 1000
EPOCHS = 4
LEAST_STEPS = 4000  # few texts are read more often
RATE = 0.2
BLOCK_BYTES = 8 << 20
BYTES_AT_ONCE = 1 << 18


def _features(vocab: Vocabulary, lo: int, hi: int) -> tuple[np.ndarray, np.ndarray]:
    """Feature buckets of the distinct words ``lo`` to ``hi``, and the word of each feature.

    A word's features are the word itself and its n-grams of bytes, one space on either side included.
    """
    begin = int(vocab.starts[lo]) - 1
    end = int(vocab.starts[hi - 1] + vocab.lengths[hi - 1]) + 1
    data = vocab.data[begin:end].astype(np.uint64) + np.uint64(1)
    word = np.repeat(np.arange(lo, hi), vocab.lengths[lo:hi] + 1)  # of each byte and a space before it
    last = np.repeat(vocab.starts[lo:hi] + vocab.lengths[lo:hi] - begin, vocab.lengths[lo:hi] + 1)
    at = np.arange(len(word))
    step = np.uint64(0x9E3779B97F4A7C15)
    sums = np.zeros(len(word), np.uint64)
    keys, owners = [], []
    for n in range(max(GRAM_BYTES)):
        # The hash of the n + 1 bytes from here on, up to the space after the word.
        inside = at + n <= last
        at, word, last, sums = at[inside], word[inside], last[inside], sums[inside]
        sums = sums * step + data[at + n]
        if n + 1 in GRAM_BYTES:
            keys.append(mix(sums + np.uint64(n)))
            owners.append(word)
    heads = vocab.starts[lo:hi] - begin - 1
    place = np.arange(len(data) - 1) - np.repeat(heads, vocab.lengths[lo:hi] + 1)
    whole = np.add.reduceat(data[:-1] * mix(place + 1), heads)
    keys.append(mix(whole))
    owners.append(np.arange(lo, hi))
    return (np.concatenate(keys) % np.uint64(BUCKETS)).astype(np.int64), np.concatenate(owners)


def _repeats(vocab: Vocabulary) -> np.ndarray:
    """Weight of the feature REPEAT in each text."""
    again = np.zeros(len(vocab.which) + 1, np.int64)
    again[2:] = vocab.which[1:] == vocab.which[:-1]
    starts = vocab.bounds[:-1]
    again[starts[starts < vocab.bounds[1:]] + 1] = 0  # a text's first word follows nothing
    again = np.cumsum(again)
    return REPEAT_COUNTS * (again[vocab.bounds[1:]] - again[vocab.bounds[:-1]])


@dataclass
class QualityModel:
    weights: np.ndarray  # what each feature adds to the log-odds of the label 1
    bias: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Probability of the label 1 for each text; one without words gets that of the bias."""
        out = [np.zeros(0)]
        for block in blocks(texts, BLOCK_BYTES):
            vocab = vocabulary(block)
            count = len(vocab.starts)
            sums, sizes = np.zeros(count), np.zeros(count)
            cuts = np.searchsorted(vocab.starts, np.arange(0, len(vocab.data), BYTES_AT_ONCE))
            cuts = np.unique(np.append(cuts, count))
            for lo, hi in zip(cuts, cuts[1:]):
                keys, owners = _features(vocab, lo, hi)
                sums[lo:hi] = np.bincount(owners - lo, self.weights[keys], minlength=hi - lo)
                sizes[lo:hi] = np.bincount(owners - lo, minlength=hi - lo)
            total = vocab.text_sums(np.column_stack([sums, sizes]))
            again = _repeats(vocab)
            odds = total[:, 0] + again * self.weights[REPEAT]
            odds = self.bias + odds / np.maximum(total[:, 1] + again, 1)
            out.append(1 / (1 + np.exp(-np.clip(odds, -50, 50))))
        return np.concatenate(out)


def fit_quality(texts: list[str], labels: list[int], seed: int = 7) -> QualityModel:
    """Learn from texts labelled 0 or 1; with one label only, or without texts, every text scores alike."""
    target = np.array(labels, float)
    if not len(target):
        return QualityModel(np.zeros(BUCKETS + 1), 0.0)
    share = np.clip(target.mean(), 0.01, 0.99)
    random = np.random.default_rng(seed)
    vectors = random.uniform(-1, 1, (BUCKETS + 1, DIMENSIONS)).astype(np.float32) / DIMENSIONS
    layer = np.zeros((DIMENSIONS, 2), np.float32)
    bias = np.log([1 - share, share])
    bags = []
    for text in texts:
        vocab = vocabulary(next(blocks(pa.array([text], pa.large_string()))))
        if not len(vocab.starts):
            bags.append((np.zeros(0, np.int64), np.zeros(0, np.float32)))
            continue
        keys, owners = _features(vocab, 0, len(vocab.starts))
        again = _repeats(vocab)
        keys = np.append(keys, REPEAT)
        times = np.append(np.bincount(vocab.which)[owners], again)
        own, which = np.unique(keys, return_inverse=True)
        bags.append((own, (np.bincount(which, times) / times.sum()).astype(np.float32)))
    epochs = max(EPOCHS, -(-LEAST_STEPS // len(texts)))
    steps, done = epochs * len(texts), 0
    for _ in range(epochs):
        for i in random.permutation(len(texts)):
            rate = RATE * (1 - done / steps)
            done += 1
            keys, shares = bags[i]
            hidden = shares @ vectors[keys]
            odds = hidden @ layer + bias
            p = np.exp(odds - odds.max())
            p /= p.sum()
            error = p - np.array([1 - target[i], target[i]])
            back = layer @ error
            layer -= rate * np.outer(hidden, error).astype(np.float32)
            bias -= 0.01 * rate * error
            # Scaled up by the number of features, over which the average spreads the gradient.
            vectors[keys] -= (rate * shares * len(keys))[:, None] * back.astype(np.float32)
    direction = layer[:, 1] - layer[:, 0]
    return QualityModel(vectors @ direction, float(bias[1] - bias[0]))


def quality_score(spark: SparkSession, model: QualityModel, text: Column | str) -> Column:
    """How likely each text has the label 1, from 0 to 1. A null text counts as empty."""
    shared = spark.sparkContext.broadcast(model)  # one number for each of BUCKETS features

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(shared.value.scores(texts))

    return score(text)
