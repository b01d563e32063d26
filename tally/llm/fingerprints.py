"""Document fingerprints by consistent weighted sampling.

A text is a bag of word shingles, each weighing its number of occurrences. For every term and
sample, two gamma variates and a uniform one are derived from the term's hash; the sample keeps the
term whose scaled variate is smallest, together with its quantised weight. Two texts agree on a
sample with a probability equal to their generalised Jaccard similarity, the sum of the smaller
weights over the sum of the larger ones.
"""

from __future__ import annotations

import hashlib
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, functions as F

from tally.llm.text_arrays import blocks, mix, shingles, words

SHINGLE_WORDS = 5
SAMPLES = 64
_TERMS_AT_ONCE = 2048
_POOL_BITS = 18
_SHIFT = np.uint32(32 - _POOL_BITS)


@lru_cache(maxsize=1)
def _pool() -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Draws (r, ln c, beta) with r, c from Gamma(2, 1), sorted by the score of weight 1, and these.

    The score of weight w is ``ln a = ln c - r (t - beta) - r`` with ``t = floor(ln w / r + beta)``.
    """
    n = 1 << _POOL_BITS
    bits = mix(np.arange(1, 5 * n + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    u = ((bits >> np.uint64(11)).astype(np.float64) + 0.5).reshape(5, n) * 2.0**-53
    r, log_c, beta = -np.log(u[0] * u[1]), np.log(-np.log(u[2] * u[3])), u[4]
    score = log_c + r * (beta - 1)
    order = np.argsort(score, kind="stable")
    return r[order], log_c[order], beta[order], score[order]


@lru_cache(maxsize=4)
def _seeds(samples: int) -> tuple[np.ndarray, np.ndarray]:
    bits = mix(np.arange(1, samples + 1, dtype=np.uint64) * np.uint64(0xD1342543DE82EF95))
    parts = bits.view(np.uint32).reshape(samples, 2)
    return parts[:, :1].copy(), parts[:, 1:] | np.uint32(1)


def weighted_samples(terms: np.ndarray, weights: np.ndarray, samples: int = SAMPLES) -> np.ndarray:
    """One 16-bit code for each sample of a weighted set of distinct term hashes; 0 if it is empty.

    A (term, sample) pair draws its variates from the pool by a 32-bit hash. The pool is sorted by
    the score of weight 1, so terms of that weight compare by their hashes alone; heavier ones are
    scored and take the place in the pool that their score has.
    """
    flips, factors = _seeds(samples)
    best = np.full(samples, 2**32, np.uint64)
    code = np.zeros(samples, np.uint64)
    rows = np.arange(samples)
    for lo in range(0, len(terms), _TERMS_AT_ONCE):
        own, weight = terms[lo : lo + _TERMS_AT_ONCE], weights[lo : lo + _TERMS_AT_ONCE]
        h = (own & np.uint64(0xFFFFFFFF)).astype(np.uint32)[None, :] ^ flips
        h *= factors
        h ^= h >> np.uint32(16)
        h *= np.uint32(0x7FEB352D)
        h ^= h >> np.uint32(15)
        heavy = np.flatnonzero(weight != 1)
        if len(heavy):
            r, log_c, beta, scores = _pool()
            drawn = h[:, heavy] >> _SHIFT
            rate, shift = r[drawn], beta[drawn]
            t = np.floor(np.log(weight[heavy]) / rate + shift)
            place = np.searchsorted(scores, log_c[drawn] - rate * (t - shift + 1))
            place = np.minimum(place, len(scores) - 1).astype(np.uint32)
            h[:, heavy] = (place << _SHIFT) | (h[:, heavy] & ((np.uint32(1) << _SHIFT) - np.uint32(1)))
        first = h.argmin(axis=1)
        least = h[rows, first]
        level = np.zeros(samples, np.uint64)
        if len(heavy):
            at = np.searchsorted(heavy, first)
            hit = heavy[np.minimum(at, len(heavy) - 1)] == first
            level[hit] = t[rows[hit], at[hit]].astype(np.int64).astype(np.uint64)
        chosen = mix(own[first] + level * np.uint64(0x9E3779B97F4A7C15))
        better = least < best
        best[better], code[better] = least[better], chosen[better] % np.uint64(65535) + np.uint64(1)
    return code.astype(np.uint16)


def fingerprint_texts(texts: pa.Array, size: int, samples: int) -> list[str]:
    out = []
    for block in blocks(texts):
        terms, bounds = shingles(words(block), size)
        for lo, hi in zip(bounds[:-1], bounds[1:]):
            own, counts = np.unique(terms[lo:hi], return_counts=True)
            out.append(weighted_samples(own, counts, samples).astype(">u2").tobytes().hex())
    return out


def fingerprint(text: Column | str, size: int = SHINGLE_WORDS, samples: int = SAMPLES) -> Column:
    """The fingerprint of each text: four hexadecimal digits for each sample.

    Equal texts have equal fingerprints. A null, empty or blank text has the fingerprint of the
    empty bag, all zeros; a text of fewer than ``size`` words counts as one shingle.
    """

    @F.arrow_udf("string")
    def of(texts: pa.Array) -> pa.Array:
        return pa.array(fingerprint_texts(texts, size, samples), pa.string())

    return of(text)


def agreement(a: str | None, b: str | None) -> float | None:
    """Share of samples on which two fingerprints agree; null if either is."""
    if a is None or b is None:
        return None
    x, y = (np.frombuffer(bytes.fromhex(z), ">u2") for z in (a, b))
    return float(np.mean(x == y))


def likeness(a: Column | str, b: Column | str) -> Column:
    """The estimated similarity of two texts, 0 to 1, from their fingerprints.

    Two empty texts are alike (1), an empty and another text are not (0); null if either is null.
    """

    @F.arrow_udf("double")
    def of(left: pa.Array, right: pa.Array) -> pa.Array:
        return pa.array(map(agreement, left.to_pylist(), right.to_pylist()), pa.float64())

    return of(a, b)


EDIT_SCHEMA = (
    "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
    "near_edited double, near_next double"
)


def compare_edits(pairs: pa.Table) -> pa.Table:
    """Replace the second half of each text by the beginning of the next, and compare the fingerprints.

    ``pairs`` has ``doc_id``, ``text``, ``fingerprint``, ``next_text`` and ``next_fingerprint``.
    """
    texts = pairs["text"].to_pylist()
    edited = [
        own[: len(own) - len(own) // 2] + following[: len(own) // 2]
        for own, following in zip(texts, pairs["next_text"].to_pylist())
    ]
    after = fingerprint_texts(pa.array(edited, pa.large_string()), SHINGLE_WORDS, SAMPLES)
    before, following = pairs["fingerprint"].to_pylist(), pairs["next_fingerprint"].to_pylist()
    return pa.table(
        {
            "doc_id": pairs["doc_id"],
            "n_chars": pa.array(map(len, texts), pa.int64()),
            "edited_sha256": [hashlib.sha256(t.encode("utf-8", "replace")).hexdigest() for t in edited],
            "fingerprint": pairs["fingerprint"],
            "edited_fingerprint": pa.array(after, pa.string()),
            "near_edited": pa.array(map(agreement, before, after), pa.float64()),
            "near_next": pa.array(map(agreement, before, following), pa.float64()),
        }
    )
