"""Words and shingles of Arrow text columns as numpy arrays.

The functions work on the UTF-8 bytes of a whole batch at once, in blocks of bounded size, so
that a task's memory depends on the longest text and not on the number of rows. A null text
counts as empty. A word is a run of characters other than space, tab, line feed, vertical tab,
form feed and carriage return.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 20

_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint64)
_LOWER[ord("A") : ord("Z") + 1] += 32
_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


_POWERS = _powers(_BASE, BLOCK_BYTES + 1)
_INVERSES = _powers(_BASE_INVERSE, BLOCK_BYTES + 1)


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scramble of 64-bit values (the splitmix64 finaliser)."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


@dataclass
class Block:
    """Consecutive texts: ``data[offsets[i]:offsets[i + 1]]`` are the bytes of row ``first + i``."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def text(self, i: int) -> str:
        return self.data[self.offsets[i] : self.offsets[i + 1]].tobytes().decode("utf-8", "replace")

    def char_counts(self) -> np.ndarray:
        """Code points of each text."""
        starts = np.concatenate([[0], np.cumsum((self.data & 0xC0) != 0x80)])
        return starts[self.offsets[1:]] - starts[self.offsets[:-1]]


def blocks(texts: pa.Array, max_bytes: int = BLOCK_BYTES) -> Iterator[Block]:
    """Cut a string column into blocks of at most ``max_bytes``; a longer text gets its own."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if texts.null_count:
        texts = pc.fill_null(texts, "")
    if not len(texts):
        return
    wide = pa.types.is_large_string(texts.type)
    _, ends, data = texts.buffers()
    offsets = np.frombuffer(ends, np.int64 if wide else np.int32)
    offsets = offsets[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(offsets, offsets[first] + max_bytes, "right")) - 1
        last = min(max(last, first + 1), len(texts))
        own = offsets[first : last + 1]
        yield Block(first, data[own[0] : own[-1]], own - own[0])
        first = last


@dataclass
class Words:
    """Words of a block in order; those of text ``i`` are ``bounds[i]:bounds[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray


def _cuts(allowed: np.ndarray) -> list[int]:
    """Positions that cut a long block into pieces, each at an allowed place where there is one."""
    cuts = [0]
    while len(allowed) - cuts[-1] > BLOCK_BYTES:
        at = cuts[-1]
        near = np.flatnonzero(allowed[at + BLOCK_BYTES // 2 : at + BLOCK_BYTES])
        if len(near):
            cuts.append(at + BLOCK_BYTES // 2 + int(near[-1]))
            continue
        later = np.flatnonzero(allowed[at + BLOCK_BYTES :])
        if not len(later):
            break
        cuts.append(at + BLOCK_BYTES + int(later[0]))
    return [*cuts, len(allowed)]


def span_hashes(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray, allowed: np.ndarray, lower: bool = False
) -> np.ndarray:
    """Hash the bytes of each span; ``allowed`` marks positions that lie inside none of them.

    With ``lower``, A-Z count as a-z.
    """
    hashes = np.empty(len(starts), np.uint64)
    cuts = _cuts(allowed)
    for lo, hi in zip(cuts, cuts[1:]):
        a, b = np.searchsorted(starts, [lo, hi])
        if a == b:
            continue
        powers, inverses = _POWERS, _INVERSES
        if hi - lo > BLOCK_BYTES:  # one span longer than a block
            powers, inverses = _powers(_BASE, hi - lo + 1), _powers(_BASE_INVERSE, hi - lo + 1)
        sums = np.zeros(hi - lo + 1, np.uint64)
        codes = _LOWER[data[lo:hi]] if lower else data[lo:hi].astype(np.uint64)
        codes += np.uint64(1)
        codes *= powers[: hi - lo]
        np.cumsum(codes, out=sums[1:])
        own = starts[a:b] - lo
        hashes[a:b] = mix((sums[ends[a:b] - lo] - sums[own]) * inverses[own])
    return hashes


def words(block: Block) -> Words:
    """Find the words of a block and hash each, A-Z counting as a-z."""
    data, offsets = block.data, block.offsets
    space = _IS_SPACE[data]
    inside = ~space
    first, last = inside.copy(), inside.copy()
    first[1:] &= space[:-1]
    last[:-1] &= space[1:]
    held = offsets[:-1] < offsets[1:]
    heads, tails = offsets[:-1][held], offsets[1:][held] - 1
    first[heads] = inside[heads]
    last[tails] = inside[tails]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    hashes = span_hashes(data, starts, ends, space, lower=True)
    return Words(starts, ends, hashes, np.searchsorted(starts, offsets))


def gather_spans(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """``values[start : start + length]`` of each span, one after the other."""
    ends = np.cumsum(lengths)
    at = np.arange(ends[-1] if len(ends) else 0)
    return values[at + np.repeat(starts - (ends - lengths), lengths)]


def shingles(found: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the runs of ``size`` words of each text, repeats kept, and their bounds.

    A text of fewer words, but at least one, has one shingle: the whole sequence.
    """
    w, bounds = found.hashes, found.bounds
    counts = np.diff(bounds)
    step = np.uint64(0xD6E8FEB86659FD93)
    n = max(0, len(w) - size + 1)
    runs = np.zeros(n, np.uint64)
    for j in range(size):
        runs = runs * step + w[j : j + n]
    runs = mix(runs)
    own = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    out_bounds = np.concatenate([[0], np.cumsum(own)])
    doc = np.repeat(np.arange(len(own)), own)
    at = bounds[doc] + np.arange(len(doc)) - out_bounds[doc]
    out = np.empty(len(doc), np.uint64)
    long = counts[doc] >= size
    out[long] = runs[at[long]]
    for i in np.flatnonzero(~long):
        value = np.uint64(counts[doc[i]])
        for x in w[bounds[doc[i]] : bounds[doc[i] + 1]]:
            value = mix(np.array([value]) * step + x)[0]
        out[i] = value
    return out, out_bounds


@dataclass
class Vocabulary:
    """The distinct words of a block, as written, and where they occur.

    ``data[starts[i]:starts[i] + lengths[i]]`` is distinct word ``i``, with one space on either side.
    Occurrence ``j`` is word ``which[j]``; text ``k`` has the occurrences ``bounds[k]:bounds[k + 1]``.
    """

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    which: np.ndarray
    bounds: np.ndarray

    def text_sums(self, per_word: np.ndarray) -> np.ndarray:
        """Sum a value of the distinct words over the words of each text."""
        shape = (1, *per_word.shape[1:])
        sums = np.concatenate([np.zeros(shape), np.cumsum(per_word[self.which], axis=0, dtype=float)])
        return sums[self.bounds[1:]] - sums[self.bounds[:-1]]


def vocabulary(block: Block) -> Vocabulary:
    """Collect the distinct words of a block, upper and lower case apart."""
    found = words(block)
    hashes = span_hashes(block.data, found.starts, found.ends, _IS_SPACE[block.data])
    _, first, which = np.unique(hashes, return_index=True, return_inverse=True)
    lengths = found.ends[first] - found.starts[first]
    data = np.full(int(lengths.sum()) + len(first) + 1, 0x20, np.uint8)
    starts = np.cumsum(lengths + 1) - lengths
    at = gather_spans(np.arange(len(data)), starts, lengths)
    data[at] = gather_spans(block.data, found.starts[first], lengths)
    return Vocabulary(data, starts, lengths, which, found.bounds)
