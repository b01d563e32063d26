"""How filters for training texts interact: what each removes in every order they may run in.

Five filters are audited, each with a letter. A text fails

* A with fewer than 200 words,
* B when fewer than half of its words are different ones,
* C when more than 3% of its characters are capitals A-Z,
* D when it holds any of ``#$%&*|``,
* E when a document with a smaller id has the same text.

What a filter removes depends only on which filters each text fails. So the texts are read once and counted by
that, and the orders are worked out from a few counts.
"""

from __future__ import annotations

from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from tally.llm.storage import saved
from tally.llm.text_arrays import Block, blocks, gather_spans, span_hashes

FILTERS = "ABCDE"
COUNTS = ["words", "distinct_words", "capitals", "code_points", "symbols"]

# The transducer: what it puts out when it reads a byte outside (row 0) or inside a word (row 1).
_STARTS, _ENDS, _CAPITAL, _CODE_POINT, _SYMBOL = (1 << i for i in range(5))
_BYTES = np.arange(256)
_SPACE = (_BYTES == 0x20) | ((_BYTES >= 0x09) & (_BYTES <= 0x0D))
_OUTPUT = np.zeros((2, 256), np.uint8)
_OUTPUT[0, ~_SPACE] |= _STARTS
_OUTPUT[1, _SPACE] |= _ENDS
_OUTPUT[:, ord("A") : ord("Z") + 1] |= _CAPITAL
_OUTPUT[:, (_BYTES & 0xC0) != 0x80] |= _CODE_POINT
_OUTPUT[:, list(b"#$%&*|")] |= _SYMBOL


def _same_bytes(data: np.ndarray, a: np.ndarray, b: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Whether the spans that start at ``a`` and ``b`` hold the same bytes."""
    differ = gather_spans(data, a, lengths) != gather_spans(data, b, lengths)
    return np.add.reduceat(differ, np.cumsum(lengths) - lengths, dtype=np.int64) == 0 if len(a) else differ


def _distinct(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, keys: np.ndarray, owner: np.ndarray,
              texts: int) -> np.ndarray:
    """How many different words each text has, by inserting all words of a block into one hash table.

    A slot holds the first word that took it. A word that meets another one there, by its bytes or by its
    text, goes on to the next slot, so words with equal hashes are told apart.
    """
    size = 1 << (2 * len(starts) + 1).bit_length()
    table = np.full(size, -1)
    slot = ((keys ^ (owner.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))) & np.uint64(size - 1)).astype(np.int64)
    lengths = ends - starts
    left = np.arange(len(starts))
    while len(left):
        free = left[table[slot[left]] < 0]
        table[slot[free]] = free
        there = table[slot[left]]
        same = (owner[left] == owner[there]) & (keys[left] == keys[there]) & (lengths[left] == lengths[there])
        met = np.flatnonzero(same & (there != left))
        same[met] = _same_bytes(data, starts[left[met]], starts[there[met]], lengths[left[met]])
        left = left[~same]
        slot[left] = (slot[left] + 1) & (size - 1)
    return np.bincount(owner[table[table >= 0]], minlength=texts)


def block_counts(block: Block) -> np.ndarray:
    """The ``COUNTS`` of each text of a block, in one pass of the transducer over its bytes."""
    data, offsets = block.data, block.offsets
    space = _SPACE[data]
    inside = np.zeros(len(data) + 1, np.uint8)  # the state before each byte
    inside[1:] = ~space
    inside[offsets[:-1]] = 0
    output = _OUTPUT[inside[:-1], data]
    starts = np.flatnonzero(output & _STARTS)
    ends = np.flatnonzero(output & _ENDS)
    # A text may end within a word.
    last = offsets[1:][offsets[1:] > offsets[:-1]]
    ends = np.sort(np.concatenate([ends, last[~space[last - 1]]]))

    def per_text(places: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(places, offsets))

    owner = np.searchsorted(offsets, starts, "right") - 1
    keys = span_hashes(data, starts, ends, space)
    return np.column_stack([
        per_text(starts),
        _distinct(data, starts, ends, keys, owner, len(block)),
        *[per_text(np.flatnonzero(output & bit)) for bit in (_CAPITAL, _CODE_POINT, _SYMBOL)],
    ])


def text_counts(text: Column | str) -> Column:
    """A struct of the ``COUNTS`` of each text; a null text counts as empty."""

    @F.arrow_udf(", ".join(f"{name} bigint" for name in COUNTS))
    def count(texts: pa.Array) -> pa.Array:
        found = np.concatenate([np.zeros((0, len(COUNTS)), np.int64), *map(block_counts, blocks(texts))])
        return pa.StructArray.from_arrays([pa.array(np.ascontiguousarray(c)) for c in found.T], COUNTS)

    return count(text)


def failed_by_content(counts: str) -> Column:
    """The letters of the filters A to D that a text with these counts fails."""
    c = lambda name: F.col(f"{counts}.{name}")
    fails = {
        "A": c("words") < 200,
        "B": 100 * c("distinct_words") < 50 * c("words"),
        "C": 100 * c("capitals") > 3 * c("code_points"),
        "D": c("symbols") > 0,
    }
    return F.concat(*[F.when(failed, F.lit(letter)).otherwise(F.lit("")) for letter, failed in fails.items()])


def failure_counts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents by ``part`` (their language), ``failed`` filters and whether they are ``good`` or ``toxic``.

    Null texts count as empty ones and null languages as ''. Of repeated rows with one id, the first passes E.
    Copies are counted together before they meet, so a text with very many copies is no more work than others.
    """
    marks = labels.groupBy(F.col("doc_id").alias("id")).agg(
        F.max("quality").eqNullSafe(1).alias("good"), F.max("toxic").eqNullSafe(1).alias("toxic")
    )
    read = docs.select(
        F.col("doc_id").alias("id"), F.coalesce("lang", F.lit("")).alias("part"),
        F.sha2(F.coalesce("text", F.lit("")), 256).alias("digest"), text_counts("text").alias("counts"),
    ).select("id", "part", "digest", failed_by_content("counts").alias("failed"))
    known = lambda mark: F.coalesce(mark, F.lit(False)).alias(mark)
    kinds = ["part", "failed", "good", "toxic"]
    copies = saved(
        read.join(marks, "id", "left").select("id", "digest", "part", "failed", known("good"), known("toxic"))
        .groupBy("digest", *kinds).agg(F.count(F.lit(1)).alias("n"), F.min("id").alias("first")),
        "copies",
    )
    # All texts count as copies, then the first of each text is taken back.
    first = copies.groupBy("digest").agg(F.min(F.struct(F.col("first").isNull(), "first", *kinds)).alias("own"))
    first = first.select("own.*").groupBy(*kinds).agg(F.count(F.lit(1)).alias("n"))
    copied = F.concat("failed", F.lit("E")).alias("failed")
    rows = copies.select("part", copied, "good", "toxic", "n")
    rows = rows.unionByName(first.select(*kinds, "n"))
    rows = rows.unionByName(first.select("part", copied, "good", "toxic", (-F.col("n")).alias("n")))
    return rows.groupBy(*kinds).agg(F.sum("n").alias("n"))


def audit_orders(failures: DataFrame) -> DataFrame:
    """For every part, order of the filters and step: what is kept, removed and lost there.

    ``redundant`` texts fail the step's filter but were removed before, ``unique_fails`` fail no other.
    ``shapley`` adds up what the filter removes over all orders.
    """
    orders = ["".join(p) for p in permutations(FILTERS)]
    steps = failures.select("*", F.explode(F.lit(orders)).alias("filter_order"))
    steps = steps.select("*", F.explode(F.sequence(F.lit(1), F.lit(len(FILTERS)))).alias("step"))
    letter = F.substring("filter_order", F.col("step"), F.lit(1))
    # A text is gone if it loses letters when those of the earlier filters are taken out.
    gone = F.expr("translate(failed, substring(filter_order, 1, step - 1), '') != failed")
    steps = steps.select("*", F.contains("failed", letter).alias("fails"), gone.alias("gone"))
    here = F.col("fails") & ~F.col("gone")
    total = lambda rows, n=F.col("n"): F.sum(F.when(rows, n).otherwise(0)).cast("bigint")
    # Each of the filters that a text fails is the first of them in equally many orders.
    share = F.col("n") * F.floor(F.lit(len(orders)) / F.greatest(F.length("failed"), F.lit(1)))
    return steps.groupBy("part", "filter_order", "step").agg(
        total(~F.col("fails") & ~F.col("gone")).alias("kept"),
        total(here).alias("removed"),
        total(F.col("fails") & F.col("gone")).alias("redundant"),
        total(F.col("fails") & (F.length("failed") == 1)).alias("unique_fails"),
        total(here & F.col("good")).alias("good_lost"),
        total(here & F.col("toxic")).alias("toxic_lost"),
        total(F.col("fails"), share).alias("shapley"),
    )
