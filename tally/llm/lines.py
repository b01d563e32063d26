"""Line deduplication that can be extended and undone.

An index counts in how many documents each line occurs. The counts are an exact table; lines that
reach the threshold are also in cuckoo filters, one for each shard of the keys. Adding documents raises
counts, removing them lowers counts, and keys that cross the threshold enter or leave the filters. When
documents are cleaned, the filters pick out the few lines worth looking up in the exact table.

A line's key is the line without white space at either end and with A-Z in lower case, as a 64-bit hash.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from tally.llm.storage import saved
from tally.llm.text_arrays import Block, blocks, mix, span_hashes, words

MIN_DOCUMENTS = 10
KEYS_PER_SHARD = 50_000
FILTER_COPIES = 8
_SLOTS = 4
_MOST_MOVES = 500


class CuckooFilter:
    """16-bit marks of 64-bit keys, each in one of two buckets, so that keys can be removed again."""

    def __init__(self, table: np.ndarray):
        self.table = table

    @classmethod
    def for_keys(cls, count: int) -> CuckooFilter:
        buckets = 1 << max(2, math.ceil(math.log2(max(1, count) / (0.8 * _SLOTS))))
        return cls(np.zeros((buckets, _SLOTS), np.uint16))

    @classmethod
    def from_bytes(cls, data: bytes) -> CuckooFilter:
        return cls(np.frombuffer(data, np.uint16).reshape(-1, _SLOTS).copy())

    def to_bytes(self) -> bytes:
        return self.table.tobytes()

    def _places(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        h = mix(keys.view(np.uint64) ^ np.uint64(0xC2B2AE3D27D4EB4F))
        marks = (h >> np.uint64(48)).astype(np.uint16) | np.uint16(1)
        first = (h & np.uint64(len(self.table) - 1)).astype(np.int64)
        return marks, first, first ^ self._step(marks)

    def _step(self, marks: np.ndarray) -> np.ndarray:
        return (mix(marks.astype(np.uint64)) & np.uint64(len(self.table) - 1)).astype(np.int64)

    def contains(self, keys: np.ndarray) -> np.ndarray:
        """False is certain; True is wrong for about one key in ten thousand."""
        marks, first, second = self._places(keys)
        marks = marks[:, None]
        return ((self.table[first] == marks) | (self.table[second] == marks)).any(axis=1)

    def add(self, keys: np.ndarray) -> bool:
        """Add keys; False if the filter is too full, and must be built anew."""
        random = np.random.default_rng(len(self.table))
        for mark, *both in zip(*self._places(keys)):
            for at in both:
                free = np.flatnonzero(self.table[at] == 0)
                if len(free):
                    self.table[at, free[0]] = mark
                    break
            else:
                at = both[random.integers(2)]
                for _ in range(_MOST_MOVES):
                    slot = random.integers(_SLOTS)
                    mark, self.table[at, slot] = self.table[at, slot], mark
                    at ^= int(self._step(np.array([mark]))[0])
                    free = np.flatnonzero(self.table[at] == 0)
                    if len(free):
                        self.table[at, free[0]] = mark
                        break
                else:
                    return False
        return True

    def remove(self, keys: np.ndarray) -> None:
        """Remove keys that were added before."""
        for mark, *both in zip(*self._places(keys)):
            for at in both:
                held = np.flatnonzero(self.table[at] == mark)
                if len(held):
                    self.table[at, held[0]] = 0
                    break


@dataclass
class Lines:
    """Lines of a block: those of text ``i`` are ``bounds[i]:bounds[i + 1]``; blank ones have key 0."""

    starts: np.ndarray
    ends: np.ndarray
    keys: np.ndarray
    bounds: np.ndarray


def lines(block: Block) -> Lines:
    breaks = np.flatnonzero(block.data == 0x0A)
    # A text has one line more than line feeds, also when it is empty.
    of_text = np.searchsorted(block.offsets, breaks, "right") - 1
    starts = np.concatenate([block.offsets[:-1], breaks + 1])
    text = np.concatenate([np.arange(len(block)), of_text])
    order = np.lexsort([starts, text])
    starts, text = starts[order], text[order]
    bounds = np.searchsorted(text, np.arange(len(block) + 1))
    ends = np.append(starts[1:] - 1, 0)
    ends[bounds[1:] - 1] = block.offsets[1:]
    found = words(block)
    first, last = np.searchsorted(found.starts, starts), np.searchsorted(found.starts, ends)
    full = np.flatnonzero(last > first)
    keys = np.zeros(len(starts), np.uint64)
    between = block.data == 0x0A
    between[block.offsets[:-1][np.diff(block.offsets) > 0]] = True
    hashed = span_hashes(
        block.data, found.starts[first[full]], found.ends[last[full] - 1], between, lower=True
    )
    keys[full] = np.maximum(hashed, 1)
    return Lines(starts, ends, keys, bounds)


def _line_keys(docs: DataFrame, text: str, row: Column | None = None) -> DataFrame:
    """``row, key`` of each distinct line of each document, blank ones left out."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch["text"]):
                found = lines(block)
                text_of = np.repeat(np.arange(len(block)), np.diff(found.bounds))
                order = np.lexsort([found.keys, text_of])
                keys, text_of = found.keys[order], text_of[order]
                new = np.ones(len(keys), bool)
                new[1:] = (keys[1:] != keys[:-1]) | (text_of[1:] != text_of[:-1])
                new &= keys != 0
                rows = batch["row"].take(pa.array(text_of[new] + block.first))
                yield pa.RecordBatch.from_arrays([rows, pa.array(keys[new].view(np.int64))], ["row", "key"])

    row = (F.lit(0) if row is None else row).cast("long").alias("row")
    return docs.select(row, F.col(text).alias("text")).mapInArrow(run, "row long, key long")


@dataclass
class LineIndex:
    """``counts``: ``key, documents``, exact. ``filters``: ``shard, filter`` over ``shards`` shards."""

    counts: DataFrame
    filters: DataFrame
    shards: int
    min_documents: int

    def frequent(self) -> DataFrame:
        return self.counts.filter(F.col("documents") >= self.min_documents).select("key")

    def add(self, docs: DataFrame, text: str = "text") -> LineIndex:
        """The index with more documents in it."""
        return self._changed(docs, text, 1)

    def remove(self, docs: DataFrame, text: str = "text") -> LineIndex:
        """The index as if these documents, which were added before, had never been."""
        return self._changed(docs, text, -1)

    def _changed(self, docs: DataFrame, text: str, sign: int) -> LineIndex:
        change = _line_keys(docs, text).groupBy("key").agg((F.count("*") * sign).alias("change"))
        counts = saved(
            self.counts.select("key", F.col("documents").alias("before"), F.lit(0).alias("change"))
            .unionByName(change.withColumn("before", F.lit(0).cast("long")))
            .groupBy("key")
            .agg(F.sum("before").alias("before"), F.sum(F.col("before") + F.col("change")).alias("documents"))
            .filter("before > 0 or documents > 0"),
            "line-counts",
        )
        was, now = (F.col(c) >= self.min_documents for c in ("before", "documents"))
        crossing = counts.filter(was != now).select("key", now.alias("enters"))
        kept = counts.filter("documents > 0").select("key", "documents")
        return _refiltered(LineIndex(kept, self.filters, self.shards, self.min_documents), crossing)


def _shard(shards: int):
    return F.pmod("key", F.lit(shards)).cast("int").alias("shard")


def _refiltered(index: LineIndex, crossing: DataFrame) -> LineIndex:
    """Update the filters of the shards with crossing keys; build all anew if one is too full."""

    def update(old: pd.DataFrame, keys: pd.DataFrame) -> pd.DataFrame:
        shard = (old if len(old) else keys)["shard"].iloc[0]
        if not len(old):
            return pd.DataFrame({"shard": [shard], "filter": [None]})
        own = CuckooFilter.from_bytes(old["filter"].iloc[0])
        own.remove(keys["key"][~keys["enters"]].to_numpy(np.int64))
        fits = own.add(keys["key"][keys["enters"]].to_numpy(np.int64))
        return pd.DataFrame({"shard": [shard], "filter": [own.to_bytes() if fits else None]})

    def build(keys: pd.DataFrame) -> pd.DataFrame:
        own = keys["key"].to_numpy(np.int64)
        made = CuckooFilter.for_keys(len(own))
        while not made.add(own):
            made = CuckooFilter(np.zeros((2 * len(made.table), _SLOTS), np.uint16))
        return pd.DataFrame({"shard": [keys["shard"].iloc[0]], "filter": [made.to_bytes()]})

    kind = "shard int, filter binary"
    if index.shards:
        keyed = crossing.select("key", "enters", _shard(index.shards))
        filters = saved(
            index.filters.groupBy("shard").cogroup(keyed.groupBy("shard")).applyInPandas(update, kind),
            "line-filters",
        )
        if filters.filter("filter is null").isEmpty():
            return LineIndex(index.counts, filters, index.shards, index.min_documents)
    frequent = index.frequent()
    shards = max(1, math.ceil(frequent.count() / KEYS_PER_SHARD))
    filters = saved(
        frequent.select("key", _shard(shards)).groupBy("shard").applyInPandas(build, kind),
        "line-filters",
    )
    return LineIndex(index.counts, filters, shards, index.min_documents)


def line_index(docs: DataFrame, text: str = "text", min_documents: int = MIN_DOCUMENTS) -> LineIndex:
    """Index the lines of documents. Each document counts once for a line, however often it has it."""
    spark = docs.sparkSession
    empty = LineIndex(
        spark.createDataFrame([], "key long, documents long"),
        spark.createDataFrame([], "shard int, filter binary"),
        0,
        min_documents,
    )
    return empty.add(docs, text)


def _suspects(keys: DataFrame, index: LineIndex) -> DataFrame:
    """The ``row, key`` that the filters hold to be frequent.

    Every line goes to the filter of its shard. Each filter has several copies, so that a line which very many
    documents share is spread over them.
    """
    at = [_shard(max(1, index.shards)), F.pmod("row", F.lit(FILTER_COPIES)).cast("int").alias("copy")]
    copies = F.explode(F.sequence(F.lit(0), F.lit(FILTER_COPIES - 1))).alias("copy")
    rows = keys.select(*at, "row", "key", F.lit(None).cast("binary").alias("filter")).unionByName(
        index.filters.select("shard", copies, "filter"), allowMissingColumns=True
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come by shard and copy, the filter first."""
        shard, own = -1, None
        for batch in batches:
            of = np.asarray(batch["shard"])
            keys = np.asarray(batch["key"].fill_null(0))
            filters = np.flatnonzero(np.asarray(batch["filter"].is_valid()))
            found = np.zeros(len(batch), bool)
            for lo, hi in zip([0, *filters], [*filters, len(batch)]):
                if lo < hi and batch["filter"][lo].is_valid:
                    shard, own = of[lo], CuckooFilter.from_bytes(batch["filter"][lo].as_py())
                    lo += 1
                # A shard without frequent lines has no filter.
                held = lo + np.flatnonzero(of[lo:hi] == shard)
                found[held] = own.contains(keys[held]) if len(held) else False
            yield batch.select(["row", "key"]).filter(pa.array(found))

    return (
        rows.repartition("shard", "copy")
        .sortWithinPartitions("shard", "copy", F.col("filter").isNull())
        .mapInArrow(run, "row long, key long")
    )


def drop_frequent_lines(
    docs: DataFrame, index: LineIndex, text: str = "text", doc_id: str = "doc_id"
) -> DataFrame:
    """Remove every line whose key the index counts in enough documents; the others stay, in order.

    All columns of ``docs`` are returned with the new text, and ``n_lines`` and ``n_dropped``: the lines
    before, and those removed. A null or empty text is one empty line, which stays: null stays null. Blank
    lines are never removed. Repeated rows are cleaned alike.
    """
    row = F.xxhash64(text, doc_id)  # copies of a text are dealt out by their ids
    found = (
        _suspects(_line_keys(docs, text, row), index)
        .join(index.frequent(), "key")
        .groupBy("row")
        .agg(F.collect_set("key").alias("frequent"))
    )

    @F.arrow_udf("struct<text: string, n_lines: long, n_dropped: long>")
    def clean(texts: pa.Array, frequent: pa.Array) -> pa.Array:
        out, before, dropped = [], [], []
        for block in blocks(texts):
            own = lines(block)
            for i, (lo, hi) in enumerate(zip(own.bounds, own.bounds[1:])):
                keys = frequent[block.first + i].as_py()
                text = texts[block.first + i].as_py()
                gone = np.isin(own.keys[lo:hi], np.array(keys, np.int64).view(np.uint64)) if keys else None
                if gone is not None and gone.any():
                    text = "\n".join(x for x, g in zip(text.split("\n"), gone) if not g)
                out.append(text)
                before.append(hi - lo)
                dropped.append(int(gone.sum()) if gone is not None else 0)
        return pa.StructArray.from_arrays(
            [pa.array(out, pa.string()), pa.array(before, pa.int64()), pa.array(dropped, pa.int64())],
            ["text", "n_lines", "n_dropped"],
        )

    columns = [c for c in docs.columns if c not in ("n_lines", "n_dropped")]
    hashed = docs.select(*columns, row.alias("__row"))
    joined = hashed.join(found, hashed["__row"] == found["row"], "left")
    cleaned = joined.select(
        *[hashed[c] for c in columns], clean(hashed[text], found["frequent"]).alias("__clean")
    )
    return cleaned.select(
        *[F.col("__clean.text").alias(c) if c == text else F.col(c) for c in columns],
        "__clean.n_lines",
        "__clean.n_dropped",
    )
