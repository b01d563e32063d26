"""Near-duplicate documents: SetSketch registers, banded into buckets, then verified exactly.

Each text is the set of its distinct word shingles. A sketch holds, for every register, the least
of the elements' exponential hashes on a geometric scale: ``floor(1 - log_b(minimum))``, truncated.
Sketches of parts merge by the larger register. Documents that agree on a whole band of registers
become candidates; the joint likelihood of both sketches discards clearly different pairs; the full
sets decide the rest.

Work is kept in proportion to the input. Equal sets are one node. In each bucket, nodes are first
compared with the bucket's smallest and largest only. Once the linked ones are joined to components,
only pairs from different components of a bucket are left, and those are compared too, so no link
between candidates is lost. Most of them share just a passage; the registers' parities, which fit in a few
longs, rule these out inside the join. Where very many texts share a passage, their pairs would still be too many.
Such texts are only paired if they share one of their rarest shingles, which all similar texts do.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, functions as F

from tally.llm.components import component_labels
from tally.llm.storage import saved
from tally.llm.text_arrays import blocks, gather_spans, mix, shingles, words

SIMILARITY = 0.8
SHINGLE_WORDS = 5
BAND_REGISTERS = 7
BANDS = 56
BASE = 1.001
RATE = 20.0
TOP_REGISTER = (1 << 16) - 2
# Pairs whose estimated similarity lies this many standard errors below the threshold are dropped.
MARGIN_ERRORS = 5.0
_ELEMENTS_AT_ONCE = 512
_PORTION_BYTES = 2 << 20
PAGE_SETS = 256
CROWD = 200  # a bucket with more nodes outside its largest component is not joined with itself
# Longs that hold the lowest bits of the registers. Unequal registers still agree on it half the time.
_PARITY_LONGS = BANDS * BAND_REGISTERS // 64


def sketch(elements: np.ndarray, registers: int) -> np.ndarray:
    """SetSketch registers of a non-empty array of element hashes, as unsigned 16-bit numbers.

    The hashes are random already, so one odd factor for each register is enough to order them anew.
    """
    factors = mix(np.arange(1, registers + 1, dtype=np.uint64) * np.uint64(0xA0761D6478BD642F))
    factors = factors.astype(np.uint32)[:, None] | np.uint32(1)
    low = np.maximum(elements.astype(np.uint32), 1)  # zero would be the least in every register
    least = np.full(registers, 2**32 - 1, np.uint32)
    room = np.empty((registers, min(len(low), _ELEMENTS_AT_ONCE)), np.uint32)
    for lo in range(0, len(low), _ELEMENTS_AT_ONCE):
        part = low[lo : lo + _ELEMENTS_AT_ONCE]
        np.minimum(least, np.multiply(part, factors, out=room[:, : len(part)]).min(axis=1), out=least)
    # The smallest of uniform hashes is also that of the exponential variates they stand for.
    exponential = -np.log1p(-(least + 0.5) * 2.0**-32) / RATE
    scale = np.floor(1 - np.log(exponential) / math.log(BASE))
    return np.clip(scale, 0, TOP_REGISTER + 1).astype(np.uint16)


def merge_sketches(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The sketch of the union of two sets."""
    return np.maximum(a, b)


def estimate_similarity(
    a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray
) -> np.ndarray:
    """Maximum-likelihood Jaccard similarity of pairs of sketches (rows), given the set sizes.

    With relative sizes u and v (u + v = 1), a register of the first set is larger with
    probability p(u - v J), smaller with p(v - u J), and equal otherwise, where
    p(x) = -log_b(1 - x (b - 1) / b). The likelihood is concave in J and is maximised by bisection.
    """
    u = size_a / (size_a + size_b)
    v = 1 - u
    above, below = (a > b).sum(axis=1), (a < b).sum(axis=1)
    equal = a.shape[1] - above - below
    k = (BASE - 1) / BASE
    log_b = math.log(BASE)

    def slope(j: np.ndarray) -> np.ndarray:
        x, y = np.maximum(u - v * j, 1e-12), np.maximum(v - u * j, 1e-12)
        p, q = -np.log1p(-k * x) / log_b, -np.log1p(-k * y) / log_b
        dp, dq = -v * k / (1 - k * x) / log_b, -u * k / (1 - k * y) / log_b
        return above * dp / p + below * dq / q - equal * (dp + dq) / np.maximum(1 - p - q, 1e-12)

    low, high = np.zeros(len(u)), np.minimum(u / v, v / u)
    for _ in range(30):
        middle = (low + high) / 2
        rising = slope(middle) > 0
        low, high = np.where(rising, middle, low), np.where(rising, high, middle)
    return (low + high) / 2


def set_key(elements: np.ndarray) -> bytes:
    """A 128-bit key of a set of element hashes."""
    sums = [int(mix(elements ^ np.uint64(s)).sum(dtype=np.uint64)) for s in (1, 0x5851F42D4C957F2D)]
    return sums[0].to_bytes(8, "big") + sums[1].to_bytes(8, "big")


def _portions(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[pa.RecordBatch]:
    """The batches in slices with about ``_PORTION_BYTES`` of a column's data each, so that little is held at once."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(sizes, dtype=np.int64) // _PORTION_BYTES
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(batch)]
        for lo, hi in zip(cuts, cuts[1:]):
            if lo < hi:
                yield batch.slice(lo, hi - lo)


def _sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    for block in blocks(texts):
        found, bounds = shingles(words(block), size)
        for lo, hi in zip(bounds, bounds[1:]):
            yield np.unique(found[lo:hi])


def _sketched(docs: DataFrame, doc_id: str, text: str, size: int) -> DataFrame:
    """``id, node, n_shingles, sketch`` of each row; the node is null where the set is empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _portions(batches, "text"):
            nodes, counts, sketches = [], [], []
            for own in _sets(batch["text"], size):
                nodes.append(set_key(own) if len(own) else None)
                counts.append(len(own))
                full = len(own) > 0
                sketches.append(sketch(own, BANDS * BAND_REGISTERS).tobytes() if full else None)
            yield pa.RecordBatch.from_arrays(
                [batch["id"], pa.array(nodes, pa.binary()), pa.array(counts, pa.int64()),
                 pa.array(sketches, pa.binary())],
                ["id", "node", "n_shingles", "sketch"],
            )

    rows = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
    id_type = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(run, f"id {id_type}, node binary, n_shingles long, sketch binary")


def _buckets(nodes: DataFrame) -> DataFrame:
    """``bucket, node, size`` for every band of every node, where a bucket holds several nodes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        step = np.uint64(0xD6E8FEB86659FD93)
        for batch in batches:
            if not len(batch):
                continue
            own = np.frombuffer(b"".join(batch["sketch"].to_pylist()), np.uint16)
            own = own.reshape(len(batch), BANDS, BAND_REGISTERS).astype(np.uint64)
            keys = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), own.shape[:2]).copy()
            for i in range(BAND_REGISTERS):
                keys = mix(keys * step + own[:, :, i])
            repeat = pa.array(np.repeat(np.arange(len(batch)), BANDS))
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys.ravel().view(np.int64)), batch["node"].take(repeat),
                 batch["size"].take(repeat)],
                ["bucket", "node", "size"],
            )

    return nodes.select("node", "size", "sketch").mapInArrow(
        run, "bucket long, node binary, size long"
    )


def _with_parities(nodes: DataFrame) -> DataFrame:
    """``node`` with the parities of its registers, 64 in each of the columns ``p0, p1, ...``."""
    names = [f"p{i}" for i in range(_PARITY_LONGS)]

    @F.arrow_udf("struct<" + ", ".join(f"{n}: long" for n in names) + ">")
    def parities(sketches: pa.Array) -> pa.Array:
        own = np.frombuffer(b"".join(sketches.to_pylist()), np.uint16).reshape(len(sketches), -1)
        bits = np.packbits((own[:, : 64 * _PARITY_LONGS] & 1).astype(np.uint8), axis=1)
        return pa.StructArray.from_arrays([pa.array(x) for x in bits.view(np.int64).T.copy()], names)

    return nodes.select("node", parities("sketch").alias("parities")).select("node", "parities.*")


def _may_be_similar(similarity: float) -> Column:
    """Whether two sets' parities, ``p0, ...`` and ``q0, ...``, differ no more than similar ones do."""
    count, odds = 64 * _PARITY_LONGS, (1 - similarity) / 2
    most = count * odds + MARGIN_ERRORS * math.sqrt(count * odds * (1 - odds))
    differing = sum(F.bit_count(F.col(f"p{i}").bitwiseXOR(F.col(f"q{i}"))) for i in range(_PARITY_LONGS))
    return differing <= most


def _similar_sizes(a: Column, b: Column, similarity: float) -> Column:
    """Sets can only be as similar as their sizes."""
    return F.least(a, b) >= F.greatest(a, b) * F.lit(similarity - 1e-9)


def _likely(pairs: DataFrame, nodes: DataFrame, similarity: float) -> DataFrame:
    """Pairs ``a, b`` whose sketches do not rule out the similarity."""
    error = math.sqrt(similarity * (1 - similarity) / (BANDS * BAND_REGISTERS))
    least = similarity - MARGIN_ERRORS * error

    @F.arrow_udf("double")
    def estimated(a: pa.Array, b: pa.Array, size_a: pa.Array, size_b: pa.Array) -> pa.Array:
        if not len(a):
            return pa.array([], pa.float64())
        x, y = (np.frombuffer(b"".join(s.to_pylist()), np.uint16).reshape(len(s), -1) for s in (a, b))
        sizes = (np.asarray(s, dtype=np.float64) for s in (size_a, size_b))
        return pa.array(estimate_similarity(x, y, *sizes))

    of = lambda side: nodes.select(
        F.col("node").alias(side), F.col("sketch").alias(f"sketch_{side}"),
        F.col("size").alias(f"size_{side}"), F.col("id").alias(f"id_{side}"),
    )
    return (
        pairs.join(of("a"), "a").join(of("b"), "b")
        .filter(estimated("sketch_a", "sketch_b", "size_a", "size_b") >= least)
        .select("a", "b", "id_a", "id_b")
    )


def _full_sets(needed: DataFrame, docs: DataFrame, doc_id: str, text: str, size: int) -> DataFrame:
    """``node, elements``: the sets of the texts whose ids are ``needed``."""

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _portions(batches, "text"):
            found = list(_sets(batch["text"], size))
            yield pa.RecordBatch.from_arrays(
                [pa.array([set_key(x) for x in found], pa.binary()),
                 pa.array([x.tobytes() for x in found], pa.binary())],
                ["node", "elements"],
            )

    texts = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
    wanted = texts.join(needed.distinct(), F.col("id").eqNullSafe(F.col("needed")), "left_semi")
    # One row for each node, also where several rows share an id.
    elements = saved(wanted.mapInArrow(sets, "node binary, elements binary"), "shingle-sets")
    return elements.dropDuplicates(["node"])


def _linked(
    pairs: DataFrame, docs: DataFrame, doc_id: str, text: str, size: int, similarity: float
) -> DataFrame:
    """The pairs ``a, b`` whose full sets are similar enough."""
    parts = round(similarity * 100)
    needed = pairs.select(F.explode(F.array("id_a", "id_b")).alias("needed"))
    elements = _full_sets(needed, docs, doc_id, text, size)

    @F.arrow_udf("boolean")
    def similar(a: pa.Array, b: pa.Array) -> pa.Array:
        out = []
        for x, y in zip(a, b):
            x, y = (np.frombuffer(z.as_py(), np.uint64) for z in (x, y))
            common = len(np.intersect1d(x, y, assume_unique=True))
            out.append(100 * common >= parts * (len(x) + len(y) - common))
        return pa.array(out, pa.bool_())

    of = lambda side: elements.select(
        F.col("node").alias(side), F.col("elements").alias(f"elements_{side}")
    )
    return (
        pairs.select("a", "b").join(of("a"), "a").join(of("b"), "b")
        .filter(similar("elements_a", "elements_b"))
        .select("a", "b")
    )


def _linked_to_pages(rows: DataFrame, similarity: float) -> DataFrame:
    """Links ``a, b`` between the visitors of a page of sets and its members.

    Rows are ``label, page, visits, node, elements``. One link for each visitor and page is enough, as the
    members belong to one component already.
    """
    parts = round(similarity * 100)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        at, nodes, sets, index = None, [], [], None
        for batch in batches:
            links = []
            for label, page, visits, node, elements in batch.itertuples(index=False):
                own = np.frombuffer(elements, np.uint64)
                if (label, page) != at:
                    at, nodes, sets, index = (label, page), [], [], None
                if not visits:
                    nodes.append(node)
                    sets.append(own)
                    continue
                if not sets:
                    continue
                if index is None:
                    sizes = np.array([len(x) for x in sets])
                    joined, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes)
                    order = np.argsort(joined, kind="stable")
                    index = joined[order], owner[order], sizes
                joined, owner, sizes = index
                first = np.searchsorted(joined, own)
                times = np.searchsorted(joined, own, "right") - first
                common = np.bincount(gather_spans(owner, first, times), minlength=len(sizes))
                alike = np.flatnonzero(100 * common >= parts * (sizes + len(own) - common))
                if len(alike):
                    links.append(sorted((bytes(node), bytes(nodes[alike[0]]))))
            yield pd.DataFrame(links, columns=["a", "b"])

    return (
        rows.repartition("label", "page")
        .sortWithinPartitions("label", "page", "visits")
        .mapInPandas(run, "a binary, b binary")
    )


def _sharing_rare_shingles(nodes: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """Pairs ``x, y`` of ``node, label, size`` with different labels that may be similar, none of which is missed.

    In any order of all shingles, two similar sets share one among their first ones: the larger set among the share
    ``1 - s`` of it, the smaller one among the share ``(1 - s) / (1 + s)``. With the rarest first, texts that
    have only a common passage in common seldom do. ``sets`` holds the ``elements`` of each node.
    """

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _portions(batches, "elements"):
            own = [np.frombuffer(x.as_py(), np.int64) for x in batch["elements"]]
            of = pa.array(np.repeat(np.arange(len(own)), [len(x) for x in own]))
            yield pa.RecordBatch.from_arrays(
                [batch["node"].take(of), pa.array(np.concatenate(own))], ["node", "element"]
            )

    postings = saved(sets.select("node", "elements").mapInArrow(spread, "node binary, element long"), "shingles")
    often = postings.groupBy("element").agg(F.count("*").alias("times")).filter("times > 1")
    shared = postings.join(often, "element").groupBy("node").agg(
        F.sort_array(F.collect_list(F.struct("times", "element"))).alias("shared")
    )
    # Shingles that only one text has come before these.
    ranked = (
        nodes.join(shared, "node")
        .select("node", "label", "size", F.size("shared").alias("n"), F.posexplode("shared").alias("at", "own"))
        .select("node", "label", "size", "own.element", (F.col("size") - F.col("n") + F.col("at")).alias("rank"))
    )
    least = similarity - 1e-9
    first = lambda share: F.col("rank") <= F.floor(F.col("size") * F.lit(share))
    ranked = saved(ranked.filter(first(1 - least)), "rare-shingles")
    larger = ranked.select("element", F.col("node").alias("x"), F.col("label").alias("label_x"), F.col("size").alias("size_x"))
    smaller = ranked.filter(first((1 - least) / (1 + least))).withColumnRenamed("node", "y")
    return (
        larger.join(smaller, "element")
        .filter("label != label_x and (size < size_x or size = size_x and y < x)")
        .filter(_similar_sizes(F.col("size"), F.col("size_x"), similarity))
        .select("x", "y")
    )


def near_duplicates(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    similarity: float = SIMILARITY,
) -> DataFrame:
    """Group documents that are linked, directly or through others, by similar shingle sets.

    One row for each row of ``docs``: its id, ``n_shingles`` (distinct ones), ``component_id`` (the
    smallest id in its group) and ``kept`` (whether it has that id). A text of fewer words than a
    shingle counts as one shingle. A null or blank text has none and stays alone. Rows with equal
    ids are kept or dropped together. A null id is larger than any other.
    """
    rows = saved(_sketched(docs, doc_id, text, shingle_words), "sketches")
    nodes = saved(
        rows.filter("node is not null")
        .groupBy("node")
        .agg(F.min("id").alias("id"), F.first("n_shingles").alias("size"),
             F.first("sketch").alias("sketch")),
        "nodes",
    )
    buckets = _buckets(nodes)
    ends = (
        buckets.groupBy("bucket")
        .agg(F.min("node").alias("low"), F.max("node").alias("high"))
        .filter("low != high")
    )
    shared = saved(buckets.join(ends, "bucket"), "buckets")

    # First comparison: every node with the ends of its buckets.
    sizes = nodes.select(F.col("node").alias("a"), F.col("size").alias("size_a"))
    stars = (
        shared.select(F.explode(F.array("low", "high")).alias("a"), F.col("node").alias("b"), "size")
        .filter("a != b")
        .select(F.least("a", "b").alias("x"), F.greatest("a", "b").alias("y"))
        .distinct()
        .toDF("a", "b")
    )
    check = lambda pairs: saved(
        _linked(saved(_likely(pairs, nodes, similarity), "pairs"),
                docs, doc_id, text, shingle_words, similarity),
        "links",
    )
    links = check(stars)
    labels = component_labels(links)

    # Second comparison: pairs of different components that share a bucket. The members of a
    # bucket's largest component are only compared with the others, never with one another.
    placed = saved(
        shared.select("bucket", "node", "size")
        .join(labels, "node", "left")
        .withColumn("label", F.coalesce("label", "node")),
        "placed",
    )
    main = (
        placed.groupBy("bucket", "label").count()
        .groupBy("bucket")
        .agg(F.max_by("label", F.struct("count", "label")).alias("main"), F.count("*").alias("n"),
             (F.sum("count") - F.max("count") > CROWD).alias("crowded"))
        .filter("n > 1")
        .select("bucket", "main", "crowded")
    )
    members = labels.groupBy("label").count().filter(F.col("count") > PAGE_SETS)
    members = members.select(F.col("label").alias("main"), F.ceil(F.col("count") / PAGE_SETS).alias("pages"))
    mixed = saved(
        placed.join(main, "bucket").join(_with_parities(nodes), "node").join(members, "main", "left"),
        "mixed",
    )
    pairable = mixed.filter("label != main or pages is null")
    left = mixed.filter("label != main and not crowded").select(
        "bucket", F.col("node").alias("x"), F.col("label").alias("label_x"), F.col("size").alias("size_x"),
        *[F.col(f"p{i}").alias(f"q{i}") for i in range(_PARITY_LONGS)],
    )
    right = pairable.filter("not crowded").withColumnRenamed("node", "y")
    crossing = (
        left.join(right, "bucket")
        .filter("label != label_x and (label = main or x < y)")
        .filter(_similar_sizes(F.col("size"), F.col("size_x"), similarity))
        .filter(_may_be_similar(similarity))
        .select("x", "y")
    )
    crowd = saved(pairable.filter("crowded").select("node", "label", "size").distinct(), "crowd")
    sets_of = lambda own: _full_sets(
        nodes.join(own.select("node").distinct(), "node").select(F.col("id").alias("needed")),
        docs, doc_id, text, shingle_words,
    )
    if not crowd.isEmpty():
        sets = sets_of(crowd).join(crowd, "node", "left_semi")
        crossing = crossing.unionByName(_sharing_rare_shingles(crowd, sets, similarity))
    crossing = (
        crossing.select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b"))
        .distinct()
        .join(stars, ["a", "b"], "left_anti")
    )

    # A large component is compared page by page with those that share a bucket with it.
    visits = mixed.filter("label != main and pages is not null").select("node", "main", "pages").distinct()
    visits = saved(visits, "visits")
    hosts = labels.join(visits.select(F.col("main").alias("label"), "pages").distinct(), "label")
    dealt = hosts.select(
        "label", F.pmod(F.xxhash64("node"), "pages").alias("page"), F.lit(False).alias("visits"), "node"
    ).unionByName(
        visits.select(
            F.col("main").alias("label"),
            F.explode(F.sequence(F.lit(0).cast("long"), F.col("pages") - 1)).alias("page"),
            F.lit(True).alias("visits"),
            "node",
        )
    )
    paged = saved(
        _linked_to_pages(
            dealt.join(sets_of(dealt), "node").select("label", "page", "visits", "node", "elements"), similarity
        ),
        "page-links",
    )
    labels = component_labels(links.unionByName(check(crossing)).unionByName(paged))

    members = nodes.select("node", "id").join(labels, "node", "left").withColumn(
        "label", F.coalesce("label", "node")
    )
    least = members.groupBy("label").agg(F.min("id").alias("component_id"))
    components = members.join(least, "label").select("node", "component_id")
    single = F.col("component_id").isNull() & F.col("node").isNull()
    return (
        rows.select("id", "node", "n_shingles")
        .join(components, "node", "left")
        .withColumn("component_id", F.when(single, F.col("id")).otherwise(F.col("component_id")))
        .select(
            F.col("id").alias(doc_id),
            "n_shingles",
            "component_id",
            F.col("id").eqNullSafe(F.col("component_id")).alias("kept"),
        )
    )
