"""Exact search for the vectors with the highest inner products, over an M-tree.

Inner products are no metric, but one more component makes them one: with ``m`` the greatest length,
``sqrt(m**2 - |x|**2)`` is appended to every stored vector and 0 to every query, after which the nearest
vectors are those with the highest inner products.

A node has a centre, the radius that covers all vectors below it, and its distance to the parent's centre. It
lies on its parent's page; the vectors of the lowest nodes lie on pages of their own. The tree grows from the root:
a node with more vectors than a page holds is split around some of them, until none is left. All nodes of a
level are split together, and all queries go down one level together, each page being one group of rows.

A query first goes to the nearest nodes only. The scores found there bound what is still of interest. By the
triangle inequality, the stored distances then rule out most nodes and vectors before their own distance to the
query is computed.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from tally.llm.storage import saved

FAN = 32
PAGE_VECTORS = 2048
VECTORS_PER_TASK = 50_000
UNKNOWN = -(1 << 63)  # the least score of a query for which too few vectors were seen
SCALE = 64
_SLACK = 1e-6  # of rounding in distances, relative to the greatest length


def _scores(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Exact integer inner products."""
    most = [float(np.abs(x).max(initial=0)) for x in (queries, vectors)]
    if queries.shape[1] * most[0] * most[1] < 2**53:
        return (queries.astype(float) @ vectors.T.astype(float)).astype(np.int64)
    return queries @ vectors.T


def quantised(vectors: DataFrame, vec_id: str, embedding: str, scale: int) -> DataFrame:
    """``vec_id, vector`` with ``floor(scale * x)`` of each component as 64-bit integers in a binary.

    Vectors that are null, or have a null or non-finite component, are left out, as are rows without an id.
    Shorter ones are filled up with zeros.
    """
    values = vectors.select(
        F.col(vec_id).alias("vec_id"), F.col(embedding).cast("array<double>").alias("v")
    )
    # NaN is the greatest double; an infinite one minus itself is NaN too.
    fine = F.col("v").isNotNull() & F.forall(
        "v", lambda x: x.isNotNull() & (F.abs(x) < F.lit(float("inf")))
    )
    values = values.filter(F.col("vec_id").isNotNull() & F.coalesce(fine, F.lit(False)))
    width = values.agg(F.max(F.size("v"))).first()[0] or 0

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch["v"]
            sizes = np.asarray(column.value_lengths())
            rows = np.zeros((len(batch), width), np.int64)
            held = np.arange(width) < sizes[:, None]
            rows[held] = np.floor(np.asarray(column.flatten(), dtype=np.float64) * scale)
            yield pa.RecordBatch.from_arrays(
                [batch["vec_id"], pa.array([r.tobytes() for r in rows], pa.binary())],
                ["vec_id", "vector"],
            )

    return values.mapInArrow(run, "vec_id long, vector binary")


def _matrix(column) -> np.ndarray:
    rows = [bytes(x) for x in column]
    return np.frombuffer(b"".join(rows), np.int64).reshape(len(rows), -1)


def _length(vector: str) -> Column:
    @F.arrow_udf("double")
    def length(column: pa.Array) -> pa.Array:
        found = _matrix(column.to_pylist()).astype(float) if len(column) else np.zeros((0, 1))
        return pa.array(np.sqrt((found**2).sum(axis=1)))

    return length(vector)


def _lifted(vectors: np.ndarray, longest: float) -> np.ndarray:
    rest = np.sqrt(np.maximum(longest**2 - (vectors.astype(float) ** 2).sum(axis=1), 0))
    return np.column_stack([vectors.astype(float), rest])


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    squares = (a**2).sum(axis=1)[:, None] + (b**2).sum(axis=1) - 2 * a @ b.T
    return np.sqrt(np.maximum(squares, 0))


@dataclass
class MTree:
    """``levels``: for each level, its pages' entries as ``node, page, visits, id, vector, distance, radius, held,
    pages``. An entry is a child of ``node`` or, with a radius of -1, a vector. ``distance`` is that to the centre of
    ``node``. The root is node 1, and the children of node n are ``fan * n`` and the following.
    """

    levels: list[DataFrame]
    root_pages: int
    longest: float

    @classmethod
    def build(cls, rows: DataFrame, fan: int = FAN, page_vectors: int = PAGE_VECTORS) -> MTree:
        """The tree of ``vec_id, vector``, as :func:`quantised` gives them; at least one."""
        longest = rows.agg(F.max(_length("vector"))).first()[0]
        # The root's centre is the origin, from which all lifted vectors are equally far.
        own = rows.select(F.lit(1).cast("long").alias("node"), "vec_id", "vector", F.lit(longest).alias("distance"))
        levels, children, root_pages = [], None, 1
        most_levels = int(62 / np.log2(fan))
        while True:
            spread = F.struct("distance", "vector")
            nodes = own.groupBy("node").agg(
                F.count("*").alias("held"), F.max("distance").alias("radius"),
                F.min_by(F.struct("vector", "distance"), spread).alias("first"),
                F.max_by(F.struct("vector", "distance"), spread).alias("last"),
            )
            # Equal vectors cannot be told apart; they fill several pages.
            large = (F.col("held") > page_vectors) & (F.col("radius") > 0) & F.lit(len(levels) < most_levels)
            pages = F.when(large, 1).otherwise(F.ceil(F.col("held") / page_vectors)).cast("int")
            nodes = saved(nodes.withColumns({"large": large, "pages": pages}), "tree-nodes")
            if children is None:
                root_pages = nodes.first()["pages"]
            else:
                entries = children.join(nodes.select(F.col("node").alias("id"), "radius", "held", "pages"), "id")
                levels[-1] = levels[-1].unionByName(entries)
            sized = own.join(nodes.select("node", "large", "held", "pages"), "node")
            levels.append(sized.filter("not large").select(
                "node", F.pmod(F.xxhash64("vec_id"), "pages").cast("int").alias("page"), F.lit(False).alias("visits"),
                F.col("vec_id").alias("id"), "vector", "distance", F.lit(-1.0).alias("radius"),
                F.lit(1).cast("long").alias("held"), F.lit(1).alias("pages"),
            ))
            split = nodes.filter("large")
            if split.isEmpty():
                return cls(levels, root_pages, longest)
            pivots = _pivots(sized.filter("large"), split, fan)
            children = pivots.select(
                "node", F.lit(0).alias("page"), F.lit(False).alias("visits"), "id", "vector", "distance"
            )
            own = saved(_assigned(sized.filter("large"), pivots.join(split.select("node", "held"), "node"), longest), "placed")

    def descend(self, asked: DataFrame, k: int, nearest: bool) -> list[DataFrame]:
        """What the queries ``id, vector, least`` meet on each level.

        Rows that ``visits`` are queries on their way to a page of the next level; the others say that query
        ``id`` has ``score`` with vector ``found``. With ``nearest``, queries only go where the nearest vectors seem
        to be, but meet ``k`` others if there are as many.
        """
        longest = self.longest
        slack = _SLACK * (1 + longest)

        def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            """Rows come by page: first its entries by distance, then the queries that visit it."""
            at, gathered, page = None, [], None
            for batch in batches:
                for key, own in batch.groupby(["node", "page"], sort=False):
                    if key != at:
                        at, gathered, page = key, [], None
                    entries, asks = own[~own["visits"]], own[own["visits"]]
                    if len(entries):
                        gathered.append(entries)
                    if not len(asks) or not gathered:
                        continue
                    page = page or _Page.of(pd.concat(gathered))
                    for lo in range(0, len(asks), 256):
                        yield page.visited(asks[lo : lo + 256], k, nearest, longest, slack)

        way = asked.select(
            F.lit(1).cast("long").alias("node"), F.explode(F.sequence(F.lit(0), F.lit(self.root_pages - 1))).alias("page"),
            F.lit(True).alias("visits"), "id", "vector", _length("vector").alias("distance"), "least",
        )
        met = []
        for level in self.levels:
            rows = level.withColumn("least", F.lit(UNKNOWN)).unionByName(way, allowMissingColumns=True)
            rows = rows.fillna({"radius": -1.0, "held": 0, "pages": 0})
            met.append(saved(
                rows.repartition("node", "page").sortWithinPartitions("node", "page", "visits", "distance")
                .mapInPandas(run, _MET), "met",
            ))
            way = met[-1].filter("visits").drop("found", "score")
        return met

    def search(self, asked: DataFrame, k: int) -> DataFrame:
        """``query_id, rank, vec_id, score``: the ``k`` best other vectors for each of ``id, vector``."""
        best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")

        def ranked(met: list[DataFrame]) -> DataFrame:
            rows = met[0]
            for more in met[1:]:
                rows = rows.unionByName(more)
            rows = rows.filter("not visits").select(F.col("id").alias("query_id"), F.col("found").alias("vec_id"), "score")
            rows = rows.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
            return rows.select("query_id", "rank", "vec_id", "score")

        near = ranked(self.descend(asked.withColumn("least", F.lit(UNKNOWN)), k, nearest=True))
        least = near.groupBy(F.col("query_id").alias("id")).agg(F.when(F.count("*") >= k, F.min("score")).alias("least"))
        bounded = asked.join(least, "id", "left").fillna({"least": UNKNOWN})
        return ranked(self.descend(bounded, k, nearest=False))


_MET = ("node long, page int, visits boolean, id long, vector binary, distance double, least long, "
        "found long, score long")


def _pivots(vectors: DataFrame, split: DataFrame, fan: int) -> DataFrame:
    """``node, id, vector, distance`` of up to ``fan`` different vectors of each node, around which it is split.

    Among them are the nearest and the farthest from its centre, so a node of different vectors falls apart.
    """
    drawn = Window.partitionBy("node").orderBy(F.xxhash64("vec_id"), "vec_id")
    some = vectors.withColumn("turn", F.row_number().over(drawn)).filter(F.col("turn") <= fan)
    ends = split.select("node", F.explode(F.array("first", "last")).alias("end")).select("node", "end.*", F.lit(0).alias("turn"))
    found = some.select("node", "vector", "distance", "turn").unionByName(ends)
    found = found.groupBy("node", "vector").agg(F.min("turn").alias("turn"), F.min("distance").alias("distance"))
    turn = F.row_number().over(Window.partitionBy("node").orderBy("turn", "vector")) - 1
    found = found.withColumn("turn", turn).filter(F.col("turn") < fan)
    return saved(found.select("node", (F.col("node") * fan + F.col("turn")).alias("id"), "vector", "distance"), "pivots")


def _assigned(vectors: DataFrame, pivots: DataFrame, longest: float) -> DataFrame:
    """``node, vec_id, vector, distance``: each vector with the nearest pivot of its node as its new node.

    A node with very many vectors is spread over several tasks, each with a copy of its pivots.
    """
    copies = F.ceil(F.col("held") / VECTORS_PER_TASK).cast("int")
    rows = vectors.select(
        "node", F.pmod(F.xxhash64("vec_id"), copies).cast("int").alias("copy"), F.lit(False).alias("pivot"),
        F.col("vec_id").alias("id"), "vector",
    ).unionByName(pivots.select(
        "node", F.explode(F.sequence(F.lit(0), copies - 1)).alias("copy"), F.lit(True).alias("pivot"), "id", "vector"
    ))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        at, gathered = None, []
        for batch in batches:
            for key, own in batch.groupby(["node", "copy"], sort=False):
                if key != at:
                    at, gathered = key, []
                gathered.append(own[own["pivot"]])
                own = own[~own["pivot"]]
                if not len(own):
                    continue
                gathered = [pd.concat(gathered)]
                apart = _distances(
                    _lifted(_matrix(own["vector"]), longest), _lifted(_matrix(gathered[0]["vector"]), longest)
                )
                which = apart.argmin(axis=1)
                yield pd.DataFrame({
                    "node": gathered[0]["id"].to_numpy()[which], "vec_id": own["id"], "vector": own["vector"],
                    "distance": apart[np.arange(len(own)), which],
                })

    return (
        rows.repartition("node", "copy").sortWithinPartitions("node", "copy", F.col("pivot").cast("int").desc())
        .mapInPandas(run, "node long, vec_id long, vector binary, distance double")
    )


@dataclass
class _Page:
    """The entries of a page by their distance to its node's centre; ``computed`` counts distances and scores."""

    ids: np.ndarray
    vectors: np.ndarray
    distances: np.ndarray
    radius: np.ndarray
    held: np.ndarray
    pages: np.ndarray
    computed: int = 0

    @classmethod
    def of(cls, entries: pd.DataFrame) -> _Page:
        rest = [entries[c].to_numpy() for c in ("distance", "radius", "held", "pages")]
        return cls(entries["id"].to_numpy(), _matrix(entries["vector"]), *rest)

    def visited(self, asks: pd.DataFrame, k: int, nearest: bool, longest: float, slack: float) -> pd.DataFrame:
        """What the queries find on this page, or where they go from here."""
        queries, least = _matrix(asks["vector"]), asks["least"].to_numpy()
        # No vector farther than this has the least score.
        reach = (queries.astype(float) ** 2).sum(axis=1) + longest**2 - 2.0 * least
        reach = np.where(least == UNKNOWN, np.inf, np.sqrt(np.maximum(reach, 0)) + slack)
        parts = self._children if self.radius[0] >= 0 else self._scores
        return parts(asks, queries, asks["distance"].to_numpy(), reach, k, nearest, longest)

    def _children(self, asks, queries, to_centre, reach, k, nearest, longest) -> pd.DataFrame:
        go = np.abs(to_centre[:, None] - self.distances) <= reach[:, None] + self.radius
        some = np.flatnonzero(go.any(axis=0))
        apart = np.full(go.shape, np.inf)
        lifted = np.column_stack([queries.astype(float), np.zeros(len(queries))])
        apart[:, some] = _distances(lifted, _lifted(self.vectors[some], longest))
        self.computed += len(queries) * len(some)
        if nearest:
            order = (apart - self.radius).argsort(axis=1, kind="stable")
            before = np.cumsum(self.held[order], axis=1) - self.held[order]
            # The query itself may be one of the vectors, so k others need k + 1.
            np.put_along_axis(go, order, before < k + 1, axis=1)
        else:
            go &= apart - self.radius <= reach[:, None]
        query, child = np.nonzero(go)
        times = self.pages[child]
        query, child = np.repeat(query, times), np.repeat(child, times)
        own = asks.iloc[query]
        return pd.DataFrame({
            "node": self.ids[child], "page": np.arange(len(child)) - np.repeat(np.cumsum(times) - times, times),
            "visits": True, "id": own["id"].to_numpy(), "vector": own["vector"].to_numpy(),
            "distance": apart[query, child], "least": own["least"].to_numpy(), "found": 0, "score": 0,
        })

    def _scores(self, asks, queries, to_centre, reach, k, nearest, longest) -> pd.DataFrame:
        # Only vectors in a band of distances to the centre can be near enough.
        low = np.searchsorted(self.distances, to_centre - reach)
        high = np.searchsorted(self.distances, to_centre + reach, "right")
        ids, least = asks["id"].to_numpy(), asks["least"].to_numpy()
        lo, hi = low.min(), max(high.max(), low.min())
        scores, place = _scores(queries, self.vectors[lo:hi]), np.arange(lo, hi)
        self.computed += scores.size
        out = (place < low[:, None]) | (place >= high[:, None])
        out |= (self.ids[lo:hi] == ids[:, None]) | (scores < least[:, None])
        scores[out] = UNKNOWN
        if scores.shape[1] > k:
            out |= scores < np.partition(scores, -k, axis=1)[:, -k][:, None]
        query, vector = np.nonzero(~out)
        # Of many ties, the smaller ids are enough.
        rank = np.lexsort([self.ids[lo:hi][vector], -scores[query, vector], query])
        query, vector = query[rank], vector[rank]
        keep = np.arange(len(query)) - np.searchsorted(query, query) < k
        query, vector = query[keep], vector[keep]
        return pd.DataFrame({
            "node": 0, "page": 0, "visits": False, "id": ids[query], "vector": b"", "distance": 0.0, "least": 0,
            "found": self.ids[lo:hi][vector], "score": scores[query, vector],
        })


def top_inner_products(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    vec_id: str = "vec_id",
    embedding: str = "embedding",
    scale: int = SCALE,
    fan: int = FAN,
    page_vectors: int = PAGE_VECTORS,
) -> DataFrame:
    """The ``k`` vectors with the highest integer inner product for each query, itself left out.

    Returns ``query_id, rank, vec_id, score``; ties go to the smaller id. Queries with fewer than ``k`` other
    vectors get all of them. A row left out by :func:`quantised` is neither found nor a query.
    """
    rows = saved(quantised(vectors, vec_id, embedding, scale), "vectors")
    if rows.isEmpty():
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    asked = rows.join(queries.select(F.col(vec_id).alias("vec_id")).distinct(), "vec_id", "left_semi")
    return MTree.build(rows, fan, page_vectors).search(asked.withColumnRenamed("vec_id", "id"), k)
