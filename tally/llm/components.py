"""Connected components of a large graph, by repeated contraction of its edges."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from tally.llm.storage import saved


def component_labels(edges: DataFrame) -> DataFrame:
    """``node, label`` for every node of the undirected edges ``a, b``; the label is its least node.

    Alternates two steps until nothing changes. Every node connects its larger neighbours with the
    least node it knows; then every node connects its smaller neighbours and itself with the least of
    them. Both keep the components and shorten the paths, so the number of rounds grows with the
    logarithm of the longest path. No edges give no rows.
    """
    both = lambda e: e.select("a", "b").union(e.select("b", "a"))
    current = saved(edges.filter("a != b").select("a", "b").distinct(), "edges")
    before = None
    while True:
        # Larger neighbours: u's least neighbour m (or u itself) is joined to each v > u.
        around = both(current)
        least = around.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
        large = (
            around.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        )
        # Smaller neighbours: each u and its smaller neighbours are joined to the least of them.
        down = large.filter("a > b").distinct()
        least = down.groupBy("a").agg(F.min("b").alias("m"))
        small = (
            down.join(least, "a")
            .select(F.explode(F.array("a", "b")).alias("a"), F.col("m").alias("b"))
            .filter("a != b")
            .distinct()
        )
        current = saved(small, "edges")
        state = current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    roots = current.select(F.col("b").alias("node")).distinct()
    return current.toDF("node", "label").union(roots.select("node", F.col("node").alias("label")))
