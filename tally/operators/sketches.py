"""Approximate aggregates with bounded memory: distinct counts, quantiles, heavy hitters."""

from __future__ import annotations

import math
import sys

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tally.session import checkpointed

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def hll_log_k(rsd: float) -> int:
    """HLL register-count exponent whose relative standard error is at most ``rsd``.

    An HLL sketch with ``2**k`` registers has a relative standard error of about
    ``1.04 / sqrt(2**k)``. The sketch takes a ``k`` of 4 to 21, so errors below 0.072% are refused.
    """
    k = math.ceil(math.log2((1.04 / rsd) ** 2))
    if k > 21:
        raise ValueError(f"no sketch has a relative standard error of {rsd}; the least is 0.00072")
    return max(k, 4)


def approx_distinct(df: DataFrame, group_cols: list[str], value: str, rsd: float,
                    out: str) -> DataFrame:
    """HLL estimate of distinct ``value`` per group (relative standard error ``rsd``).

    Each split builds one sketch per group and the sketches are merged after the
    shuffle; a sketch is at most ``2**k`` four-bit registers, whatever the number of
    rows. The sketch is one binary aggregation buffer, so the aggregate stays cheap
    even for a small ``rsd``, where a buffer of one field per register word would not.
    """
    # The sketch skips empty strings; a fixed one-character prefix keeps distinct values
    # distinct and makes the empty string count as a value. Nulls stay null and are skipped.
    tagged = F.concat(F.lit("v"), F.col(value).cast("string"))
    sketch = F.hll_sketch_agg(tagged, hll_log_k(rsd))
    est = F.hll_sketch_estimate(sketch).cast("bigint").alias(out)
    if not group_cols:
        return df.agg(est)
    # A group exists only if it has a value, so its estimate is at least 1.
    agg = df.groupBy(*group_cols).agg(est)
    return agg.withColumn(out, F.greatest(F.col(out), F.lit(1)).cast("bigint"))


def approx_quantiles(df: DataFrame, value: str, qs: list[float], accuracy: int = 10_000,
                     q_col: str = "q", out: str = "value") -> DataFrame:
    """One row per quantile ``q``: an element of ``value`` whose rank is within ``1/accuracy``.

    ``percentile_approx`` keeps a Greenwald-Khanna summary and returns real elements.
    """
    arr = F.percentile_approx(value, qs, accuracy)
    one = df.agg(arr.alias("_v"))
    pairs = F.arrays_zip(F.array(*[F.lit(float(q)) for q in qs]).alias("q"), F.col("_v").alias("v"))
    return one.select(F.explode(pairs).alias("_p")).select(
        F.col("_p.q").cast("double").alias(q_col), F.col("_p.v").cast("bigint").alias(out)
    )


def _reduce(counters: dict, k: int) -> dict:
    """Misra-Gries reduction: subtract the (k+1)-th largest count, keep what stays positive."""
    if len(counters) <= k:
        return counters
    delta = sorted(counters.values(), reverse=True)[k]
    return {x: c - delta for x, c in counters.items() if c > delta}


def heavy_hitters(df: DataFrame, item_col: str, support: float, error: float,
                  out: str = "est_cnt") -> DataFrame:
    """Items with at least ``support`` of all rows, with counts off by at most ``error * T``.

    Each input split keeps a Misra-Gries summary of ``k = ceil(1/error)`` counters (memory
    bounded by ``k`` plus one Arrow batch) and emits it with its row count. Summaries are
    summed per item in Spark and reduced once more by the (k+1)-th largest sum; every
    estimate then lies in ``[cnt - T/(k+1), cnt]`` (the Misra-Gries bound holds for any
    merge order). Items whose estimate reaches ``(support - error) * T`` are reported:
    every item with ``cnt >= support * T`` is among them, and none with
    ``cnt < (support - error) * T``.
    """
    k = math.ceil(1.0 / error)

    def per_split(batches):
        counters: dict = {}
        total = 0
        for batch in batches:
            col = batch.column(0)
            total += len(col)
            counts = pc.value_counts(col)
            for x, c in zip(counts.field("values").to_pylist(), counts.field("counts").to_pylist()):
                counters[x] = counters.get(x, 0) + c
            counters = _reduce(counters, k)
        items = list(counters.keys()) + [None]
        values = list(counters.values()) + [total]
        yield pa.RecordBatch.from_pydict(
            {"item": pa.array(items, pa.string()), "c": pa.array(values, pa.int64())}
        )

    summaries = df.select(F.col(item_col).cast("string")).mapInArrow(
        per_split, "item string, c bigint"
    )
    # The null item carries the split's row count; real items are never null here.
    # Written once: the estimates, the reduction and the total below all read these few rows.
    merged = checkpointed(summaries.groupBy("item").agg(F.sum("c").alias("c")))
    counters = merged.where(F.col("item").isNotNull())
    top = counters.orderBy(F.col("c").desc()).limit(k + 1)
    delta = top.agg(F.when(F.count(F.lit(1)) > k, F.min("c")).otherwise(F.lit(0))).scalar()
    total = merged.where(F.col("item").isNull()).agg(F.sum("c")).scalar()
    est = F.col("c") - delta
    threshold = F.lit(support - error) * total
    return counters.where(est >= threshold).select(
        F.col("item").alias(item_col), est.cast("bigint").alias(out)
    )
