"""Key/value jobs over ``pairs`` (seq, shard, k, v, tags) in load order.

``seq`` is the load position (unique, ascending, with gaps) and ``shard`` the input slice
a record was loaded in. Keys compare as exact strings and a null key is a group of its
own. One key holds about a third of all rows: every aggregate here is partial before
its shuffle, and the per-key ranking cuts each split to N rows per key first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.operators import folds, keyed, positions
from tally.operators.ranking import top_n_per_group
from tally.operators.udfs import CountSumMax, combine_with, expand_tags
from tally.sources.tables import read_table


def _pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "pairs")


def reduce_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum of the non-null values per key: ``k, total``."""
    return keyed.reduce_by_key(_pairs(spark, data_dir), "k", "v")


def combine_by_key_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-key sum as create (identity), merge-value (sum per shard) and merge-combiners."""
    return folds.combine_by_key(
        _pairs(spark, data_dir), "k", "v", "shard",
        create=lambda v: v, merge_value=F.sum, merge_combiners=F.sum, out="total",
    ).withColumn("total", F.col("total").cast("bigint"))


def udaf_combine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, sum and maximum per key from a user-written mergeable accumulator."""
    return combine_with(_pairs(spark, data_dir), "k", "v", CountSumMax())


def count_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records per key, null values included."""
    return keyed.count_by_key(_pairs(spark, data_dir), "k")


def count_by_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of each whole (k, v) pair."""
    return keyed.count_by_value(_pairs(spark, data_dir), ["k", "v"])


def collect_as_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """The value of each key's last-loaded record (greatest seq), even when null."""
    return keyed.latest_by_key(_pairs(spark, data_dir), "k", "v", "seq")


def top_values_per_key(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """The ``n`` largest non-null values of every key, ties by load position."""
    rows = _pairs(spark, data_dir).where(F.col("v").isNotNull()).select("k", "seq", "v")
    order = [F.col("v").desc(), F.col("seq").asc()]
    return top_n_per_group(rows, ["k"], order, n).select("k", "seq", "v", "rnk")


def filter_by_range(spark: SparkSession, data_dir: str, lo: str = "d", hi: str = "m") -> DataFrame:
    """Records with ``lo <= k <= hi`` by code point; the bounds reach the Parquet scan."""
    rows = keyed.filter_by_range(_pairs(spark, data_dir), "k", lo, hi)
    return rows.select("seq", "k", "v")


def swap_pair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key and value exchanged: ``seq, new_k = v, new_v = k``."""
    return keyed.swap_pair(_pairs(spark, data_dir), "k", "v", "new_k", "new_v", keep=["seq"])


def map_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every value times 100, key kept."""
    return keyed.map_values(_pairs(spark, data_dir), "v", lambda v: v * 100, "v100",
                            keep=["seq", "k"])


def math_functions(spark: SparkSession, data_dir: str) -> DataFrame:
    """``v + shard``, ``v * 100`` and the larger of ``v`` and 0; null ``v`` gives nulls."""
    v = F.col("v")
    return _pairs(spark, data_dir).select(
        "seq",
        (v + F.col("shard")).cast("bigint").alias("added"),
        (v * 100).cast("bigint").alias("scaled"),
        F.when(v.isNotNull(), F.greatest(v, F.lit(0))).cast("bigint").alias("floored"),
    )


def project_key_by(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each record keyed by the code-point length of ``k``, paired with 1."""
    return _pairs(spark, data_dir).select(
        "seq", F.char_length("k").cast("bigint").alias("key_len"), "k", F.lit(1).alias("one")
    )


def flat_map_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per space-separated tag, key repeated: ``seq, k, pos, tag``."""
    return keyed.flat_map_values(_pairs(spark, data_dir), "tags", ["seq", "k"])


def udtf_flat_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same expansion done by a user-written Python table function."""
    return expand_tags(_pairs(spark, data_dir).select("seq", "k", "tags"), "tags", ["seq", "k"])


def aggregate_two_level(spark: SparkSession, data_dir: str, seed: int = 40000,
                        num_slices: int = 16) -> DataFrame:
    """``seed + sum over the 16 shards of max(seed, largest v of the shard)``."""
    return folds.aggregate_max_sum(_pairs(spark, data_dir), "v", "shard", num_slices, seed)


def aggregate_by_key(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Per key: sum over its shards of ``max(seed, largest v of the key in the shard)``."""
    return folds.aggregate_by_key_max_sum(_pairs(spark, data_dir), "k", "v", "shard", seed)


def tag_buckets(spark: SparkSession, data_dir: str, num_slices: int = 8) -> DataFrame:
    """Every record with its position by seq and its even slice: ``seq, pos, bucket``."""
    rows = _pairs(spark, data_dir).select("seq")
    return positions.tag_slices(rows, [F.col("seq")], num_slices).select("seq", "pos", "bucket")


def bucket_profile(spark: SparkSession, data_dir: str, num_slices: int = 8) -> DataFrame:
    """Records per even slice by seq, empty slices included."""
    return positions.even_slice_profile(_pairs(spark, data_dir), num_slices)


def zip_by_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """The keys in seq order paired with the values in reverse seq order."""
    rows = _pairs(spark, data_dir)
    keys = rows.select("seq", "k")
    values = rows.select(F.col("seq").alias("_seq"), "v")
    zipped = positions.zip_by_position(keys, [F.col("seq")], values, [F.col("_seq").desc()])
    return zipped.select("pos", "k", "v")
