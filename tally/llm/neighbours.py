"""Give every row of an ordered table the values of the row that follows it.

A window over the whole table would sort everything in one task. Here the rows are cut into
ranges of the order column, each range is sorted on its own, and the first row of every range is
also sent to the range before it. The text columns are shuffled once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import StructField, StructType

LOWEST = -(2**63)
MAX_RANGES_LOG2 = 12
ROWS_AT_ONCE = 500


def _range_of(key, splits: list[int]):
    """How many of the sorted ``splits`` (2**k - 1 of them) are at most ``key``: a binary search."""
    steps = [1 << i for i in reversed(range(len(splits).bit_length()))]
    if not splits:
        return F.lit(0)
    bounds = F.array(*map(F.lit, splits))
    return F.aggregate(
        F.array(*map(F.lit, steps)),
        F.lit(0),
        lambda at, step: F.when(key >= F.get(bounds, at + step - 1), at + step).otherwise(at),
    )


def with_following(
    docs: DataFrame, order: str, columns: list[str],
    compute: Callable[[pa.Table], pa.Table] | None = None, schema: str | None = None,
) -> DataFrame:
    """Add ``next_<column>`` for each of ``columns``: its value in the following row.

    Rows follow one another by descending ``order`` (an integer column); after the last comes the
    first again, so a single row follows itself. Null order values come last. Rows with equal order
    values are ordered by ``columns``. An empty table stays empty. Only ``order`` and ``columns``
    are returned beside the new columns. With ``compute``, its results of ``schema`` are returned instead; it
    gets a few hundred of these rows at a time.
    """
    spark = docs.sparkSession
    key = F.coalesce(F.col(order).cast("long"), F.lit(LOWEST))
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    log2 = min(MAX_RANGES_LOG2, max(0, (4 * tasks - 1).bit_length()))
    shares = [i / 2**log2 for i in range(1, 2**log2)]
    keys = docs.select(key.alias("key"))
    found = keys.approxQuantile("key", shares, 0.25 / 2**log2) if shares else []
    splits = [max(LOWEST, min(2**63 - 1, int(x))) for x in found]
    # One row for each range, at most 2**MAX_RANGES_LOG2 of them.
    heads = dict(
        keys.groupBy(_range_of(F.col("key"), splits).alias("range")).agg(F.max("key")).collect()
    )
    filled = sorted(heads)
    before = {r: filled[(i + 1) % len(filled)] for i, r in enumerate(filled)}
    count = len(splits) + 1
    head = F.array(*[F.lit(heads.get(i)).cast("long") for i in range(count)])
    goes_to = F.array(*[F.lit(before.get(i)).cast("int") for i in range(count)])

    own = F.struct(F.col("range"), F.lit(False).alias("guest"))
    guest = F.struct(F.get(goes_to, F.col("range")).alias("range"), F.lit(True).alias("guest"))
    placed = (
        docs.select(order, *columns, key.alias("key"))
        .withColumn("range", _range_of(F.col("key"), splits))
        .withColumn(
            "place",
            F.explode(
                F.when(F.col("key") == F.get(head, F.col("range")), F.array(own, guest)).otherwise(
                    F.array(own)
                )
            ),
        )
        .select(order, *columns, "key", "place.range", "place.guest")
        .repartition("range")
        .sortWithinPartitions("range", "guest", F.desc("key"), *columns)
        .select("range", "guest", order, *columns)
    )
    fields = placed.schema.fields[2:]
    pairs = StructType(
        [*fields, *(StructField(f"next_{f.name}", f.dataType) for f in fields[1:])]
    )

    def follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None  # the last row so far, whose follower is yet to come
        for batch in batches:
            for at in range(0, len(batch), ROWS_AT_ONCE):
                table = pa.Table.from_batches([batch.slice(at, ROWS_AT_ONCE)])
                if held is not None:
                    table = pa.concat_tables([held, table])
                held = table.slice(len(table) - 1)
                rows, after = table.slice(0, len(table) - 1), table.slice(1)
                keep = pc.invert(rows["guest"])
                own, following = rows.filter(keep), after.filter(keep)
                both = [own[f.name] for f in fields] + [following[f.name] for f in fields[1:]]
                out = pa.table(both, names=pairs.names)
                yield from (compute(out) if compute else out).combine_chunks().to_batches()

    return placed.mapInArrow(follow, schema or pairs)
