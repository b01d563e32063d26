"""Sinks: text lines, text per group folder, and side effects on the executors.

Writers fail when the target already exists. The per-row and per-partition writers
upsert on a key, so a retried or speculative task rewrites the same rows instead of
adding copies. This module is pickled by value, so executors need no copy of the package.
"""

from __future__ import annotations

import os
import sqlite3
import sys
import zlib
from collections.abc import Callable, Sequence
from itertools import chain

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def write_lines(df: DataFrame, line: Column, path: str) -> None:
    """Write one text line per row, in the order of ``df``, to a new folder ``path``.

    A sorted ``df`` is range-partitioned, so part files follow the order too.
    """
    df.select(line.alias("value")).write.mode("errorifexists").text(path)


def write_lines_per_group(df: DataFrame, group_col: str, line: Column, path: str) -> None:
    """Write each row as a text line into the sub-folder of its group, under a new ``path``.

    Rows are rebalanced by group first: a small group becomes one file, and a large one is split over
    several tasks.
    """
    lines = df.select(line.alias("value"), F.col(group_col))
    lines.hint("rebalance", F.col(group_col)).write.mode("errorifexists").partitionBy(
        group_col
    ).text(path)


def tuple_line(*parts: Column | str) -> Column:
    """Concatenate text pieces and columns into one line, nothing escaped."""
    return F.concat(*[F.lit(p) if isinstance(p, str) else p.cast("string") for p in parts])


# --- DB-API stores --------------------------------------------------------------------

class SqliteConnector:
    """Zero-argument factory for a connection to a SQLite file (picklable).

    SQLite is a file only processes on its own machine can share; on a cluster pass a
    factory for a shared database instead (any DB-API driver with ``ON CONFLICT``).
    """

    paramstyle = "qmark"

    def __init__(self, path: str):
        self.path = path

    def __call__(self):
        conn = sqlite3.connect(self.path, timeout=120)
        conn.execute("PRAGMA journal_mode=WAL")
        conn.execute("PRAGMA synchronous=NORMAL")
        return conn


class SqliteShard(SqliteConnector):
    """One file of a :class:`SqliteShards` store.

    It keeps a plain journal, as SQLite's write-ahead log needs memory that machines do not share. Changes
    are not forced to disk one by one: a stopped process loses nothing, a power cut may cost the file.
    """

    def __call__(self):
        conn = sqlite3.connect(self.path, timeout=120)
        conn.execute("PRAGMA journal_mode=TRUNCATE")
        conn.execute("PRAGMA synchronous=OFF")
        return conn


class SqliteShards:
    """A database with one SQLite file per shard, in a folder that every executor can reach.

    With rows partitioned by :func:`key_shard`, each file has a single writer, so tasks on
    several machines do not wait for each other.
    """

    paramstyle = "qmark"

    def __init__(self, folder: str, shards: int):
        self.folder = folder
        self.shards = shards

    def for_shard(self, shard: int) -> SqliteShard:
        return SqliteShard(os.path.join(self.folder, f"{shard:05d}.db"))


def _of_shard(connect, shard: int) -> Callable:
    """The connection factory for the rows of one shard; most databases hold all shards."""
    return connect.for_shard(shard) if hasattr(connect, "for_shard") else connect


def key_shard(key_cols: Sequence[str], shards: int) -> Column:
    """The shard of a row, from 0, by a hash of its key."""
    text = F.concat_ws("\x00", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in key_cols])
    return (F.crc32(text) % shards).cast("int")


def _marks(connect, n: int) -> str:
    style = getattr(connect, "paramstyle", "qmark")
    return ", ".join(["?" if style == "qmark" else "%s"] * n)


def upsert_sql(table: str, key_cols: Sequence[str], value_cols: Sequence[str], connect) -> str:
    cols = list(key_cols) + list(value_cols)
    updates = ", ".join(f"{c} = excluded.{c}" for c in value_cols)
    return (
        f"INSERT INTO {table} ({', '.join(cols)}) VALUES ({_marks(connect, len(cols))}) "
        f"ON CONFLICT ({', '.join(key_cols)}) DO UPDATE SET {updates}"
    )


def create_table(connect, table: str, ddl_columns: str, key_cols: Sequence[str]) -> None:
    for shard in range(getattr(connect, "shards", 1)):
        conn = _of_shard(connect, shard)()
        try:
            conn.execute(
                f"CREATE TABLE IF NOT EXISTS {table} ({ddl_columns}, PRIMARY KEY ({', '.join(key_cols)}))"
            )
            conn.commit()
        finally:
            conn.close()


def upsert_partitions(df: DataFrame, connect: Callable, table: str, key_cols: Sequence[str],
                      value_cols: Sequence[str], batch_rows: int = 10_000) -> None:
    """Each partition opens one connection and upserts its rows in one transaction.

    A failed task rolls back; a re-run task upserts the same keys again, so the table
    never holds a key twice. For a :class:`SqliteShards` store, ``df`` has a ``shard``
    column among ``value_cols`` and one shard per partition.
    """
    sql = upsert_sql(table, key_cols, value_cols, connect)
    cols = list(key_cols) + list(value_cols)

    def write(rows):
        rows = iter(rows)
        first = next(rows, None)
        if first is None:
            return
        conn = (_of_shard(connect, first["shard"]) if "shard" in cols else connect)()
        try:
            batch = []
            for row in chain([first], rows):
                batch.append(tuple(row[c] for c in cols))
                if len(batch) >= batch_rows:
                    conn.executemany(sql, batch)
                    batch = []
            if batch:
                conn.executemany(sql, batch)
            conn.commit()
        except BaseException:
            conn.rollback()
            raise
        finally:
            conn.close()

    df.select(*cols).foreachPartition(write)


_OPEN: dict = {}


class RowUpsert:
    """A per-row callback that upserts ``row`` into a keyed table of a DB-API store.

    The connection is opened once per Python worker process and reused by later rows
    and tasks; each row is its own small transaction, so a retried task rewrites the
    same keys. A ``shard`` column (a hash of the key) lets readers split the table.
    """

    def __init__(self, connect, table: str, key_cols: Sequence[str], value_cols: Sequence[str],
                 shards: int):
        self.connect = connect
        self.table = table
        self.key_cols = list(key_cols)
        self.value_cols = list(value_cols)
        self.shards = shards
        self.sql = upsert_sql(table, self.key_cols, self.value_cols + ["shard"], connect)

    def _conn(self, shard: int):
        connect = _of_shard(self.connect, shard)
        key = (id(type(self)), getattr(connect, "path", id(connect)))
        conn = _OPEN.get(key)
        if conn is None:
            conn = connect()
            conn.isolation_level = None
            _OPEN[key] = conn
        return conn

    def shard_of(self, row) -> int:
        text = "\x00".join("" if row[c] is None else str(row[c]) for c in self.key_cols)
        return zlib.crc32(text.encode("utf-8")) % self.shards

    def __call__(self, row) -> None:
        shard = self.shard_of(row)
        values = [row[c] for c in self.key_cols + self.value_cols] + [shard]
        self._conn(shard).execute(self.sql, values)


def read_sharded(spark: SparkSession, connect, query: str, shards: int, schema: str,
                 batch_rows: int = 10_000) -> DataFrame:
    """Read a DB-API table in ``shards`` parallel tasks; ``query`` takes the shard as parameter.

    A task holds ``batch_rows`` rows at a time.
    """

    names = [f.split()[0] for f in schema.split(",")]

    def read(batches):
        for batch in batches:
            for shard in batch.column(0).to_pylist():
                conn = _of_shard(connect, shard)()
                try:
                    found = conn.execute(query, (shard,))
                    while rows := found.fetchmany(batch_rows):
                        yield pa.RecordBatch.from_pydict(
                            {n: list(c) for n, c in zip(names, zip(*rows))},
                            schema=_arrow_schema(schema),
                        )
                finally:
                    conn.close()

    ids = spark.range(0, shards, 1, numPartitions=shards)
    return ids.mapInArrow(read, schema)


def _arrow_schema(schema: str) -> pa.Schema:
    types = {"string": pa.string(), "bigint": pa.int64(), "int": pa.int32(), "double": pa.float64()}
    fields = []
    for f in schema.split(","):
        name, typ = f.split()
        fields.append(pa.field(name, types[typ]))
    return pa.schema(fields)
