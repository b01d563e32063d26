"""Short codes for vectors: each part of a vector is replaced by the index of the nearest codebook entry.

Components become integers first, and every distance and mean is computed exactly. Codes and codebooks are
therefore the same in every run, however Spark deals out the rows or repeats tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from tally.llm.storage import saved

PARTS = 8
ENTRIES = 16
ROUNDS = 6
SCALE = 4096
LARGEST = 1 << 17  # components from here on could make a distance exceed 64 bits


def _limbs(values: np.ndarray, bits: int) -> Iterator[np.ndarray]:
    """Floats that add up to the integers when the i-th is multiplied by ``2**(bits * i)``."""
    while values.size and np.abs(values).max() > 1 << bits:
        yield (values & ((1 << bits) - 1)).astype(float)
        values = values >> bits
    yield values.astype(float)


def exact_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``a @ b.T`` of 64-bit integers, exact wherever the result fits 64 bits.

    The integers are cut into limbs so short that float64 matrix products stay below 2**53.
    """
    bits = (53 - a.shape[1].bit_length()) // 2
    total = np.zeros((len(a), len(b)), np.int64)
    for i, x in enumerate(_limbs(a, bits)):
        for j, y in enumerate(_limbs(b, bits)):
            if bits * (i + j) < 64:
                total += (x @ y.T).astype(np.int64) << (bits * (i + j))
    return total


def nearest_entries(vectors: np.ndarray, codebooks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each vector and part: the nearest entry, the first of equally near ones, and its squared distance."""
    which, error = [], []
    for part, entries in zip(np.split(vectors, len(codebooks), axis=1), codebooks):
        squares = (part * part).sum(1)[:, None] + (entries * entries).sum(1)
        distances = squares - 2 * exact_products(part, entries)
        which.append(distances.argmin(1))
        error.append(distances.min(1))
    return np.stack(which, 1), np.stack(error, 1)


def _rows(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().astype(np.int64).reshape(len(column), -1)


def whole_vectors(df: DataFrame, vector: str, scale: int = SCALE) -> DataFrame:
    """Turn each component x into floor(scale * x). Vectors that are null or have a component that is null,
    not finite or of a size of ``LARGEST * SCALE / scale`` or more are left out."""
    limit = LARGEST * SCALE / scale
    usable = F.forall(vector, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < limit), F.lit(False)))
    whole = F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("int"))
    return df.where(F.col(vector).isNotNull() & usable).withColumn(vector, whole)


def fit_codebooks(vectors: DataFrame, vec_id: str, vector: str, parts: int = PARTS, entries: int = ENTRIES,
                  rounds: int = ROUNDS) -> np.ndarray:
    """Codebooks (part, entry, position) for vectors of integers, by ``rounds`` of k-means.

    They start as the vectors with the smallest ids, fewer if the table has fewer, and none if it is empty.
    An entry that no vector is nearest to stays. In each round a task returns one sum per entry, and only
    the sums of all tasks together reach the driver. All vectors must have one length, a multiple of ``parts``.
    """
    first = vectors.select(vec_id, vector).orderBy(vec_id, vector).limit(entries).collect()
    if not first:
        return np.zeros((parts, 0, 0), np.int64)
    start = np.array([r[1] for r in first], np.int64)
    if start.shape[1] % parts or not start.shape[1]:
        raise ValueError(f"vectors of {start.shape[1]} components have no {parts} equal parts")
    books = np.stack(np.split(start, parts, axis=1))
    for _ in range(rounds):
        def sums(batches: Iterator[pa.RecordBatch], books: np.ndarray = books) -> Iterator[pa.RecordBatch]:
            total = np.zeros((*books.shape[:2], books.shape[2] + 1), np.int64)  # the last is the count
            for batch in batches:
                rows = _rows(batch.column(0))
                which, _ = nearest_entries(rows, books)
                for p, part in enumerate(np.split(rows, len(books), axis=1)):
                    np.add.at(total[p], which[:, p], np.column_stack([part, np.ones(len(part), np.int64)]))
            at = np.flatnonzero(total)
            yield pa.record_batch([pa.array(at), pa.array(total.ravel()[at])], ["place", "total"])

        found = vectors.select(vector).mapInArrow(sums, "place bigint, total bigint")
        found = found.groupBy("place").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total")).collect()
        total = np.zeros(books.size + books.shape[0] * books.shape[1], object)
        for row in found:
            total[row["place"]] = int(row["total"])
        total = total.reshape(*books.shape[:2], -1)
        used = total[..., -1] > 0
        books = books.copy()
        books[used] = total[used][:, :-1] // total[used][:, -1:]
    return books


def vector_code(vector: Column | str, codebooks: np.ndarray) -> Column:
    """A struct of the ``code``, two hex digits per part, and the ``error``, the sum of squared distances."""

    @F.arrow_udf("code string, error bigint")
    def encode(column: pa.Array) -> pa.Array:
        if not len(column):
            return pa.array([], pa.struct([("code", pa.string()), ("error", pa.int64())]))
        which, error = nearest_entries(_rows(column), codebooks)
        codes = [row.tobytes().hex() for row in which.astype(np.uint8)]
        return pa.StructArray.from_arrays([pa.array(codes), pa.array(error.sum(1))], ["code", "error"])

    return encode(vector)


def codebooks_sha256(codebooks: np.ndarray) -> str:
    """SHA-256 of all components, written in decimal by part, entry and position with commas between."""
    return hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()


def compress_vectors(df: DataFrame, vec_id: str, vector: str) -> tuple[DataFrame, np.ndarray]:
    """The usable rows with a column ``vector_code`` in place of the vector, and the codebooks.

    Other columns stay; repeated rows are coded alike and all count in the codebooks.
    """
    whole = saved(whole_vectors(df, vector), "whole_vectors")
    codebooks = fit_codebooks(whole, vec_id, vector)
    others = [c for c in whole.columns if c not in (vector, "vector_code")]
    return whole.select(*others, vector_code(vector, codebooks).alias("vector_code")), codebooks
