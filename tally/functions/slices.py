"""Even slices of an ordered sequence.

For ``n`` rows at 0-based positions ``pos`` cut into ``b`` slices,
``slice = ((pos + 1) * b - 1) div n``. Slices are contiguous, differ in size by at most
one and the larger ones come last: 9 rows in 2 slices give 4 then 5. Slice ``j`` holds
``floor((j + 1) * n / b) - floor(j * n / b)`` rows, a number that depends on ``n`` only.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str | int) -> Column:
    if isinstance(c, str):
        return F.col(c)
    if isinstance(c, int):
        return F.lit(c)
    return c


def _div(a: Column, b: Column) -> Column:
    """Exact integer division of non-negative longs (SQL ``div``)."""
    return F.call_function("div", a.cast("bigint"), b.cast("bigint"))


def even_slice(pos: Column | str, n: Column | str | int, b: Column | str | int) -> Column:
    """Slice index of a 0-based position among ``n`` rows cut into ``b`` slices."""
    pos, n, b = _col(pos), _col(n), _col(b)
    return _div((pos + 1) * b - 1, n)


def even_slice_size(j: Column | str, n: Column | str | int, b: Column | str | int) -> Column:
    """Number of rows that fall into slice ``j``."""
    j, n, b = _col(j), _col(n), _col(b)
    return _div((j + 1) * n, b) - _div(j * n, b)
