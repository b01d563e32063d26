"""Word tokens, split the way ``String.split(" ")`` does on the JVM.

Splitting on the single space U+0020 keeps leading and inner empty tokens and drops the
trailing ones. Three cases follow from that rule:

* ``""``      gives one empty token ``[""]``
* ``"   "``   gives no token at all
* otherwise   ``split(rtrim(line), " ")``; ``rtrim`` strips only U+0020, so tabs and
  carriage returns stay inside the tokens.

A null line gives a null array, which ``explode`` turns into no rows.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def split_tokens(line: Column | str) -> Column:
    """``array<string>`` of the space-separated tokens of ``line``."""
    line = F.col(line) if isinstance(line, str) else line
    trimmed = F.rtrim(line)
    only_spaces = (F.length(trimmed) == 0) & (F.length(line) > 0)
    return F.when(only_spaces, F.array().cast("array<string>")).otherwise(
        F.split(trimmed, " ", -1)
    )
