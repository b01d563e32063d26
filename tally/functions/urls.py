"""Fields of a log line such as ``http://guest@dataops.learnhub.example:80/vidra``.

* item:   the text after the last ``/``, untrimmed (query, fragment, ``\\r`` stay in it)
* prefix: the text before the last ``/``
* host:   the part of the prefix after a scheme (a letter, then letters, digits or ``+.-``,
          then ``://``) and an optional ``user@``, up to ``/``, ``?``, ``#`` or ``:``
* group:  the host up to its first ``.``

Case is kept everywhere. A line is invalid when it is null (``null``), has no ``/``
(``no_slash``) or yields no host or an empty one (``no_host``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Scheme, optional user info, then the host as capture group 1.
HOST_PATTERN = r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)"

REASON_NULL = "null"
REASON_NO_SLASH = "no_slash"
REASON_NO_HOST = "no_host"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def url_item(line: Column | str) -> Column:
    """Text after the last ``/``; the whole line when it has none."""
    return F.substring_index(_col(line), "/", -1)


def url_prefix(line: Column | str) -> Column:
    """Text before the last ``/``; null when the line has none."""
    line = _col(line)
    cut = F.char_length(line) - F.char_length(url_item(line)) - 1
    return F.when(F.instr(line, "/") > 0, F.left(line, cut))


def url_host(prefix: Column | str) -> Column:
    """Host of a prefix; ``''`` when the prefix has no scheme and host."""
    return F.regexp_extract(_col(prefix), HOST_PATTERN, 1)


def url_group(host: Column | str) -> Column:
    """First label of a host."""
    return F.substring_index(_col(host), ".", 1)


def invalid_reason(line: Column | str, host: Column | str) -> Column:
    """``null``/``no_slash``/``no_host`` for an invalid line, null for a valid one."""
    line, host = _col(line), _col(host)
    return (
        F.when(line.isNull(), F.lit(REASON_NULL))
        .when(F.instr(line, "/") == 0, F.lit(REASON_NO_SLASH))
        .when(F.coalesce(host, F.lit("")) == "", F.lit(REASON_NO_HOST))
    )


def decoded_item(line: Column | str) -> Column:
    """The item of a line without query string and fragment, percent-decoded once; ``+`` stays.

    An item with a ``%`` that no two hex digits follow, or whose bytes are not UTF-8, stays as written.
    """
    written = url_item(F.regexp_extract(_col(line), r"^[^?#]*", 0))
    decoded = F.try_url_decode(F.replace(written, F.lit("+"), F.lit("%2B")))
    # Bytes that are not UTF-8 decode to U+FFFD; the item may also have that character itself.
    own = F.regexp_count(written, F.lit("\\ufffd|(?i:%ef%bf%bd)"))
    whole = F.regexp_count(decoded, F.lit("\\ufffd")) == own
    broken = written.rlike("%(?![0-9A-Fa-f]{2})")
    return F.when(~broken & whole, decoded).otherwise(written)


def host_spelling(line: Column | str) -> Column:
    """The host of a line as written, with user info and port."""
    return F.regexp_extract(_col(line), r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1)
