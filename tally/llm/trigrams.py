"""Boolean trigram queries: what a text must contain for a regular expression to match it."""

from __future__ import annotations

from itertools import product
from re import _constants as ops, _parser as parser  # the tree of a pattern has no public name

MOST_STRINGS = 64

# A query is a set of alternatives, each the trigrams that it needs. No needs at all: any text may match.
Query = frozenset[frozenset[str]]
ANY: Query = frozenset([frozenset()])


def _simplified(query) -> Query:
    """Without alternatives that need more than another one does."""
    query = frozenset(query)
    return frozenset(a for a in query if not any(b < a for b in query))


def _both(a: Query, b: Query) -> Query:
    if len(a) * len(b) > MOST_STRINGS:
        return min(a, b, key=len) if ANY not in (a, b) else (b if a == ANY else a)
    return _simplified(x | y for x, y in product(a, b))


def _contains(strings: set[str]) -> Query:
    return _simplified(frozenset(s[i : i + 3] for i in range(len(s) - 2)) for s in strings)


def _strings(node) -> set[str] | None:
    """All strings that a part of a pattern matches, in lower case, or None if they are many."""
    kind, value = node
    if kind is ops.LITERAL:
        return {chr(value).lower()}
    if kind is ops.IN and all(k is ops.LITERAL for k, _ in value):
        return {chr(v).lower() for _, v in value}
    if kind is ops.SUBPATTERN:
        return _sequence_strings(value[-1])
    if kind is ops.BRANCH:
        found = [_sequence_strings(x) for x in value[1]]
        return None if None in found else set().union(*found)
    if kind in (ops.MAX_REPEAT, ops.MIN_REPEAT) and value[1] <= 3:
        once = _sequence_strings(value[2])
        if once is not None and len(once) ** value[1] <= MOST_STRINGS:
            return {"".join(x) for n in range(value[0], value[1] + 1) for x in product(once, repeat=n)}
    return None


def _sequence_strings(nodes) -> set[str] | None:
    out = {""}
    for node in nodes:
        own = _strings(node)
        if own is None or len(out) * len(own) > MOST_STRINGS:
            return None
        out = {a + b for a, b in product(out, own)}
    return out


def _needs(nodes) -> Query:
    query, run = ANY, {""}
    for node in nodes:
        own = _strings(node)
        if own is not None and len(run) * len(own) <= MOST_STRINGS:
            run = {a + b for a, b in product(run, own)}
            continue
        query, run = _both(query, _contains(run)), {""}
        kind, value = node
        if own is not None:
            run = own
        elif kind is ops.SUBPATTERN:
            query = _both(query, _needs(value[-1]))
        elif kind is ops.BRANCH:
            query = _both(query, _simplified(a for x in value[1] for a in _needs(x)))
        elif kind in (ops.MAX_REPEAT, ops.MIN_REPEAT) and value[0] > 0:
            query = _both(query, _needs(value[2]))
    return _both(query, _contains(run))


def trigram_query(pattern: str) -> Query:
    """The lower-case trigrams that every match of ``pattern`` contains, as alternatives of sets."""
    return _needs(parser.parse(pattern))
