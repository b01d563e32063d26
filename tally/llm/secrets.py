"""Find credentials in texts, with a trigram index in front of the regular expressions.

Every match of a rule contains certain trigrams. An inverted index lists the texts in which each of them
occurs; intersecting its postings leaves few candidates, and only those are searched. A rule that needs no
trigram is searched for in all texts. All of it is DataFrame functions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, functions as F

from tally.llm.storage import saved
from tally.llm.trigrams import ANY, trigram_query


@dataclass(frozen=True)
class Rule:
    """Matches are taken from left to right without overlap; those whose ``group`` is short are dropped."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 0


BASE_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        least=6,
    ),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
)
MORE_RULES = (
    Rule("forge", r"gh[oprsu]_[A-Za-z0-9]{36,}"),
    Rule("chat", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+"),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
)
RULES = BASE_RULES + MORE_RULES


def _wanted(rules) -> frozenset[str]:
    return frozenset(t for r in rules for need in trigram_query(r.pattern) for t in need)


def _row(text: str, doc_id: str) -> Column:
    return F.xxhash64(text, doc_id)  # copies of a text are dealt out by their ids


@dataclass(frozen=True)
class TrigramIndex:
    """``postings`` are ``row, trigram``: the texts in which each of the ``trigrams`` occurs, case folded.

    The postings are stored, so more rules can query them. Only trigrams that no earlier rule needed are looked
    for in the texts.
    """

    postings: DataFrame
    trigrams: frozenset[str]

    @classmethod
    def of(cls, docs: DataFrame, trigrams: frozenset[str], text: str = "text", doc_id: str = "doc_id") -> TrigramIndex:
        lower = docs.select(_row(text, doc_id).alias("row"), F.lower(text).alias("lower"))
        held = F.filter(
            F.array(*map(F.lit, sorted(trigrams))).cast("array<string>"), lambda t: F.contains(F.col("lower"), t)
        )
        return cls(saved(lower.select("row", F.explode(held).alias("trigram")), "trigrams"), trigrams)

    def for_rules(self, docs: DataFrame, rules, text: str = "text", doc_id: str = "doc_id") -> TrigramIndex:
        """The index with all trigrams that these rules need, of the documents it was made of."""
        missing = _wanted(rules) - self.trigrams
        if not missing:
            return self
        more = TrigramIndex.of(docs, missing, text, doc_id)
        return TrigramIndex(self.postings.unionByName(more.postings), self.trigrams | missing)

    def with_documents(self, docs: DataFrame, text: str = "text", doc_id: str = "doc_id") -> TrigramIndex:
        """The index with more documents in it."""
        more = TrigramIndex.of(docs, self.trigrams, text, doc_id)
        return TrigramIndex(self.postings.unionByName(more.postings), self.trigrams)


def trigram_index(docs: DataFrame, rules=RULES, text: str = "text", doc_id: str = "doc_id") -> TrigramIndex:
    """An index of the documents for these rules."""
    return TrigramIndex.of(docs, _wanted(rules), text, doc_id)


def candidates(index: TrigramIndex, rules=RULES) -> DataFrame:
    """``row, kinds``: the rules that may match each text, by intersection of the postings."""

    def holds(rule: Rule) -> Column:
        enough = F.lit(False)
        for need in sorted(map(sorted, trigram_query(rule.pattern))):
            enough |= F.size(F.array_except(F.array(*map(F.lit, need)), F.col("held"))) == 0
        return enough

    indexed = [r for r in rules if trigram_query(r.pattern) != ANY]
    kinds = F.array_compact(F.array(*[F.when(holds(r), F.lit(r.kind)) for r in indexed]).cast("array<string>"))
    return (
        index.postings.groupBy("row").agg(F.collect_set("trigram").alias("held"))
        .select("row", kinds.alias("kinds"))
        .filter(F.size("kinds") > 0)
    )


def _spans(text: Column, rule: Rule, order: int) -> Column:
    """An array of ``start, order, end, kind`` of a rule's matches, in code points, the end exclusive."""
    pattern = F.lit(rule.pattern)
    matches = F.regexp_extract_all(text, pattern, F.lit(0))
    parts = F.regexp_extract_all(text, pattern, F.lit(rule.group))
    gaps = F.split(text, rule.pattern, -1)
    sizes = F.zip_with(
        matches, parts, lambda m, p: F.struct(F.length(m).alias("size"), F.length(p).alias("part"))
    )
    steps = F.zip_with(
        sizes, F.slice(gaps, 1, F.size(matches)),
        lambda s, gap: F.struct(F.length(gap).alias("gap"), s["size"].alias("size"), s["part"].alias("part")),
    )
    start = F.struct(F.lit(0).alias("at"), F.array().cast(
        "array<struct<start: int, order: int, end: int, kind: string>>").alias("found"))

    def step(done: Column, x: Column) -> Column:
        begin = done["at"] + x["gap"]
        end = begin + x["size"]
        span = F.struct(begin.alias("start"), F.lit(order).alias("order"), end.alias("end"),
                        F.lit(rule.kind).alias("kind"))
        found = F.when(x["part"] >= rule.least, F.concat(done["found"], F.array(span)))
        return F.struct(end.alias("at"), found.otherwise(done["found"]).alias("found"))

    return F.aggregate(steps, start, step, lambda done: done["found"])


def find_secrets(
    docs: DataFrame, rules=RULES, text: str = "text", doc_id: str = "doc_id", index: TrigramIndex | None = None
) -> DataFrame:
    """Add ``secrets`` to documents: the spans of all rules, by start and then in the rules' order.

    A span has ``start``, ``order`` (of its rule), ``end`` and ``kind``. A null or empty text has none. An
    ``index`` of these documents saves looking for trigrams that it knows already.
    """
    index = index.for_rules(docs, rules, text, doc_id) if index else trigram_index(docs, rules, text, doc_id)
    likely = candidates(index, rules).withColumnsRenamed({"row": "__row", "kinds": "__kinds"})
    none = F.array().cast("array<struct<start: int, order: int, end: int, kind: string>>")
    found = []
    for order, rule in enumerate(rules):
        may = F.col(text).rlike(rule.pattern)
        if trigram_query(rule.pattern) != ANY:
            may = F.array_contains("__kinds", rule.kind) & may
        found.append(F.when(may, _spans(F.col(text), rule, order)).otherwise(none))
    columns = [docs[c] for c in docs.columns if c != "secrets"]
    return docs.join(likely, F.xxhash64(docs[text], docs[doc_id]) == likely["__row"], "left").select(
        *columns, F.array_sort(F.concat(*found)).alias("secrets")
    )


def written_spans(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
