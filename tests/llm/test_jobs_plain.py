"""Jobs over documents against plain versions in Python, with copies and empty texts among the rows.

All texts are made up for these tests, credentials included.
"""

from __future__ import annotations

import hashlib
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tally.llm import jobs, lines, mixing, samples
from tally.llm.secrets import RULES, Rule, find_secrets, trigram_index, written_spans
from tests.llm.test_operators import ODD, prose

SPACE = "\x20\x09\x0a\x0b\x0c\x0d"
WORD = re.compile(r"[^\x20\x09-\x0D]+")
SECRETS = [
    "é password = 'hunter22' and token:short then Api_Key=\"abc/def+1\"", "AKIA" + "Q7" * 12 + " " + "0a" * 15,
    "secret=a.b\ntoken=" + "f0" * 14, "PASSWD:123456 passwd:12345 AKIA123",
]


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def texts():
    """Texts by id: a third are copies of one text, a third null; lines recur in 9, 10 and 40 documents."""
    pick, own = np.random.default_rng(5), prose(31, 60, 30)
    shared = {f"Shared {n}": set(pick.choice(60, n, replace=False).tolist()) for n in (9, 10, 40)}
    own = ["\n".join([t, *[f" {s.upper()}\t" if i % 2 else s for s, ids in shared.items() if i in ids], "", t])
           for i, t in enumerate(own)]
    rows = [*own, *ODD, *SECRETS, *["copied line\nTwice\ntwice "] * 70, *[None] * 70, "naïve ☃ x y\r\nz"]
    return dict(zip(pick.permutation(3 * len(rows)).tolist(), rows))


@pytest.fixture(scope="module")
def folder(spark, texts, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("plain"))
    rows = [(i, t, [None, "b", "a", "a"][i % 4], "key") for i, t in texts.items()]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, row string")
    docs.repartition(5).write.parquet(f"{path}/documents.parquet")
    return path


def test_edited_texts(spark, texts, folder):
    order = sorted(texts, reverse=True)
    found = {r["doc_id"]: r for r in jobs.fingerprint_edits(spark, folder).collect()}
    assert sorted(found) == sorted(texts)
    for i, j in zip(order, order[1:] + order[:1]):
        own, following = texts[i] or "", texts[j] or ""
        half = len(own) // 2
        edited = own[: len(own) - half] + following[:half]
        assert (found[i]["n_chars"], found[i]["edited_sha256"]) == (len(own), sha(edited))
        assert (found[i]["near_edited"] == 1) or edited != own
        assert (found[i]["near_next"] == 1) or own != following
    prints = defaultdict(set)
    for i, r in found.items():
        prints[texts[i] or ""].add(r["fingerprint"])
    assert all(len(p) == 1 for p in prints.values())


@pytest.mark.parametrize("keys_per_shard", [50_000, 1])
def test_dropped_lines(spark, texts, folder, monkeypatch, keys_per_shard):
    monkeypatch.setattr(lines, "KEYS_PER_SHARD", keys_per_shard)
    key = lambda line: re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(SPACE))
    split = {i: (t or "").split("\n") for i, t in texts.items()}
    counts = Counter(k for own in split.values() for k in {key(x) for x in own})
    gone = {k for k, n in counts.items() if k and n >= 10}
    assert len(gone) > 3
    expected = set()
    for i, own in split.items():
        kept = [x for x in own if key(x) not in gone]
        expected.add((i, len(own), len(own) - len(kept), sha("\n".join(kept))))
    assert {tuple(r) for r in jobs.drop_repeated_lines(spark, folder).collect()} == expected


@pytest.mark.parametrize("per_range", [5000, 5])
def test_taken_words(spark, texts, folder, monkeypatch, per_range):
    monkeypatch.setattr(mixing, "DOCUMENTS_PER_RANGE", per_range)
    monkeypatch.setattr(mixing, "PARTS_PER_RANGE", 7)
    size, source = {i: len(WORD.findall(t or "")) for i, t in texts.items()}, {i: [None, "b", "a", "a"][i % 4] for i in texts}
    total = Counter()
    for i, n in size.items():
        total[source[i]] += n
    # Weights 5, 2, 1 for a, b and null; what exceeds three times a source goes to the others.
    weight, target, left = {"a": 5, "b": 2, None: 1}, {}, sum(total.values())
    while True:
        rate = left / sum(w for s, w in weight.items() if s not in target)
        full = {s: 3.0 * total[s] for s, w in weight.items() if s not in target and rate * w > 3 * total[s]}
        if not full:
            break
        target |= full
        left -= sum(full.values())
    target = {s: target.get(s, rate * w) for s, w in weight.items()}
    found = jobs.mix_documents(spark, folder).collect()
    assert sorted(r["doc_id"] for r in found) == sorted(texts)
    taken = Counter()
    for r in found:
        own = source[r["doc_id"]]
        assert (r["size"], r["source_size"]) == (size[r["doc_id"]], total[own])
        assert abs(r["target"] - target[own]) < 1e-6 * target[own] and r["taken"] <= 3 * r["size"]
        taken[own] += r["taken"]
    assert all(abs(taken[s] - target[s]) <= 1 for s in weight)
    assert sorted(map(tuple, found)) == sorted(map(tuple, jobs.mix_documents(spark, folder).collect()))


def test_better_documents_are_drawn_first(spark):
    rows = [(i, "a b c d", i % 2, None if i < 4 else float(i % 2)) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, odd int, quality double").withColumn("source", F.lit("s"))
    docs = docs.unionByName(spark.createDataFrame([(i, "x", 2, 1.0, "t") for i in range(800)], docs.schema))
    mixed = mixing.mixed_documents(docs, weights=(1, 3), quality="quality").groupBy("odd").count().collect()
    found = {r["odd"]: r["count"] for r in mixed}
    assert found[1] > 100 and found.get(0, 0) <= 4


def plain_secrets(text):
    kinds = {
        "assign": (r"""([Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]"""
                   r"""|[Aa][Pp][Ii]_?[Kk][Ee][Yy])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
        "access": (r"AKIA[A-Z0-9]+", 0, 20), "hex": (r"[0-9a-f]+", 0, 24),
    }
    found = [(m.start(), order, f"{kind}:{m.start()}:{m.end()}", kind)
             for order, (kind, (pattern, group, least)) in enumerate(kinds.items())
             for m in re.finditer(pattern, text) if len(m[group]) >= least]
    counts = Counter(x[3] for x in found)
    return *[counts[k] for k in kinds], sha(",".join(x[2] for x in sorted(found)))


def test_secrets(spark, texts, folder):
    found = {r["doc_id"]: tuple(r)[1:5] for r in jobs.scan_secrets(spark, folder).collect()}
    assert found == {i: plain_secrets(t or "") for i, t in texts.items()}
    assert sum(sum(r[:3]) for r in found.values()) >= 6


def test_a_stored_trigram_index_takes_new_rules_and_documents(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    first, second = docs.filter("doc_id % 2 = 0"), docs.filter("doc_id % 2 = 1")
    index = trigram_index(first, RULES[:2]).with_documents(second)
    rules = (*RULES, Rule("shared", r"Shared \d+"))
    spans = lambda found: {(r[0], r[1]) for r in found.select("doc_id", written_spans(F.col("secrets"))).collect()}
    assert spans(find_secrets(docs, rules, index=index)) == spans(find_secrets(docs, rules))
    assert index.for_rules(docs, RULES[:1]) is index


def test_samples_hold_the_lowest_draws_of_each_label(spark):
    labels = spark.range(5000).selectExpr("id as doc_id", "case when id < 30 then 'rare' when id < 4990 then 'common' end as l")
    docs = labels.select("doc_id", F.format_string("text %d", "doc_id").alias("text"))
    texts, found = samples.labelled_sample(docs, labels, "doc_id", "text", "l", 200)
    draws = labels.filter(~samples.held_out("doc_id") & F.col("l").isNotNull()).select("doc_id", "l", F.xxhash64("doc_id").alias("d"))
    expected = set()
    for label in ("rare", "common"):
        expected |= {(f"text {r[0]}", label) for r in draws.filter(F.col("l") == label).orderBy("d").limit(200).collect()}
    assert set(zip(texts, found)) == expected and len(texts) == len(expected)
    few, _ = samples.labelled_sample(docs, labels, "doc_id", "text", "l", 200, most_bytes=100)
    assert 0 < sum(map(len, few)) <= 200
