"""Vector codes, the filter audit and the toxicity score against plain versions in Python.

All texts are made up for these tests.
"""

from __future__ import annotations

import hashlib
import itertools
import math
import os
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tally.llm import jobs
from tally.llm.filter_audit import COUNTS, _distinct, block_counts
from tally.llm.text_arrays import blocks
from tally.llm.toxicity import fit_toxicity, isotonic, toxicity_score
from tally.llm.vector_codes import exact_products

ODD = [None, "", " ", "\n", "A", "A a A", "Été ÀB 日本語 ☃ a|b", "x " * 3000, "Y" * 2_500_000, "w$ " * 400_000, " end"]
NAN = float("nan")


def write(spark, folder, name, rows, schema):
    spark.createDataFrame(rows, schema).repartition(3).write.parquet(f"{folder}/{name}.parquet")


@pytest.mark.parametrize("size", [10, 1 << 26, 1 << 29])
def test_products_are_exact(size):
    random = np.random.default_rng(1)
    a, b = random.integers(-size, size, (50, 8)), random.integers(-size, size, (9, 8))
    exact = a.astype(object) @ b.T.astype(object)
    assert (exact_products(a, b).astype(object) == exact).all()
    assert exact_products(a[:0], b).shape == (0, 9)


def plain_codes(rows):
    """The expected columns, worked out with Python's integers: ``vec_id -> (code, error, label_error, sha)``."""
    usable = lambda v: v is not None and all(x is not None and math.isfinite(x) for x in v)
    kept = {i: ([math.floor(4096 * x) for x in v], label) for i, v, label in sorted(rows, key=lambda r: r[0]) if usable(v)}
    cut = lambda v: [v[p * len(v) // 8 : (p + 1) * len(v) // 8] for p in range(8)]
    parts = {i: cut(v) for i, (v, _) in kept.items()}
    books = [[parts[i][p] for i in list(kept)[:16]] for p in range(8)]
    near = lambda v, book: min((sum((a - b) ** 2 for a, b in zip(v, e)), j) for j, e in enumerate(book))
    for _ in range(6):
        for p, book in enumerate(books):
            groups = defaultdict(list)
            for own in parts.values():
                groups[near(own[p], book)[1]].append(own[p])
            for j, members in groups.items():
                book[j] = [sum(c) // len(members) for c in zip(*members)]
    found = {i: [near(own[p], books[p]) for p in range(8)] for i, own in parts.items()}
    error = {i: sum(d for d, _ in f) for i, f in found.items()}
    per_label = Counter()
    for i, (_, label) in kept.items():
        per_label[label] += error[i]
    sha = hashlib.sha256(",".join(str(x) for book in books for e in book for x in e).encode()).hexdigest()
    return {i: ("".join(f"{j:02x}" for _, j in f), error[i], per_label[kept[i][1]], sha) for i, f in found.items()}


@pytest.mark.parametrize("count", [0, 5, 300])
def test_codes_equal_a_plain_version(spark, scratch, count):
    random = np.random.default_rng(2)
    rows = [(i * 7 - 50, random.normal(0, 0.3, 16).tolist(), int(i % 3) or None) for i in range(count)]
    rows += [(r[0] + 1, r[1], r[2]) for r in rows[:20]]  # equal vectors
    bad = [(900_001, None, 1), (900_002, [None] + [0.0] * 15, 1), (900_003, [NAN] * 16, 1),
           (-900_004, [float("inf")] * 16, None)]
    write(spark, scratch, "embeddings", rows + bad, "vec_id long, embedding array<double>, label int")
    got = {r["vec_id"]: tuple(r)[1:] for r in jobs.encode_embeddings(spark, scratch).collect()}
    assert got == plain_codes(rows)


def test_counts_match_regular_expressions():
    texts = pa.array(ODD, pa.large_string())
    for block in blocks(texts):
        for i, own in enumerate(block_counts(block)):
            text = texts[block.first + i].as_py() or ""
            words = re.findall(r"[^\x20\x09-\x0D]+", text)
            expected = [len(words), len(set(words)), len(re.findall("[A-Z]", text)), len(text), len(re.findall(r"[#$%&*|]", text))]
            assert own.tolist() == expected, dict(zip(COUNTS, own))


def test_words_with_equal_hashes_are_told_apart():
    data = np.frombuffer(b"ab cd ab ef ab", np.uint8)
    starts = np.array([0, 3, 6, 9, 12])
    owner = np.array([0, 0, 0, 1, 1])
    assert _distinct(data, starts, starts + 2, np.zeros(5, np.uint64), owner, 3).tolist() == [2, 2, 0]


def plain_audit(docs, labels):
    first, failed = {}, {}
    for i, text, _ in sorted(docs):
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        failed[i] = {letter for letter, fails in {
            "A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text), "D": bool(re.search(r"[#$%&*|]", text)),
            "E": text in first,
        }.items() if fails}
        first.setdefault(text, i)
    out, shapley = defaultdict(lambda: [0] * 6), Counter()
    for order in map("".join, itertools.permutations("ABCDE")):
        for i, _, lang in docs:
            gone = False
            for step, letter in enumerate(order, 1):
                row, fails = out[lang or "", order, step], letter in failed[i]
                here = fails and not gone
                for at, hit in enumerate([not fails and not gone, here, fails and gone, failed[i] == {letter},
                                          here and labels.get(i, (0, 0))[0] == 1, here and labels.get(i, (0, 0))[1] == 1]):
                    row[at] += hit
                shapley[lang or "", letter] += here
                gone = gone or fails
    return {key: (*row, shapley[key[0], key[1][key[2] - 1]]) for key, row in out.items()}


def test_audit_equals_a_plain_version(spark, scratch):
    random = np.random.default_rng(3)
    many = " ".join(f"w{i}" for i in range(250))
    pool = [None, "", many, many + " |", "AB " + many, "AB CD", "a " * 300, many.upper(), "short", "a$ " * 300]
    docs = [(int(i), pool[random.integers(len(pool))], [None, "", "en", "de"][random.integers(4)]) for i in range(120)]
    labels = {i: (int(random.integers(2)), int(random.integers(2))) for i in range(0, 120, 2)} | {1: (None, 1)}
    write(spark, scratch, "documents", [(i, t, lang, "x") for i, t, lang in docs], "doc_id long, text string, lang string, n string")
    write(spark, scratch, "labels", [(i, *v) for i, v in labels.items()], "doc_id long, quality int, toxic int")
    got = {tuple(r)[:3]: tuple(r)[3:] for r in jobs.audit_filters(spark, scratch).collect()}
    assert got == plain_audit(docs, labels)


def test_audit_of_empty_tables(spark, scratch):
    write(spark, scratch, "documents", [], "doc_id long, text string, lang string")
    write(spark, scratch, "labels", [], "doc_id long, quality int, toxic int")
    assert jobs.audit_filters(spark, scratch).collect() == []
    assert jobs.score_toxicity(spark, scratch).collect() == []


def test_toxicity_on_held_out_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    found = jobs.score_toxicity(spark, folder).filter("held_out").join(labels, "doc_id")
    right = found.groupBy("toxic").agg(F.avg((F.col("predicted") == F.col("toxic")).cast("int")), F.count("*"))
    shares = {r[0]: r[1] for r in right.collect()}
    assert shares[0] > 0.99 and shares[1] > 0.9


def test_toxicity_of_odd_texts(spark):
    texts = [f"plain text number {i} about nothing" for i in range(40)] + [f"you are such a nitwit {i}" for i in range(20)]
    model = fit_toxicity(texts, [0] * 40 + [1] * 20)
    rows = [(t,) for t in [*ODD, "what a N1tw1t!", "you nitwit", "about nothing much"]]
    got = [r[0] for r in spark.createDataFrame(rows, "text string").select(toxicity_score(spark, model, "text")).collect()]
    assert all(0 <= x <= 1 for x in got) and min(got[-3:-1]) > 0.5 > max(got[-1], got[0], got[1])
    for labels in ([], [1, 1], [0]):
        scores = fit_toxicity(["a"] * len(labels), labels).scores(pa.array(["b", None]))
        assert len(set(scores)) == 1 and 0 <= scores[0] <= 1


def test_isotonic_steps_rise():
    points, shares = isotonic(np.array([3.0, 1.0, 2.0, 4.0]), np.array([0.0, 0.0, 1.0, 1.0]))
    assert (np.diff(points) > 0).all() and (np.diff(shares) >= 0).all()
