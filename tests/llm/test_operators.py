"""Every operator against a brute-force version, on small rows with odd ones among them.

All texts are made up for these tests, credentials included.
"""

from __future__ import annotations

import itertools
import os
import re
import zlib
from collections import Counter

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tally.llm import jobs, mixing, near_duplicates as near
from tally.llm.components import component_labels
from tally.llm.fingerprints import fingerprint, fingerprint_texts, likeness
from tally.llm.language import fit_languages, identify_language
from tally.llm.lines import CuckooFilter, drop_frequent_lines, line_index
from tally.llm.neighbours import with_following
from tally.llm.packing import assign, default_vocabulary, pack, token_pieces
from tally.llm.quality import fit_quality, quality_score
from tally.llm.secrets import RULES, find_secrets, written_spans
from tally.llm.text_arrays import blocks, shingles, words
from tally.llm.token_counts import SPACE, PieceCounter, default_vocabulary as pieces_file, read_vocabulary
from tally.llm.trigrams import ANY, trigram_query
from tally.llm.vector_search import MTree, _Page, quantised, top_inner_products

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, node string, label string"
ODD = [None, "", " ", "\n", "a", "A b", "x " * 3000, "y" * 3000, "a\n\nA \n\tb", "été 日本語 ☃   z", "a"]


def table(spark, texts, sources=None):
    """Documents with clashing column names, a repeated row and a null id."""
    rows = [(i, t, "en", (sources or [None])[i % len(sources or [0])], 0, "n", "l") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def odd_table(spark):
    docs = table(spark, ODD, ["s", None])
    extra = [(3, "\n", "en", None, 0, "n", "l"), (None, "no id", None, None, None, None, None)]
    return docs.unionByName(spark.createDataFrame(extra, SCHEMA))


def prose(seed, count, length=60):
    pick = np.random.default_rng(seed)
    names = [f"{a}{b}" for a in "bcdfglmnprst" for b in ("a", "eno", "iru", "olm", "ust")]
    return [" ".join(pick.choice(names, length)) for _ in range(count)]


OPERATORS = {
    "fingerprint": lambda spark, d: d.select("doc_id", fingerprint("text")),
    "following": lambda spark, d: with_following(d, "doc_id", ["text"]),
    "lines": lambda spark, d: drop_frequent_lines(d, line_index(d, min_documents=2)),
    "pack": lambda spark, d: pack(token_pieces(d, default_vocabulary())),
    "mix": lambda spark, d: mixing.with_taken(
        mixing.with_draws(d, "doc_id", "text", "source"),
        mixing.source_cuts(mixing.with_draws(d, "doc_id", "text", "source"))),
    "mixed": lambda spark, d: mixing.mixed_documents(d),
    "secrets": lambda spark, d: find_secrets(d),
    "near": lambda spark, d: near.near_duplicates(d),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_odd_rows_and_empty_tables(spark, name):
    docs = odd_table(spark)
    found = OPERATORS[name](spark, docs).collect()
    if name == "pack":
        assert sum(r["start"] == 0 for r in found) == docs.count()
    elif name != "mixed":
        assert len(found) == docs.count()
    assert OPERATORS[name](spark, docs.limit(0)).collect() == []


def test_words_and_shingles_match_a_regular_expression():
    pattern = re.compile(r"[^\x20\x09-\x0D]+")
    texts = pa.array([*ODD, "long " * 300_000, "w" * 2_500_000])
    for size in (1, 2, 5):
        for block in blocks(texts):
            found, bounds = shingles(words(block), size)
            for i in range(len(block)):
                own = pattern.findall((texts[block.first + i].as_py() or "").lower())
                runs = [tuple(own[j : j + size]) for j in range(len(own) - size + 1)] or [tuple(own)] * bool(own)
                hashes = found[bounds[i] : bounds[i + 1]]
                assert len(hashes) == len(runs)
                assert len(set(hashes.tolist())) == len(set(runs))


def test_fingerprints_estimate_generalised_jaccard(spark):
    a, b = prose(1, 1, 3000)[0].split(), prose(2, 1, 3000)[0].split()
    texts = [" ".join(a), " ".join(a[:2000] + b[:1000]), " ".join(a[:1000] * 3), " ".join(b)]
    bags = [Counter(t.split()) for t in texts]
    prints = [np.frombuffer(bytes.fromhex(x), ">u2") for x in fingerprint_texts(pa.array(texts), 1, 2048)]
    for i, j in itertools.combinations(range(4), 2):
        exact = sum((bags[i] & bags[j]).values()) / sum((bags[i] | bags[j]).values())
        assert abs(np.mean(prints[i] == prints[j]) - exact) < 0.06
    row = spark.createDataFrame([("", " ", "a b")], "a string, b string, c string").select(
        *[fingerprint(c).alias(c) for c in "abc"]).select(likeness("a", "b"), likeness("a", "c")).first()
    assert tuple(row) == (1.0, 0.0)


def test_following_rows_wrap_around(spark):
    ids = [3, 900, 17, 4, 5, 100_000, -6]
    docs = spark.createDataFrame([(i, f"t{i}") for i in ids], "doc_id long, text string").repartition(5)
    order = sorted(ids, reverse=True)
    expected = {i: f"t{j}" for i, j in zip(order, order[1:] + order[:1])}
    assert {r["doc_id"]: r["next_text"] for r in with_following(docs, "doc_id", ["text"]).collect()} == expected


def test_cuckoo_filter_takes_and_gives_back_keys():
    keys = np.arange(1, 20_001, dtype=np.int64) * 7919
    own = CuckooFilter.for_keys(len(keys))
    assert own.add(keys) and own.contains(keys).all()
    own.remove(keys[:10_000])
    assert own.contains(keys[10_000:]).all() and own.contains(keys[:10_000]).mean() < 0.01
    assert CuckooFilter.from_bytes(own.to_bytes()).contains(keys[10_000:]).all()


def test_removing_documents_undoes_adding_them(spark):
    first = table(spark, ["Same line\nown 1", " same LINE \nown 2", "own 3"])
    second = table(spark, ["same line\nown 1", "own 1", "own 3\nown 3"])
    base = line_index(first, min_documents=3)
    both = base.add(second)
    kept = {r["text"] for r in drop_frequent_lines(first, both).collect()}
    assert kept == {"own 2", "own 3", ""}
    again = both.remove(second)
    counts = lambda index: {tuple(r) for r in index.counts.collect()}
    assert counts(again) == counts(base)
    assert {r["text"] for r in drop_frequent_lines(first, again).collect()} == {
        "Same line\nown 1", " same LINE \nown 2", "own 3"}


@pytest.mark.parametrize("ordinary", [False, True])
def test_packed_pieces_hold_the_tokenizers_ids(spark, ordinary):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = ordinary
    texts = [*ODD, *prose(3, 40, 900), "it's  \n\n we'll  go \t now", "naïve — dash … <|endoftext|>",
             "<|endoftext|>", "a  <|endoftext|>  b <|endoftext|><|endoftext|>\n c <|endoftext"]
    special = {"special_tokens": None} if ordinary else {}
    found = pack(token_pieces(table(spark, texts), default_vocabulary(), **special)).toPandas()
    for i, own in found.groupby("doc_id"):
        ids = np.array(tokenizer.encode(texts[i] or "", add_special_tokens=False).ids + [0], "<u4")
        assert own["length"].sum() == len(ids)
        for r in own.itertuples():
            assert r.ids_crc32 == zlib.crc32(ids[r.start : r.start + r.length].tobytes())
    for _, own in found.sort_values("offset").groupby("sequence_id"):
        assert own["offset"].tolist() == [0, *own["length"].cumsum()[:-1]] and own["length"].sum() <= 1024


def test_packing_leaves_little_padding_and_balances_cost():
    lengths = np.sort(np.random.default_rng(0).integers(1, 1024, 20_000))[::-1]
    sequence, offset = assign(lengths, 1024, 1 / 1024)
    assert (offset + lengths <= 1024).all()
    assert lengths.sum() / (1024 * (sequence.max() + 1)) > 0.97


def test_quality_on_held_out_texts(spark):
    good = prose(4, 120)
    bad = [" ".join(w + "$$" for w in t.split()) for t in prose(5, 60)]
    bad += [" ".join([t.split()[0]] * 60) for t in prose(6, 60)]  # one word again and again
    model = fit_quality(good[:80] + bad[:40] + bad[60:100], [1] * 80 + [0] * 80)
    assert (model.scores(pa.array(good[80:])) >= 0.7).mean() > 0.9
    assert (model.scores(pa.array(bad[40:60] + bad[100:])) < 0.7).mean() > 0.9
    scores = [r[0] for r in odd_table(spark).select(quality_score(spark, model, "text")).collect()]
    assert all(0 <= s <= 1 for s in scores)


def test_languages_on_unseen_texts_and_rejection(spark):
    kinds = {"aa": prose(7, 60), "bb": [t.translate(str.maketrans("aeiou", "öäyåø")) for t in prose(8, 60)]}
    texts = [t for own in kinds.values() for t in own[:40]]
    model = fit_languages(texts, ["aa"] * 40 + ["bb"] * 40)
    noise = np.random.default_rng(1).choice(list("qxzjkvw"), (5, 200))
    tests = [t for own in kinds.values() for t in own[40:]] + ["".join(x) for x in noise] + [None, "12 !"]
    found = table(spark, tests).select(identify_language(spark, model, "text").alias("x")).select("x.*").collect()
    assert [r["lang"] for r in found[:40]] == ["aa"] * 20 + ["bb"] * 20
    assert [r["accepted"] for r in found] == [True] * 40 + [False] * 5 + [True, False]
    assert [r["lang"] for r in found[-2:]] == ["und", "und"]


def test_no_set_of_words_is_more_than_certain():
    model = fit_languages(["abab abba baab", "cdcd dccd"], ["x", "y"], order=3)
    for start in ("", "a", "ab", "zz"):
        texts = [start + c for c in "abcdefghijklmnopqrstuvwxyz"]
        entropies, sizes, _ = model.cross_entropies(pa.array(texts))
        total = np.exp(-entropies * sizes[:, None]).sum(axis=0)
        assert (total > 0).all() and (total < 1).all()


def test_token_counts_match_the_tokenizers_library():
    from tokenizers import Tokenizer, models, pre_tokenizers

    own = read_vocabulary(pieces_file())
    full = [("<unk>", 0.0)] + [(f"<0x{i:02X}>", 0.0) for i in range(256)] + own
    tokenizer = Tokenizer(models.Unigram(full, 0, True))
    tokenizer.pre_tokenizer = pre_tokenizers.Metaspace(replacement=SPACE, prepend_scheme="first", split=True)
    counter = PieceCounter(own)
    for text in [*ODD, *prose(9, 50), "The quick brown fox, isn't it?", f"a{SPACE}b", "☃☃ é"]:
        assert counter.tokens(text) == len(tokenizer.encode(text or "").ids)


def test_search_equals_brute_force(spark):
    pick = np.random.default_rng(2)
    vectors = pick.normal(size=(400, 8)).round(1)
    vectors[100:250] = vectors[100]  # a very common vector: all ties
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    rows += [(400, None), (401, [None] * 8), (402, [float("nan")] * 8), (403, [float("inf")] * 8)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = top_inner_products(df, df.filter("vec_id % 20 = 0"), 7, fan=4, page_vectors=16).collect()
    whole = np.floor(64 * vectors).astype(int)
    expected = set()
    for q in range(0, 400, 20):
        order = sorted((-int(s), i) for i, s in enumerate(whole @ whole[q]) if i != q)[:7]
        expected |= {(q, r + 1, i, -s) for r, (s, i) in enumerate(order)}
    assert {tuple(r) for r in found} == expected
    assert top_inner_products(df.limit(0), df, 7).count() == 0
    assert top_inner_products(df.filter("vec_id < 3"), df.filter("vec_id < 3"), 7).count() == 6


def test_search_leaves_out_what_stored_distances_exclude(spark):
    pick = np.random.default_rng(4)
    vectors = np.repeat(pick.normal(0, 1, (40, 8)), 50, axis=0) + pick.normal(0, 0.01, (2000, 8))
    vectors /= np.linalg.norm(vectors, axis=1)[:, None]
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    tree = MTree.build(quantised(rows, "vec_id", "embedding", 1024), fan=8, page_vectors=20)
    assert len(tree.levels) > 2
    asked = quantised(rows.filter("vec_id % 20 = 0"), "vec_id", "embedding", 1024).withColumnRenamed("vec_id", "id")
    pages = sum(level.filter("radius < 0").select("node", "page").distinct().count() for level in tree.levels)
    best = tree.search(asked, 5).groupBy(F.col("query_id").alias("id")).agg(F.min("score").alias("least"))
    ways = tree.descend(asked.join(best, "id"), 5, nearest=False)
    assert sum(way.filter("visits").count() for way in ways) < 0.3 * pages * 100


def test_pages_compute_no_distance_that_bounds_exclude():
    vectors = np.array([[x, 0] for x in range(100)])
    page = _Page(np.arange(100), vectors, np.arange(100.0), np.full(100, -1.0), np.ones(100, int), np.ones(100, int))
    asks = pd.DataFrame({"id": [-1], "vector": [np.array([3, 0]).tobytes()], "distance": [50.0], "least": [4900]})
    found = page.visited(asks, 3, False, 99.0, 0.0)
    assert page.computed < 100 and len(found) <= 3


def test_every_match_has_the_trigrams_of_its_rule():
    samples = {
        "assign": ["PassWD = 'abcdef'", "api_key:abcdefg", "apikey=\"123456"], "access": ["AKIA" + "A1" * 8],
        "hex": ["0f" * 12], "forge": ["ghp_" + "a" * 36], "chat": ["xoxb-1234567890"],
        "web_token": ["eyJabcdefgh.eyJabcdefgh.x"], "private_key": ["-----BEGIN RSA PRIVATE KEY-----"],
    }
    for rule in RULES:
        for text in samples[rule.kind]:
            assert re.search(rule.pattern, text)
            assert any(all(t in text.lower() for t in need) for need in trigram_query(rule.pattern))
    assert trigram_query("[0-9a-f]{24,}") == ANY


def test_secret_spans(spark):
    texts = ["é token=token:abcdef", "key secret: 'abcdef' password=12345 0" + "a1" * 12, "xAKIA" + "Q" * 16, None]
    found = find_secrets(table(spark, texts)).select("doc_id", written_spans(F.col("secrets")).alias("s"))
    assert {r["doc_id"]: r["s"] for r in found.collect()} == {
        0: "", 1: "assign:4:19,hex:36:61", 2: "access:1:21", 3: ""}


def test_mix_meets_its_targets(spark):
    texts = [t for n in (5, 30, 80) for t in prose(n, 20, n)]
    docs = table(spark, texts).withColumn("source", F.expr("case when doc_id < 20 then 'a' when doc_id < 40 then 'b' end"))
    draws = mixing.with_draws(docs, "doc_id", "text", "source")
    taken = mixing.with_taken(draws, mixing.source_cuts(draws)).toPandas()
    own = taken.fillna({"source": "-"}).groupby("source")
    # 2300 words at 5 : 2 : 1; the first source stops at three times its 100.
    assert own["target"].first().round(2).to_dict() == {"a": 300.0, "b": 1333.33, "-": 666.67}
    assert (own["taken"].sum() - own["target"].first()).abs().max() <= 1
    assert (taken["taken"] <= 3 * taken["mix_size"]).all()
    mixed = mixing.mixed_documents(docs).toPandas().fillna({"source": "-"})
    assert mixed.groupby("source")["text"].apply(lambda x: x.str.split().str.len().sum()).to_dict() == (
        own["taken"].sum().to_dict())


def exact_groups(texts, size, parts):
    sets = []
    for t in texts:
        w = (t or "").lower().split()
        sets.append({tuple(w[i : i + size]) for i in range(len(w) - size + 1)} or ({tuple(w)} if w else set()))
    label = list(range(len(texts)))
    for i, j in itertools.combinations(range(len(texts)), 2):
        both = len(sets[i] & sets[j])
        if sets[i] and 100 * both >= parts * len(sets[i] | sets[j]) and label[i] != label[j]:
            low, high = sorted((label[i], label[j]))
            label = [low if x == high else x for x in label]
    return label


@pytest.mark.parametrize("page_sets, crowd", [(256, 200), (4, 200), (256, 0), (4, 1)])
def test_near_duplicates_equal_brute_force(spark, monkeypatch, page_sets, crowd):
    monkeypatch.setattr(near, "PAGE_SETS", page_sets)
    monkeypatch.setattr(near, "CROWD", crowd)
    pick, texts = np.random.default_rng(3), prose(10, 12, 80)
    for k in range(90):  # one text with ever more words changed, so that similarities lie around 0.8
        own = texts[k % 3].split()
        for i in pick.choice(80, k // 9, replace=False):
            own[i] = f"new{k}"
        texts.append(" ".join(own))
    texts += [texts[0], texts[0].upper(), "", None, "one", "One"]
    found = near.near_duplicates(table(spark, texts), shingle_words=2).collect()
    assert [r["component_id"] for r in sorted(found, key=lambda r: r["doc_id"])] == exact_groups(texts, 2, 80)


def test_pairs_of_texts_with_a_common_passage_do_not_multiply(spark):
    pick = np.random.default_rng(12)
    own = lambda i, n: {int(x) for x in pick.integers(1 << 40, 1 << 60, n)}
    passage = own(0, 80)
    sets = [passage | own(i, 20) for i in range(300)]  # any two are alike to two thirds
    sets += [sets[i] | own(i, 3) for i in range(10)]
    rows = [(bytes([i // 256, i % 256]), np.array(sorted(x), np.int64).tobytes(), bytes([i]) * 2 if i < 256 else b"x", len(x))
            for i, x in enumerate(sets)]
    df = spark.createDataFrame(rows, "node binary, elements binary, label binary, size long")
    found = near._sharing_rare_shingles(df.drop("elements"), df, 0.8).distinct().collect()
    pairs = {tuple(sorted(int.from_bytes(x, "big") for x in r)) for r in found}
    assert pairs >= {(i, 300 + i) for i in range(10)} and len(pairs) < 50


def test_sketches_merge_and_estimate():
    a, b = (np.random.default_rng(i).integers(0, 2**63, 3000).astype(np.uint64) for i in (1, 2))
    x, y = np.concatenate([a, b[:500]]), np.concatenate([a, b[500:1000]])
    n = near.BANDS * near.BAND_REGISTERS
    assert (near.merge_sketches(near.sketch(a, n), near.sketch(b, n)) == near.sketch(np.append(a, b), n)).all()
    sizes = np.array([3500.0])
    found = near.estimate_similarity(near.sketch(x, n)[None], near.sketch(y, n)[None], sizes, sizes)
    assert abs(found[0] - 0.75) < 0.1


def test_components_of_chains_and_rings(spark):
    edges = [(i, i + 1) for i in range(100, 160)] + [(1, 5), (5, 9), (9, 1), (7, 7)]
    df = spark.createDataFrame(edges, "a long, b long").repartition(4)
    found = {r["node"]: r["label"] for r in component_labels(df).collect()}
    assert found == {i: 100 for i in range(100, 161)} | {1: 1, 5: 1, 9: 1}


def test_jobs_over_tables(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").count()
    for job in (jobs.fingerprint_edits, jobs.score_quality, jobs.identify_languages, jobs.count_tokens):
        assert job(spark, sf0001).count() == docs
