"""Manifest, ranked search and url filter against plain-Python versions, on small made-up tables."""

import hashlib
import math
import os
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from sentiflow.llm import lexical_search, manifest, url_templates
from sentiflow.llm.stored import stored

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, digest string, place long"
WORDS = [a + b for a in "ba ke li mo nu ra so ti".split() for b in "dan fel gor hin jup kas".split()]


def made_up(n, seed=3):
    """Documents made up for the test, with nulls, repeated rows and clashing column names."""
    rng = random.Random(seed)
    say = lambda k: " ".join(rng.choice(WORDS) for _ in range(k))
    rows = [(i * 2, say(rng.randint(1, 60)).title(), rng.choice(["en", "de", "é", None]), f"s{i % 3}", i, "x", i)
            for i in range(n)]
    rows += [(None, "No Id", "en", None, None, None, None), (5001, None, "fr", None, 3, None, None),
             (5002, "", None, "s", 0, None, None), (5003, "Word " * 3000, "en", "s", 0, None, None)]
    return rows


def sha(parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def tree(leaves):
    """All levels of a tree with up to eight children per node."""
    levels = [leaves]
    while len(levels[-1]) > 1:
        row = levels[-1]
        levels.append([sha(row[i:i + 8]) for i in range(0, len(row), 8)])
    return levels


def way_up(levels, at):
    siblings = []
    for row in levels[:-1]:
        run = at - at % 8
        siblings += row[run:at] + row[at + 1:run + 8]
        at //= 8
    return siblings


@pytest.mark.parametrize("height", [1, 4])
def test_manifest_matches_plain_trees(spark, height):
    rows = made_up(300)
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    changed = F.when(F.col("doc_id") % 3 == 0, F.lower("text")).otherwise(F.col("text"))
    got = {r.doc_id: r for r in manifest.checked_manifest(docs.withColumn("seen", changed), "seen", height).collect()}

    def leaf(row):
        doc_id, text, lang, source, n_chars = row[:5]
        return sha("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (doc_id, source, lang, n_chars, text))

    trees = {}
    for lang in sorted({r[2] for r in rows}, key=lambda v: (v is not None, (v or "").encode())):
        ids = sorted((r for r in rows if r[2] == lang), key=lambda r: (r[0] is not None, r[0] or 0))
        trees[lang] = [r[0] for r in ids], tree([leaf(r) for r in ids])
    top = tree([levels[-1][0] for _, levels in trees.values()])
    assert len(got) == len(rows)
    for number, (ids, levels) in enumerate(trees.values()):
        for at, doc_id in enumerate(ids):
            r = got[doc_id]
            assert (r.leaf, r.subroot, r.root) == (levels[0][at], levels[-1][0], top[-1][0])
            assert r.proof_sha256 == sha(way_up(levels, at) + way_up(top, number))
    for doc_id, text, *_ in rows:
        intact = doc_id is None or doc_id % 3 != 0 or not text or text == text.lower()
        assert got[doc_id].verified == intact == (got[doc_id].folded_root == top[-1][0])


def test_manifest_of_few_documents(spark):
    assert manifest.checked_manifest(spark.createDataFrame([], SCHEMA)).count() == 0
    one = manifest.checked_manifest(spark.createDataFrame(made_up(1)[:1], SCHEMA)).first()
    assert one.leaf == one.subroot == one.root == one.folded_root and one.proof_sha256 == sha([])


def test_search_matches_scores_of_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(lexical_search, "BLOCK_CELLS", 200)  # several blocks of queries
    rows = made_up(400)
    rows += [(9000 + i, rows[0][1], "en", "s", 0, None, None) for i in range(8)]  # ties
    rng = random.Random(8)
    items = [(i, " ".join(rng.choice(WORDS) for _ in range(6))) for i in range(8)] + [
        (20, None), (21, ""), (22, "unheard-of"), (22, "Badan badan, kefel!")]
    got = lexical_search.best_documents(
        spark.createDataFrame(rows, SCHEMA).repartition(4), spark.createDataFrame(items, "item_id long, text string"), 10)
    got = Counter(tuple(r) for r in got.collect())

    def words(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").lower())

    docs = [(r[0], Counter(words(r[1]))) for r in rows]
    docs = [(doc_id, tf) for doc_id, tf in docs if tf]
    total = sum(sum(tf.values()) for _, tf in docs)
    df = Counter(t for _, tf in docs for t in tf)
    want = Counter()
    for item_id, text in items:
        scored = []
        for doc_id, tf in docs:
            m = 50 + 50 * sum(tf.values()) * len(docs) // total
            score = sum(math.floor(1000 * math.log((2 * len(docs) + 2) / (2 * df[t] + 1)))
                        * (10 ** 9 * tf[t] // (1000 * tf[t] + 20 * m)) for t in set(words(text)) if t in tf)
            if score > 0:
                scored.append((-score, doc_id is None, doc_id))
        want.update((item_id, k, doc_id, -score) for k, (score, _, doc_id) in enumerate(sorted(scored)[:10], 1))
    assert got == want and any(n for (item, *_), n in got.items() if item == 22)


def test_search_in_nothing(spark):
    empty, items = spark.createDataFrame([], SCHEMA), spark.createDataFrame([(1, "word")], "item_id long, text string")
    assert lexical_search.best_documents(empty, items).count() == 0
    assert lexical_search.best_documents(spark.createDataFrame(made_up(3), SCHEMA), items.limit(0)).count() == 0


PAGES = "page_id long, url string, html string, host string, purity double"


def test_longest_rule_decides(spark):
    urls = ["http://A.org/x", "http://org/", "http://org", "http://forg/x", "https://m.Example.org/es/1?q#f",
            "https://example.org/es", "http://example.org/en/17", "http://example.org/en/2", "http://b.com/fr/1",
            "b.com/fr/1", None, "", "x://y://z.org/", "http://a.org:80/x", "http://b.org?/en/", "http://b.com/a//b/"]
    pages = spark.createDataFrame([(i, u, None, "clash", 0.0) for i, u in enumerate(urls)], PAGES)
    got = url_templates.judged_urls(pages, ["org/", "com/fr/"], ["example.org/es/", "example.org/en/1"])
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in got.collect()}
    assert got == {
        0: ("a.org", "/x", "org/", "allow"), 1: ("org", "/", "org/", "allow"), 2: ("org", "", None, "allow"),
        3: ("forg", "/x", None, "allow"), 4: ("m.example.org", "/es/1", "example.org/es/", "block"),
        5: ("example.org", "/es", "org/", "allow"), 6: ("example.org", "/en/17", "example.org/en/1", "block"),
        7: ("example.org", "/en/2", "org/", "allow"), 8: ("b.com", "/fr/1", "com/fr/", "allow"),
        9: ("", "", None, "allow"), 10: ("", "", None, "allow"), 11: ("", "", None, "allow"),
        12: ("y:", "//z.org/", None, "allow"), 13: ("a.org:80", "/x", None, "allow"),
        14: ("b.org", "", None, "allow"), 15: ("b.com", "/a//b/", None, "allow")}


def test_templates_carry_labels_over(spark):
    # Made-up shop: offers with an odd id are blocked by rules, those with an even one have none.
    urls = [f"http://shop.net/offer/{i}9/buy" for i in range(40)] + [f"http://shop.net/news/{i}" for i in range(40)]
    pages = spark.createDataFrame([(i, u, None, None, None) for i, u in enumerate(urls * 2)], PAGES)
    block = [f"shop.net/offer/{i}9/" for i in range(0, 40, 2)]
    allow = [f"shop.net/news/{i}" for i in range(0, 40, 2)]
    rows = url_templates.judged_urls(pages, allow, block).collect()
    assert len(rows) == 160
    assert {(r.template, r.verdict) for r in rows} == {("/offer/*/buy", "block"), ("/news/*", "allow")}
    assert any(r.rule is None and r.verdict == "block" for r in rows)


def test_like_branches_are_merged(spark):
    urls = [(f"x.net", f"/{lang}/{i}", blocked) for lang, blocked in
            (("de", True), ("at", True), ("fr", False), ("en", None), ("es", None)) for i in range(30)]
    found = url_templates.path_templates(spark.createDataFrame(urls, "host string, path string, blocked boolean"))
    assert {r.template for r in found.collect()} == {"/at|de/*", "/fr/*", "/en|es/*"}
    assert url_templates.judged_urls(spark.createDataFrame([], PAGES), ["org/"], []).count() == 0


def test_stored_texts_are_compressed_further_than_by_default(spark, tmp_path):
    words = F.transform(F.sequence(F.lit(1), F.lit(100)), lambda k: F.conv((F.xxhash64("id", k) % 3000).cast("string"), 10, 36))
    docs = spark.range(0, 5000, 1, 1).select(F.array_join(words, " ").alias("text"))
    docs.write.option("compression", "zstd").parquet(str(tmp_path / "default"))
    default, kept = (sum(os.path.getsize(f.removeprefix("file:").replace("//", "/")) for f in df.inputFiles())
                     for df in (spark.read.parquet(str(tmp_path / "default")), stored(docs, "texts")))
    assert kept < 0.99 * default
