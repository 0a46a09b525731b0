"""Operators over documents against plain-Python versions, on small tables with odd rows."""

import hashlib
import os
import random
import re

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from sentiflow.llm import (decontamination, fingerprints, licences, mixing, quality, queries, repeats,
                           shingle_join, toxicity)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score string, digest string"
WORDS = [a + b for a in "ba ke li mo nu ra so ti".split() for b in "dan fel gor hin jup kas".split()]


def made_up(n, seed=1):
    """Documents made up for the test: copies, near copies, shared passages and odd rows."""
    rng = random.Random(seed)
    say = lambda k: " ".join(rng.choice(WORDS) for _ in range(k))
    shared = say(40)
    texts = [say(rng.randint(1, 80)) for _ in range(n)]
    for i in range(0, n, 5):
        words = texts[i].split() + say(60).split()
        texts[i] = " ".join(words)
        words[len(words) // 2] = "edited"
        texts[(i + 3) % n] = " ".join(words)
    for i in range(2, n, 7):
        texts[i] = f"{texts[i]}\n{shared} é{i}"
    texts[4:6] = [texts[0]] * 2
    texts += [None, "", "  \n", "x", "one Two", "é" * 60, "word " * 3000, "word " * 3000]
    rows = [(3 * i + 1, t, "en", f"s{i % 4}" if i % 9 else None, len(t or ""), "x", None)
            for i, t in enumerate(texts)]
    return rows


@pytest.fixture(scope="module")
def rows():
    return made_up(60)


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(5).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_similar_documents_match_all_pairs(docs, rows, empty):
    def shingles(text):
        words = (text or "").lower().split()
        return {tuple(words[i:i + 4]) for i in range(max(1, len(words) - 3))} if words else set()

    sets = {r[0]: shingles(r[1]) for r in rows}
    group = {i: i for i in sets}
    for _ in sets:
        for a, x in sets.items():
            for b, y in sets.items():
                if x and y and 100 * len(x & y) >= 85 * len(x | y):
                    group[a] = group[b] = min(group[a], group[b])
    got = {r.doc_id: (r.n_shingles, r.component_id)
           for r in shingle_join.similar_documents(docs, 4, 85).collect()}
    assert got == {i: (len(s), group[i]) for i, s in sets.items()}
    assert len(set(group.values())) < len(group) - 5
    assert shingle_join.similar_documents(empty).count() == 0


def test_strings_around_a_common_passage_are_dealt_out_evenly(spark, monkeypatch):
    monkeypatch.setattr(repeats, "COMMON", 20)
    rng = random.Random(5)
    shared = " ".join(rng.choice(WORDS) for _ in range(30)).encode()
    around = lambda: " ".join(rng.choice(WORDS) for _ in range(20)).encode()
    texts = [around() + shared + around() for _ in range(300)]
    keys = [repeats._short(repeats.string_keys(repeats.np.frombuffer(t, "uint8")), 1).view("int64").tolist()
            for t in texts]
    frame = spark.createDataFrame([(i, i, t, k) for i, (t, k) in enumerate(zip(texts, keys))],
                                  "text_no long, doc_id long, text binary, keys array<long>").coalesce(1)
    largest = repeats._strings(frame, 1).groupBy("key").count().agg(F.max("count")).first()[0]
    assert largest < 100


def test_repeats_match_every_window(docs, rows, empty, monkeypatch):
    check_repeats(docs, rows, empty)
    monkeypatch.setattr(repeats, "COMMON", 2)   # nearly all strings are dealt out singly
    check_repeats(docs, rows, empty)


def check_repeats(docs, rows, empty):
    seen, want = set(), {}
    for doc_id, text, *_ in sorted(rows, key=lambda r: r[0]):
        data = (text or "").encode()
        windows = [data[i:i + 50] for i in range(len(data) - 49)]
        gone = bytearray(len(data))
        for i, window in enumerate(windows):
            if window in seen:
                gone[i:i + 50] = b"\1" * 50
        seen.update(windows)
        kept = bytes(b for b, g in zip(data, gone) if not g)
        want[doc_id] = (len(data), sum(gone), len(re.findall(b"\1+", gone)), hashlib.sha256(kept).hexdigest())
    assert {r[0]: tuple(r)[1:] for r in repeats.repeat_counts(docs).collect()} == want
    assert repeats.repeat_counts(empty).count() == 0


def test_mix_reaches_its_targets(docs, rows, empty):
    got = mixing.mixed_documents(docs, block_words=16).collect()
    assert len(got) == len(rows)
    assert all(0 <= r.taken <= 2 * r.size for r in got)
    sizes, taken, targets = {}, {}, {}
    for r in got:
        sizes[r.source] = sizes.get(r.source, 0) + r.size
        taken[r.source] = taken.get(r.source, 0) + r.taken
        targets[r.source] = r.target
    # Water-filling by hand: share by weight, cap at twice the size, share the rest again.
    order = sorted(sizes, key=lambda s: (s is None, s))
    weights = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}
    left, want, open_ = 1.5 * sum(sizes.values()), {}, set(order)
    while open_:
        level = left / sum(weights[s] for s in open_)
        full = {s for s in open_ if weights[s] * level > 2 * sizes[s]}
        for s in full or open_:
            want[s] = 2 * sizes[s] if full else weights[s] * level
            left -= want[s]
        open_ -= full or open_
    for s in order:
        assert targets[s] == pytest.approx(want[s])
        assert abs(taken[s] - want[s]) <= 1
    assert sorted(map(str, got)) == sorted(map(str, mixing.mixed_documents(docs.repartition(2), block_words=16).collect()))
    assert mixing.mixed_documents(empty).count() == 0


def test_fingerprints_follow_the_order_of_ids(docs, rows, empty):
    texts = [(r[0], r[1] or "") for r in sorted(rows, key=lambda r: r[0])]
    got = {r.doc_id: r for r in fingerprints.compared_to_next(docs).collect()}
    for (doc_id, text), (_, following) in zip(texts, texts[1:] + texts[:1]):
        half = len(text) // 2
        edited = text[:len(text) - half] + following[:half]
        row = got[doc_id]
        assert (row.n_chars, row.edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert 0 <= row.near_edited <= 1 and 0 <= row.near_next <= 1
        assert row.near_next == 1 or text != following
    assert len(got) == len(rows)
    assert fingerprints.compared_to_next(empty).count() == 0


def test_benchmark_hits_match_all_windows(spark, docs, rows, empty, monkeypatch):
    split = lambda t: re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").encode().lower())
    long = next(r[1] for r in rows if r[1] and "\n" in r[1] and len(r[1]) > 100)
    items = [(1, long.upper()[-200:]), (2, "one, two"), (3, None), (4, "..."), (10, "word " * 12), (10, "x"), (None, "edited")]
    windows = {}
    for item, text in items:
        words = split(text)
        n = min(10, len(words))
        for i in range(len(words) - n + 1) if n else []:
            windows.setdefault(tuple(words[i:i + n]), set()).add(item and str(item))
    want = {}
    for doc_id, text, *_ in rows:
        words, hit, found = split(text), set(), set()
        for window, names in windows.items():
            for i in range(len(words) - len(window) + 1):
                if tuple(words[i:i + len(window)]) == window:
                    hit.update(range(i, i + len(window)))
                    found |= names
        want[doc_id] = (len(words), len(hit), found)
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    for block in (1 << 20, 20):     # the whole benchmark at once, and in blocks
        monkeypatch.setattr(decontamination, "BLOCK_BYTES", block)
        got = decontamination.benchmark_hits(docs, benchmark).collect()
        assert {r.doc_id: (r.n_words, r.n_hit, set(r["items"])) for r in got} == want
    clean = {r.doc_id for r in decontamination.without_benchmark(docs, benchmark).collect()}
    assert clean == {i for i, (_, n, _) in want.items() if not n}
    assert decontamination.benchmark_hits(empty, benchmark).count() == 0


def test_misspelled_terms_match_by_edit_distance():
    def distance(a, b):
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            row, last = [i], row
            for j, y in enumerate(b, 1):
                row.append(min(row[-1] + 1, last[j] + 1, last[j - 1] + (x != y)))
        return row[-1]

    terms = {"pathetic", "worthless", "stupid"}
    lexicon = toxicity.Lexicon(terms, {"zork"})
    rng = random.Random(3)
    for _ in range(3000):
        word = list(rng.choice(sorted(terms)))
        for _ in range(rng.randint(0, 2)):
            at = rng.randrange(len(word))
            word[at:at + rng.randint(0, 1)] = rng.choice(["", "a", "e", "t"])
        word = "".join(word)
        near = min(distance(word, t) for t in terms)
        assert lexicon.match(word) == {0: 1.0, 1: 0.8}.get(near, 0.0), word
    assert lexicon.match("zorkish") == 1 and lexicon.match("azork") == 0


def test_short_terms_match_misspelled_but_not_as_words_of_clean_texts(spark):
    # Texts made up for the test.
    texts = [("the oron clan", 0)] * 3 + [("you moron", 1)] * 3
    lexicon = toxicity.learn_lexicon(spark.createDataFrame(texts, "text string, toxic int"))
    assert [lexicon.match(w) for w in ("moron", "m0ron", "idi0t", "scumm", "oron", "lower")] == [1, .8, .8, .8, 0, 0]


def test_quotation_counts_less_than_abuse(spark, empty):
    model = toxicity.ToxicityModel(toxicity.Lexicon(set(toxicity.SEED_WORDS), set()), toxicity.PRIOR)
    # Sentences made up for the test.
    texts = ["You are a stupid loser", 'The word "stupid" is an adjective', "a fine day", None, ""]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    abuse, quoted, *clean = [r.score for r in toxicity.toxicity_scores(frame, model).orderBy("doc_id").collect()]
    assert abuse > 0.9 > 0.5 > quoted >= max(clean)
    assert toxicity.toxicity_scores(empty, model).count() == 0


def test_copies_of_a_long_text_leave_room_for_other_terms(spark):
    # Texts made up for the test: one toxic text of many words, copied, and varied abuse.
    long = " ".join(f"{a}{b}{c}" for a in WORDS for b in WORDS for c in WORDS[:3])
    texts = ([(long, 1)] * 40 + [(f"{w} clown {w}", 1) for w in WORDS[:30]]
             + [(f"{w} {v}", 0) for w in WORDS for v in WORDS[:5]])
    lexicon = toxicity.learn_lexicon(spark.createDataFrame(texts, "text string, toxic int"))
    assert lexicon.match("clown") == 1
    assert lexicon.match(long.split()[50]) == 0


@pytest.mark.parametrize("job, label, folds, held", [
    (queries.score_quality, "quality", 0.98, 4), (queries.score_toxicity, "toxic", 0.95, 5)])
def test_held_out_accuracy(spark, job, label, folds, held):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    scored = job(spark, folder).join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id").where("held_out")
    right, n = scored.select(F.avg((F.col("predicted") == F.col(label)).cast("int")), F.count("*")).first()
    assert n > 500 and right >= folds


def test_quality_needs_labels_of_both_kinds_to_tell_texts_apart(empty):
    features = quality.np.array([quality.text_features(t) for t in (b"one", b"", None)])
    model = quality.fit_pairs(features, quality.np.array([True] * 3))
    assert len(set(model.scores(features))) == 1
    assert quality.quality_scores(empty, model).count() == 0


def test_licences_match_in_any_layout(spark, empty):
    known = licences.known_licences(spark)
    mit = next(t for n, t in licences.licence_texts() if n == "MIT")
    texts = ["Copyright (c) 2020 Somebody\n\n" + mit.upper().replace("\n", " \n  ").replace("LICENSE", "LICENCE"),
             "text\nReleased under the MIT licence!\nmore", mit[:-40], None, ""]
    frame = spark.createDataFrame([(i, t, "extra") for i, t in enumerate(texts)], "doc_id long, text string, licence string")
    got = {r.doc_id: (r.licence, r.notices) for r in licences.licence_matches(frame, known).collect()}
    assert got == {0: ("MIT", []), 1: (None, ["MIT"]), 2: (None, []), 3: (None, []), 4: (None, [])}
    assert licences.licence_matches(empty, known).count() == 0


def test_whole_licences_match_as_they_are_in_use(spark):
    text = {n: t for n, t in reversed(licences.licence_texts())}
    body = {n: t.split("\n\n", 1)[1] for n, t in text.items()}
    rewrapped = lambda t: "\n\n".join(" ".join(p.split()) if "(C) " not in p else p for p in t.split("\n\n"))
    # Holders made up for the test.
    rows = [("MIT", f"Copyright Jane Doe\n\n{body['MIT']}"),
            ("MIT", f"The MIT License (MIT)\n\nCopyright © 2019-2021 Jane Doe <jane@a.invalid>\n\n{body['MIT']}"),
            ("ISC", f"Copyright (c) 2020, Jane Doe\n\n{rewrapped(body['ISC'])}"),
            ("BSD-2-Clause", f"Copyright (c) 2020, Jane Doe\nAll rights reserved.\n\n{body['BSD-2-Clause']}"),
            ("BSD-3-Clause", "Copyright 2020 Example Inc. All rights reserved.\n\n" + body["BSD-3-Clause"]
             .replace("the copyright holder nor", "Example Inc. nor").replace("THE COPYRIGHT HOLDERS AND", "EXAMPLE AND")),
            ("Apache-2.0", text["Apache-2.0"].replace("[yyyy] [name of copyright owner]", "2020 Jane Doe")),
            ("Apache-2.0", text["Apache-2.0"].split("   APPENDIX")[0]),
            ("GPL-3.0", text["GPL-3.0"].replace("https:", "http:")), ("GPL-2.0", rewrapped(text["GPL-2.0"])),
            ("LGPL-2.1", text["LGPL-2.1"].split("How to Apply These")[0]), ("LGPL-3.0", text["LGPL-3.0"]),
            ("MPL-2.0", text["MPL-2.0"]), ("CC0-1.0", text["CC0-1.0"]),
            (None, text["MIT"] + "\nBut not on Sundays."), (None, "word " * 200_000)]
    frame = spark.createDataFrame([(i, t) for i, (_, t) in enumerate(rows)], "doc_id long, text string")
    got = licences.licence_matches(frame, licences.known_licences(spark)).orderBy("doc_id").collect()
    assert [r.licence for r in got] == [name for name, _ in rows]


def test_similar_texts_link_under_shared_ids(spark):
    rng = random.Random(9)
    first, second, third = (" ".join(rng.choice(WORDS) for _ in range(60)) for _ in range(3))
    rows = [(1, first), (1, second), (2, f"{second} edited"), (3, f"{first} edited"), (5, third), (4, third),
            (4, ""), (None, first)]
    got = shingle_join.similar_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    want = [(None, None), (1, 1), (1, 1), (2, 1), (3, 1), (4, 4), (4, 4), (5, 4)]
    assert sorted(((r.doc_id, r.component_id) for r in got), key=lambda p: p[0] or 0) == want


def test_groups_that_many_ask_are_copied(spark, docs, monkeypatch):
    found = lambda: sorted(map(tuple, shingle_join.similar_documents(docs, 4, 70).collect()))
    want = found()
    monkeypatch.setattr(shingle_join, "ASKED_BY", 1)
    assert found() == want


def test_quality_is_learned_from_all_labels(spark):
    # Made-up texts for the test: poor ones are rare and shout.
    docs = spark.range(60_000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 1000 == 7, "BUY THIS NOW").otherwise(
        F.concat(F.lit("a quiet line "), F.col("id").cast("string"))).alias("text"))
    labels = docs.select("doc_id", (F.col("doc_id") % 1000 != 7).cast("int").alias("quality"))
    model = quality.fit_quality(docs, labels)
    features = quality.np.array([quality.text_features(r.text.encode()) for r in docs.select("text").collect()])
    assert quality.np.allclose(model.mean, features.mean(axis=0), rtol=1e-9, atol=1e-12)
    assert quality.quality_scores(docs, model).join(labels, "doc_id").where("predicted != quality").count() == 0


def test_texts_are_not_moved_to_their_quality_labels(spark):
    docs = spark.range(5).select(F.col("id").alias("doc_id"), F.lit("some words").alias("text"))
    labels = docs.select("doc_id", F.lit(1).alias("quality"))
    plan = quality.labelled_features(docs, labels)._jdf.queryExecution().executedPlan().toString()
    assert plan.index("Join") < plan.index("MapInArrow")   # a plan shows what is done last first


def test_quality_without_documents(spark, empty):
    labels = spark.createDataFrame([], "doc_id long, quality int")
    model = quality.fit_quality(empty, labels)
    assert quality.quality_scores(empty, model).count() == 0
    assert len(set(model.scores(quality.np.array([quality.text_features(t) for t in (None, b"a b")])))) == 1


def test_mixing_stage_takes_every_row_for_itself(spark):
    say = lambda k: "word " * k
    rows = [(1, say(30), "a"), (1, say(40), "a"), (42, say(100), "a"), (None, None, "a"), (None, say(50), None),
            (None, say(50), None), *((i, say(700 + i), "b" if i % 3 else "c") for i in range(100, 400))]
    docs = spark.createDataFrame([(i, t, "en", s, 0, "x", None) for i, t, s in rows], SCHEMA)
    got = corpus_pipeline.mix_sources(spark, docs, "").collect()
    assert len(got) <= len(rows) and all(0 < r.taken <= 2 * len(r.text.split()) for r in got)
    assert [r.position for r in got] == sorted(r.position for r in got)
    # Sources begin evenly: each half of the order of first slots holds its share of them.
    for source in "bc":
        places = [i for i, r in enumerate(got) if r.source == source]
        assert abs(sum(i < len(got) / 2 for i in places) - len(places) / 2) < 0.25 * len(places)


def test_texts_that_share_an_id_are_kept_apart(spark):
    rng = random.Random(7)
    say = lambda k: " ".join(rng.choice(WORDS) for _ in range(k))
    frame = lambda rows: spark.createDataFrame([(i, t, "en", "s", len(t), "x", None) for i, t in rows], SCHEMA)
    shared, first, second, other, without_id = say(30), say(30), say(60), say(60), say(60)
    rows = [(1, shared), (7, f"{first}|{shared}"), (7, second), (7, other), (None, f"{first}|"), (None, without_id),
            (9, other)]
    got = {(r.doc_id, r.text) for r in corpus_pipeline.cut_repeats(spark, frame(rows), "").collect()}
    assert {(1, shared), (7, f"{first}|"), (7, second), (7, other), (None, without_id)} == got
    near = [(3, second), (7, f"{second} edited"), (7, other), (8, first), (8, shared), (8, shared)]
    got = sorted((r.doc_id, r.text) for r in corpus_pipeline.drop_near_copies(spark, frame(near), "").collect())
    assert got == sorted([(3, second), (7, other), (8, first), (8, shared)])


def test_pipeline_stages_keep_columns_and_clean_rows(spark, docs, rows, empty, tmp_path):
    labels = spark.createDataFrame([(1, 1, 0), (None, None, None)], "doc_id long, quality int, toxic int")
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    (spark.createDataFrame([(1, "edited " * 12)], "item_id long, text string")
     .write.parquet(str(tmp_path / "benchmark.parquet")))
    null_rows = spark.createDataFrame([(None,) * 7, (None, "a text without an id", None, None, None, None, None)], SCHEMA)
    start = docs.union(null_rows)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, start, str(tmp_path))
        assert kept.columns == docs.columns
        ids = {r.doc_id for r in kept.collect()}
        assert None in ids and {r[0] for r in rows if r[1] in ("x", "one Two")} <= ids
        assert stage(spark, empty, str(tmp_path)).count() == 0
    mixed = corpus_pipeline.STAGES[-1][1](spark, start, str(tmp_path))
    assert mixed.columns == [*docs.columns, "taken", "position"] and mixed.count() > 0
