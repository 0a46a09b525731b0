"""Single-file exports, finalisation, prediction stores and compaction."""

import glob
import os
from collections import Counter

from pyspark.sql import functions as F

from sentiflow.functions.parse import plain_int_or_null
from sentiflow.plans import exports
from sentiflow.sources import stores

from .compare import assert_same_rows, duck

def _data_files(path):
    return [p for p in glob.glob(os.path.join(path, "*")) if not os.path.basename(p).startswith(("_", "."))]


def test_single_file_export(spark, odd_dir, tmp_path):
    out = str(tmp_path / "totals")
    got = exports.single_file_export(spark, odd_dir, out)
    assert_same_rows(got, duck(odd_dir), exports.SINGLE_FILE_EXPORT_SQL)
    files = _data_files(out)
    assert len(files) == 1
    with open(files[0], encoding="utf-8") as fh:
        lines = fh.read().split("\n")
    assert lines[0] == "word\tcount"
    by_pos = {r["position"]: (r["word"], r["count"]) for r in got.collect()}
    ranked = [by_pos[i] for i in range(1, len(by_pos) + 1)]
    assert ranked == sorted(ranked, key=lambda wc: (-wc[1], wc[0].encode()))
    file_counts = [int(line.rsplit("\t", 1)[1]) for line in lines[1:] if line]
    assert file_counts == [c for _, c in ranked]


def test_finalize_word_counts(spark, sf_dir, tmp_path):
    out = str(tmp_path / "final")
    got = exports.finalize_word_counts(spark, sf_dir, out)
    assert_same_rows(got, duck(sf_dir), exports.FINALIZE_WORD_COUNTS_SQL)
    assert len(_data_files(out)) == 1


def test_prediction_store_and_compaction(spark, tmp_path):
    # Made-up scored lines for the test, with commas, quotes and line breaks.
    rows = [("m1", "2026-05-01 00:00:00", 'a, "b"', 1.0), ("m1", "", "line\nbreak", 0.0),
            ("m2", "2026-05-01 01:00:00", "  x  ", 1.0), ("m2", "2026-05-01 01:00:00", "  x  ", 1.0)]
    df = spark.createDataFrame(rows, "model string, datetime string, sentences string, prediction double")
    parts = str(tmp_path / "parts")
    stores.append_predictions(df, parts)
    stores.append_predictions(df, parts)
    only_m1 = stores.read_predictions(spark, parts, ["m1"])
    assert only_m1.count() == 4
    merged = str(tmp_path / "merged")
    out = stores.compact_predictions(spark, parts, merged)
    want = Counter((m, d, s, str(p)) for m, d, s, p in rows * 2)
    assert Counter(map(tuple, out.select("model", "datetime", "sentences", "prediction").collect())) == want
    for m in ("m1", "m2"):
        assert len(_data_files(os.path.join(merged, f"model={m}"))) == 1
    again = stores.compact_predictions(spark, parts, merged)
    assert again.count() == 8
    assert stores.read_predictions(spark, parts).count() == 8


def test_tsv_partials_append_and_read_back(spark, tmp_path):
    from sentiflow.operators.wordstats import partial_totals
    # Made-up partials for the test: two appends of the same batch shape.
    parts = spark.createDataFrame([("good", 1), ("movie", 1), ("good", 2)], "word string, count int")
    path = str(tmp_path / "partials")
    stores.append_tsv_partials(parts, path)
    stores.append_tsv_partials(parts, path)
    back = stores.read_tsv_partials(spark, path)
    assert back.count() == 6
    totals = partial_totals(back.withColumn("run_id", F.lit(1)).withColumn("batch_id", F.lit(0)))
    assert {r.word: r["count"] for r in totals.collect()} == {"good": 6, "movie": 2}


def test_line_breaks_of_every_kind_survive_files_without_header(spark, tmp_path):
    # Texts made up for the test; the first record decides what a guessing parser takes as line end.
    texts = ["one\r\ntwo", "three\rfour", "five\nsix", 'plain, with "quotes"']
    rows = [("m", "2026-05-01 00:00:00", t, 1.0) for t in texts]
    frame = spark.createDataFrame(rows, "model string, datetime string, sentences string, prediction double")
    stores.append_predictions(frame.coalesce(1), str(tmp_path / "parts"))
    merged = stores.compact_predictions(spark, str(tmp_path / "parts"), str(tmp_path / "merged"))
    for back in (stores.read_predictions(spark, str(tmp_path / "parts")), merged):
        assert sorted(r.sentences for r in back.collect()) == sorted(texts)


def test_integers_end_where_the_text_ends(spark):
    rows = spark.createDataFrame([("12",), (" 12 ",), ("12\n",)], "v string")
    assert [r[0] for r in rows.select(plain_int_or_null("v")).collect()] == [12, 12, None]
