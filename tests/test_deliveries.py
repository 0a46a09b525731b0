"""Folders of files, line connections, timed sessions and stores that are compacted."""

import glob
import os
import shutil
import socket

import pytest
from sentiflow.plans import exports, ingest
from sentiflow.sources import  stores

from .compare import assert_same_rows, duck, scale_dir


def test_each_file_has_its_own_header(spark, tmp_path):
    folder, out = tmp_path / "in", str(tmp_path / "out")
    folder.mkdir()
    # Made-up records: over several lines, with quotes, too few or many fields and a bad label.
    (folder / "a.csv").write_text('ItemID,Sentiment,SentimentText\n1,0,"a, ""b""\n\nlast line"\n2, 1 ,plain\n3,1\n'
                                  '\n4,0,"",x\n5,0,\n6,x,text\n', encoding="utf-8")
    (folder / "b.csv").write_text('SentimentText,Sentiment,ItemID\n"ItemID,é",1,7\n,0,8\n', encoding="utf-8")
    (folder / "c.csv").write_text("ItemID,Sentiment,SentimentSource,SentimentText\n9,1.0,s,\"\"\n", encoding="utf-8")
    rows = ingest.import_csv_folder(spark, str(folder), out).collect()
    assert {tuple(r) for r in rows} == {(1, 0.0, 'a, "b"\n\nlast line'), (2, 1.0, "plain"), (5, 0.0, ""),
                                        (7, 1.0, "ItemID,é"), (8, 0.0, ""), (9, 1.0, "")} and len(rows) == 6
    aside = ingest.imported_quarantine(spark, out).collect()
    assert {(os.path.basename(r.file_id), r.line, r.reason) for r in aside} == {
        ("a.csv", "3,1", "malformed"), ("a.csv", '4,0,"",x', "malformed"), ("a.csv", "6,x,text", "bad_label")}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_finished_runs_are_merged(spark, scale, tmp_path):
    store = str(tmp_path / "runs")
    found = exports.compact_word_partials(spark, scale_dir(scale), store)
    assert_same_rows(found, duck(scale_dir(scale)), exports.COMPACT_WORD_PARTIALS_SQL)
    exports.merge_finished_runs(spark, store)
    assert_same_rows(exports.read_run_counts(spark, store), duck(scale_dir(scale)), exports.COMPACT_WORD_PARTIALS_SQL)
