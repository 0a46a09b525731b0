"""Metric semantics on small scored tables with hand-computed answers."""

import math

from sentiflow.operators import metrics as M


def scored(spark, pairs, model="m"):
    return spark.createDataFrame([(model, l, p) for l, p in pairs],
                                 "model string, label double, prediction double")


FX = [(1.0, 1.0)] * 4 + [(1.0, 0.0)] * 2 + [(0.0, 1.0)] + [(0.0, 0.0)] * 3


def close(a, b):
    return (a is None and b is None) or (a is not None and b is not None and math.isclose(a, b, rel_tol=1e-6))


def test_accuracy_precision_recall_f(spark):
    conf = M.confusion(scored(spark, FX))
    tot = M.model_totals(conf).first()
    assert (tot["rows"], tot["correct"]) == (10, 7) and close(tot["accuracy"], 70.0)
    f = {(r.label, r.beta): r for r in M.f_scores(M.label_counts(conf), (1.0, 2.0)).collect()}
    assert close(f[(0.0, 1.0)].precision, 60.0) and close(f[(0.0, 1.0)].recall, 75.0)
    assert close(f[(0.0, 1.0)].f, 0.666667) and close(f[(0.0, 2.0)].f, 0.714286)
    assert close(f[(1.0, 1.0)].precision, 80.0) and close(f[(1.0, 1.0)].recall, 66.666667)
    assert close(f[(1.0, 1.0)].f, 0.727273) and close(f[(1.0, 2.0)].f, 0.689655)


def test_null_label_stays_in_the_denominator(spark):
    conf = M.confusion(scored(spark, FX + [(None, 1.0)]))
    assert close(M.model_totals(conf).first()["accuracy"], 700.0 / 11)


def test_label_never_predicted_has_null_precision_and_f(spark):
    conf = M.confusion(scored(spark, [(1.0, 0.0), (0.0, 0.0)]))
    rows = {r.label: r for r in M.f_scores(M.label_counts(conf), (1.0,)).collect()}
    assert rows[1.0].precision is None and rows[1.0].f is None
    assert close(rows[1.0].recall, 0.0)
    report = {r.label: r for r in M.classification_report(conf, ["m", "absent"]).collect()
              if r.model == "m"}
    assert report[1.0].precision is None and report[1.0].f1 is None
    absent = [r for r in M.classification_report(conf, ["m", "absent"]).collect() if r.model == "absent"]
    assert len(absent) == 2 and all(r.accuracy is None for r in absent)


def test_majority_baseline_ties_go_to_the_smaller_label(spark):
    conf = M.confusion(scored(spark, [(1.0, 1.0), (0.0, 1.0), (None, None)]))
    r = M.majority_baseline(conf).first()
    assert r.rows == 3 and r.majority_label == 0.0
    assert close(r.baseline, 100.0 / 3) and close(r.accuracy, 100.0 / 3) and close(r.lift, 0.0)
    empty = M.majority_baseline(M.confusion(scored(spark, [(None, 1.0)]))).first()
    assert empty.majority_label is None and close(empty.baseline, 0.0)


def test_text_labels_parse_to_numbers(spark):
    # Made-up stored rows for the test: the same class written in several ways.
    df = spark.createDataFrame([("m", 1, "1", "1.0"), ("m", 2, " 1", "1"), ("m", 3, "x", "1.0"),
                                ("m", 4, None, "0.0"), ("m", 5, "0.0", "NaN")],
                               "model string, item_id bigint, label string, prediction string")
    got = {r.item_id: (r.label, r.prediction) for r in M.scored_results(df).collect()}
    assert got == {1: (1.0, 1.0), 2: (1.0, 1.0), 3: (None, 1.0), 4: (None, 0.0), 5: (0.0, None)}
    assert M.model_totals(M.confusion(M.scored_results(df))).first()["correct"] == 2
