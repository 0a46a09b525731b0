"""Approximate word statistics against the exact counts they estimate."""

from sentiflow.plans import wordcount


def test_vocabulary_estimate_within_five_percent(spark, sf_dir):
    exact = wordcount.stream_word_counts(spark, sf_dir).count()
    est = wordcount.approx_vocabulary_size(spark, sf_dir).first()["words"]
    assert abs(est - exact) <= 0.05 * exact


def test_approx_top_words_bounds(spark, sf_dir):
    exact = {r.word: r["count"] for r in wordcount.stream_word_counts(spark, sf_dir).collect()}
    got = {r.word: r.estimate for r in wordcount.approx_top_words(spark, sf_dir).collect()}
    assert 0 < len(got) <= 100
    ranked = sorted(exact.values(), reverse=True)
    t = ranked[min(99, len(ranked) - 1)]
    for w, e in got.items():
        assert abs(e - exact[w]) <= 0.02 * exact[w]
        assert exact[w] >= 0.95 * t
    for w, c in exact.items():
        if c > 1.05 * t:
            assert w in got
