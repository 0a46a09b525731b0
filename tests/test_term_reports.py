from datetime import datetime

from sentiflow.plans import term_reports


def test_lines_are_looked_up_only_without_common_words(spark, tmp_path):
    spark.createDataFrame([(1, "1", "s", "Good coffee, good day"), (2, "0", "s", "i am"), (3, "x", "s", "rain")],
                          "item_id long, sentiment string, sentiment_source string, sentiment_text string") \
        .write.parquet(f"{tmp_path}/train_messages.parquet")
    day = datetime(2026, 5, 1, 12)
    texts = ["good tea", "good tea", "i am", "rain", "rain", "am i", ""]
    lines = spark.createDataFrame([(i, day, t) for i, t in enumerate(texts)],
                                  "line_id long, received_at timestamp, text string")
    lines.write.parquet(f"{tmp_path}/stream_lines.parquet")
    left = term_reports.without_common_words(lines, ["good"])
    assert sorted(r.text for r in left.collect()) == ["", "am i", "i am", "rain", "rain"]
    (row,) = term_reports.unknown_terms_by_day(spark, str(tmp_path)).collect()
    # "i am" has no word that counts, but a known bigram; "am i" has an unknown one.
    assert tuple(row)[1:] == (7, 6, 4, 4, 3, 4)
