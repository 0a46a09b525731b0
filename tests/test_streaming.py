"""The message stream: batch-equals-stream, restarts, replays, empty and failing batches."""

import datetime
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from sentiflow.functions import text as T
from sentiflow.functions.parse import utc_text
from sentiflow.operators.partitioning import spread

# Made-up received lines for the test; the last two are an empty line and one word.
FX1 = ["Good good GOOD movie", "I don't like it, not good", "state-of-the-art e-mail a-b",
       "@bob_1 #Happy http://t.co/x1", "café naïve 日本", "", "the and of", "didn't go", "   ", "word"]
SCHEMA = "line_id bigint, received_at timestamp, text string"


def land(spark, folder, chunks):
    base = datetime.datetime(2026, 5, 1, 12, 0, 0)
    for i, chunk in enumerate(chunks):
        rows = [(100 * i + j, base + datetime.timedelta(minutes=i, microseconds=999_999), t)
                for j, t in enumerate(chunk)]
        spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("append").parquet(
            f"{folder}/stream_lines.parquet")


def expected_totals(texts):
    c = Counter()
    for t in texts:
        toks = [m.group(0) for m in re.finditer(r"[A-Za-z0-9_]+(-[A-Za-z0-9_]+)?", t.lower())]
        c.update({w for w in toks if len(w) >= 3 and w not in T.ENGLISH_STOP_WORDS})
    return c


@pytest.fixture()
def landing(spark, tmp_path):
    folder = str(tmp_path / "landing")
    land(spark, folder, [FX1[:3], FX1[3:7], FX1[7:]])
    return folder


def test_batch_time_is_utc_text_in_any_session_zone(spark):
    # 07:30 UTC is shown as 02:30 or 03:30 in New York around the change to summer time.
    zone = spark.conf.get("spark.sql.session.timeZone")
    times = ["2026-03-08 02:30:00.999999", "2026-03-08 07:30:00", "2026-11-01 05:30:00", "2026-11-01 06:30:00"]
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        rows = (spark.createDataFrame([(t + "Z",) for t in times], "t string")
                .select(utc_text(F.col("t").cast("timestamp")).alias("d")).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert [r.d for r in rows] == [t[:19] for t in times]


def test_one_row_group_is_spread_although_its_file_has_many_splits(spark, tmp_path):
    path, setting = str(tmp_path / "one-row-group"), "spark.sql.files.maxPartitionBytes"
    spark.range(20_000).coalesce(1).write.parquet(path)
    before = spark.conf.get(setting)
    spark.conf.set(setting, "8000")
    try:
        rows = spread(spark.read.parquet(path), 4)
        sizes = [r["count"] for r in rows.groupBy(F.spark_partition_id()).count().collect()]
    finally:
        spark.conf.set(setting, before)
    assert len(sizes) >= 4 and max(sizes) <= 5_100
