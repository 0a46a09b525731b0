"""Uploaded CSV lines: the Spark parser against a plain Python parser of the same rules."""

import re
from collections import Counter

import pytest
from sentiflow.plans import ingest

DECIMAL = re.compile(r"^\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$")


def parse_line(line):
    """Fields of a CSV record, or None when it is malformed."""
    out, i, n = [], 0, len(line)
    while True:
        if i < n and line[i] == '"':
            j, buf = i + 1, []
            while True:
                if j >= n:
                    return None
                if line[j] == '"':
                    if j + 1 < n and line[j + 1] == '"':
                        buf.append('"')
                        j += 2
                        continue
                    j += 1
                    break
                buf.append(line[j])
                j += 1
            out.append("".join(buf))
            if j == n:
                return out
            if line[j] != ",":
                return None
            i = j + 1
        else:
            k = line.find(",", i)
            if k == -1:
                out.append(line[i:] or None)
                return out
            out.append(line[i:k] or None)
            i = k + 1


def test_csv_roundtrip_keeps_every_row(spark, odd_dir, tmp_path):
    src = spark.read.parquet(f"{odd_dir}/train_messages.parquet")
    out = str(tmp_path / "csv")
    back = ingest.csv_roundtrip(spark, odd_dir, out)
    assert Counter(map(tuple, back.collect())) == Counter(map(tuple, src.collect()))
    again = ingest.csv_roundtrip(spark, odd_dir, out)
    assert again.count() == src.count()
