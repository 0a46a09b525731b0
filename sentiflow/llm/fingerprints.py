"""Short fingerprints of whole texts whose difference tells how alike the texts are.

Every byte triplet within a sliding window of four bytes is hashed into one of `BUCKETS`
counters.  The fingerprint keeps the length of the text on a log scale and, for each
counter, only in which quartile of all counters it lies (two bits).  Small edits move few
counters across a quartile border, so texts that share much of their content have similar
fingerprints.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BUCKETS = 256
# Places of the triplet's bytes in the window, and the salt of its hash.
TRIPLETS = ((0, 1, 2, 3), (0, 1, 3, 83), (0, 2, 3, 163))
FAR = 2.0           # difference per bucket, on average, from which texts count as unlike
LENGTH_STEPS = 16   # length steps that count as much as half of the buckets' bound


def fingerprint(text: bytes) -> bytes:
    """One byte of length and two bits per bucket; texts too short for a triplet have no counts."""
    data = np.frombuffer(text, np.uint8).astype(np.uint32)
    counts = np.zeros(BUCKETS, np.int64)
    for a, b, c, salt in TRIPLETS:
        n = len(data) - c
        if n > 0:
            h = (data[a:a + n] * np.uint32(0x9E3779B1) + data[b:b + n] * np.uint32(0x85EBCA6B)
                 + data[c:c + n] * np.uint32(0xC2B2AE35) + np.uint32(salt))
            h = (h ^ (h >> np.uint32(15))) * np.uint32(0x27D4EB2F)
            counts += np.bincount(h >> np.uint32(24), minlength=BUCKETS)
    quartiles = np.searchsorted(np.sort(counts)[[BUCKETS // 4, BUCKETS // 2, 3 * BUCKETS // 4]], counts)
    packed = quartiles.reshape(-1, 4) @ np.array([64, 16, 4, 1])
    return bytes([min(255, round(8 * np.log2(len(text) + 1)))]) + packed.astype(np.uint8).tobytes()


def likeness(a: bytes, b: bytes) -> float:
    """1 for equal fingerprints, falling to 0 as their difference reaches its bound."""
    x, y = (np.unpackbits(np.frombuffer(f[1:], np.uint8)).reshape(-1, 2) @ np.array([2, 1]) for f in (a, b))
    apart = np.abs(x - y)
    # A counter that went from one end to the other counts double.
    difference = (apart + 3 * (apart == 3)).mean() / FAR
    return float(max(0.0, 1 - difference - abs(a[0] - b[0]) / 8 / LENGTH_STEPS))


def splice(text: str, following: str) -> str:
    """`text` with its last half replaced by as many characters from the start of `following`."""
    half = len(text) // 2
    return text[:len(text) - half] + following[:half]


def compared_to_next(docs: DataFrame) -> DataFrame:
    """Fingerprint of every text, of its edited text, and their likeness to each other and to the next.

    The next document has the next higher doc_id (null first, ties by text); the first one
    follows the last.  The edited text is `splice` of the two.  Null texts count as empty.
    Columns: doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint, near_edited,
    near_next.

    Texts move once, to ranges of doc_id; only the first doc_id of each range reaches the
    driver.  The first document of a range is also sent to the end of the range before it,
    so every document meets its follower, and a task holds two texts at a time.
    """
    tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keyed = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"),
                        F.coalesce(F.col("doc_id").cast("long"), F.lit(-2 ** 63)).alias("place"))
    firsts = [row[0] for row in keyed.select("place").repartitionByRange(2 * tasks, "place")
              .groupBy(F.spark_partition_id()).agg(F.min("place").alias("first"))
              .select("first").orderBy("first").collect()]
    borders = F.array(*[F.lit(f).cast("long") for f in firsts]).cast("array<long>")
    own = F.size(F.filter(borders, lambda first: first <= F.col("place"))) - 1
    before = F.when(F.array_contains(borders, F.col("place")), F.pmod(own - 1, F.lit(max(1, len(firsts)))))
    dealt = (keyed.select("*", F.posexplode(F.array(own, before)).alias("guest", "range"))
             .where("range is not null").repartition(tasks, "range")
             .sortWithinPartitions("range", "guest", "place", "text"))
    names = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint",
             "near_edited", "near_next"]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting = None      # doc_id, text and fingerprint of the document before
        for batch in batches:
            rows = []
            for doc_id, text, guest in zip(*(batch.column(c).to_pylist()
                                             for c in ("doc_id", "text", "guest"))):
                if guest and waiting is None:
                    continue
                own_print = fingerprint(text.encode())
                if waiting is not None:
                    earlier, earlier_text, earlier_print = waiting
                    edited = splice(earlier_text, text).encode()
                    edited_print = fingerprint(edited)
                    rows.append((earlier, len(earlier_text), hashlib.sha256(edited).hexdigest(),
                                 earlier_print.hex(), edited_print.hex(),
                                 likeness(earlier_print, edited_print),
                                 likeness(earlier_print, own_print)))
                waiting = None if guest else (doc_id, text, own_print)
            yield pa.RecordBatch.from_pylist([dict(zip(names, r)) for r in rows], schema=schema)

    schema = pa.schema([("doc_id", pa.int64()), ("n_chars", pa.int64()), ("edited_sha256", pa.string()),
                        ("fingerprint", pa.string()), ("edited_fingerprint", pa.string()),
                        ("near_edited", pa.float64()), ("near_next", pa.float64())])
    return dealt.mapInArrow(compare, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, "
                                     "edited_fingerprint string, near_edited double, near_next double")
