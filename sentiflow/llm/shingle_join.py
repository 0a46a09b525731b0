"""Documents that share most of their word shingles, found through groups of similar documents.

The join works on a token-group matrix.  Similar documents form groups; a group is
represented by the union of its members' shingles.  The overlap of a document with
that union bounds its overlap with every member, so only groups that pass the bound
are opened and compared member by member.

1. Each text becomes a set of shingle hashes.  Equal sets count as one from here on, under a
   number, so that different texts with one doc_id stay apart.
2. Min-hash bands bring similar sets together.  With `BAND_ROWS` rows a band, as many
   bands are taken as are needed to miss a pair at the threshold with a probability of
   at most `MISS`; more similar pairs are missed still more rarely.
3. In each band bucket every document is compared with the bucket's first document.  This
   links most copies, and documents linked so far form components.
4. Documents that share a bucket are put into groups of about `GROUP_SIZE`.  Of two components
   in a bucket, the documents of the smaller one are checked against the groups of the larger:
   first against the group's union, and if the bound allows it, against its members.

Comparisons are exact.  Copies of one text, however many, cost one row per copy.  A large
group of near copies costs a comparison per member and bucket, and only those members that
are still unlinked are sent to the group's other members, a row for each `GROUP_SIZE` of them.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from sentiflow.llm import wordhash
from sentiflow.llm.components import components
from sentiflow.llm.stored import stored

BAND_ROWS = 5
MISS = 1e-6
GROUP_SIZE = 256
ASKED_BY = 1024     # documents that ask one copy of a group
WORD_BYTES = wordhash.table_of(wordhash.WHITE_SPACE)


def shingle_sets(texts: list[bytes | None], words: int) -> Iterator[np.ndarray]:
    """Sorted distinct shingle hashes of each text; A-Z count as a-z.

    A text of fewer words than a shingle is one shingle; one without words has none.
    """
    for part in wordhash.chunks(texts):
        hashes, first = wordhash.hash_words([(t or b"").lower() for t in texts[part]], WORD_BYTES)
        runs = wordhash.hash_runs(hashes, words)
        for start, end in zip(first[:-1], first[1:]):
            if end - start >= words:
                yield np.unique(runs[start:end - words + 1])
            elif end > start:
                yield wordhash.hash_runs(hashes[start:end], int(end - start))
            else:
                yield runs[:0]


def band_count(threshold: float) -> int:
    return math.ceil(math.log(MISS) / math.log1p(-threshold ** BAND_ROWS))


def _band_hashes(tokens: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """One hash per band of min-hashes, different for equal values in different bands."""
    low = np.full(len(factors), 0xFFFFFFFF, np.uint32)
    folded = (tokens >> np.uint64(32)).astype(np.uint32)
    for start in range(0, len(folded), 1 << 14):
        h = factors[:, None] * folded[None, start:start + (1 << 14)]
        h = (h ^ (h >> np.uint32(15))) * np.uint32(0x85EBCA6B)
        np.minimum(low, (h ^ (h >> np.uint32(13))).min(axis=1), out=low)
    rows = low.reshape(-1, BAND_ROWS).astype(np.uint64)
    keys = np.arange(len(rows), dtype=np.uint64)
    for k in range(BAND_ROWS):
        keys = wordhash.mix(keys * wordhash.BASE + rows[:, k])
    return keys


def _identified(docs: DataFrame) -> DataFrame:
    text = F.col("text").cast("binary")
    return docs.select(F.col("doc_id").cast("long"), F.xxhash64(text).alias("text_hash"), text.alias("text"))


def signatures(docs: DataFrame, words: int, threshold: float) -> DataFrame:
    """(doc_id, text_hash, n_shingles, digest, bands): a hash of the whole set and its band hashes."""
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n = band_count(threshold) * BAND_ROWS
        factors = np.random.Generator(np.random.PCG64(11)).integers(
            1, 1 << 32, n, dtype=np.uint32) | np.uint32(1)
        for batch in batches:
            sizes, digests, bands = [], [], []
            for tokens in shingle_sets(batch.column("text").to_pylist(), words):
                sizes.append(len(tokens))
                place = np.arange(1, len(tokens) + 1, dtype=np.uint64)
                digests.append(b"".join(
                    int(wordhash.mix(tokens + place * step).sum(dtype=np.uint64)).to_bytes(8, "big")
                    for step in (wordhash.BASE, wordhash.INVERSE)))
                bands.append(_band_hashes(tokens, factors).view(np.int64) if len(tokens) else [])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("text_hash"), pa.array(sizes, pa.int64()),
                 pa.array(digests, pa.binary()), pa.array(bands, pa.list_(pa.int64()))],
                ["doc_id", "text_hash", "n_shingles", "digest", "bands"])

    return (_identified(docs)
            .mapInArrow(sign, "doc_id long, text_hash long, n_shingles long, digest binary, bands array<long>"))


def _tokens(docs: DataFrame, words: int) -> DataFrame:
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [s.tobytes() for s in shingle_sets(batch.column("text").to_pylist(), words)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(sets, pa.binary())],
                                             ["doc_id", "tokens"])
    return docs.mapInArrow(read, "doc_id long, tokens binary")


@F.pandas_udf(LongType())
def n_common(a: pd.Series, b: pd.Series) -> pd.Series:
    """Number of values that two sorted sets of 64-bit values have in common."""
    return pd.Series([len(np.intersect1d(np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64),
                                         assume_unique=True)) for x, y in zip(a, b)], dtype="int64")


def _size(tokens: str) -> Column:
    return F.octet_length(tokens) / 8


def _links(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those of `pairs` (a, b) whose sets have at least `percent` % of their union in common."""
    common = F.col("common")
    return (pairs.join(sets.toDF("a", "a_tokens"), "a").join(sets.toDF("b", "b_tokens"), "b")
            .where((100 * F.least(_size("a_tokens"), _size("b_tokens"))
                    >= percent * F.greatest(_size("a_tokens"), _size("b_tokens"))))
            .select("a", "b", (_size("a_tokens") + _size("b_tokens")).alias("sizes"),
                    n_common("a_tokens", "b_tokens").alias("common"))
            .where(100 * common >= percent * (F.col("sizes") - common))
            .select("a", "b"))


def _groups(buckets: DataFrame) -> DataFrame:
    """(doc_id, group_id): documents that met the same first document, in parts of even size."""
    near = buckets.groupBy("doc_id").agg(F.min("leader").alias("near"))
    sizes = near.groupBy("near").agg(F.count(F.lit(1)).alias("n"))
    part = F.pmod(F.xxhash64("doc_id"), F.ceil(F.col("n") / GROUP_SIZE))
    return near.join(sizes, "near").select("doc_id", F.xxhash64("near", part).alias("group_id"))


class Group:
    """One group's row of the token-group matrix, and the members behind it."""

    def __init__(self, members: list[tuple[int, int, np.ndarray]]):
        self.ids, self.components, sets = zip(*members)
        self.sizes = np.array([len(s) for s in sets])
        tokens, owners = np.concatenate(sets), np.repeat(np.arange(len(sets)), self.sizes)
        order = np.argsort(tokens, kind="stable")
        self.owners = owners[order]
        self.union, self.starts = np.unique(tokens[order], return_index=True)
        self.ends = np.append(self.starts[1:], len(tokens))

    def linked(self, tokens: np.ndarray, component: int, percent: int) -> list[int]:
        """Members that link with a set, one for each component but the set's own."""
        at = np.minimum(np.searchsorted(self.union, tokens), len(self.union) - 1)
        at = at[self.union[at] == tokens]
        if 100 * len(at) < percent * len(tokens):   # no member can share more than the union does
            return []
        counts = self.ends[at] - self.starts[at]
        places = np.arange(counts.sum()) + np.repeat(self.starts[at] - np.cumsum(counts) + counts, counts)
        common = np.bincount(self.owners[places], minlength=len(self.ids))
        found = np.flatnonzero(100 * common >= percent * (self.sizes + len(tokens) - common))
        return list({self.components[k]: self.ids[k] for k in found if self.components[k] != component}.values())


def _links_across(groups: DataFrame, asked: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) of documents with members of the groups they ask.

    Both tables have (group_id, part, doc_id, component, tokens); `part` numbers the copies of a
    group that many ask.  A group's members come before those who ask, so a task holds one
    group at a time.
    """
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, members, group = None, [], None
        for batch in batches:
            links = []
            for group_id, part, asks, doc_id, component, tokens in zip(*(c.to_pylist() for c in batch.columns)):
                if (group_id, part) != current:
                    current, members, group = (group_id, part), [], None
                tokens = np.frombuffer(tokens, np.uint64)
                if not asks:
                    members.append((doc_id, component, tokens))
                    continue
                group = group or Group(members)
                links += [(doc_id, other) for other in group.linked(tokens, component, percent)]
            yield pa.RecordBatch.from_arrays([pa.array([x[i] for x in links], pa.int64()) for i in range(2)],
                                             ["a", "b"])

    columns = ["group_id", "part", "asks", "doc_id", "component", "tokens"]
    return (groups.withColumn("asks", F.lit(False)).select(*columns)
            .union(asked.withColumn("asks", F.lit(True)).select(*columns))
            .repartition("group_id", "part").sortWithinPartitions("group_id", "part", "asks")
            .mapInArrow(find, "a long, b long"))


def similar_documents(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id) of every document.

    Two documents link when their sets of `words`-word shingles have at least `percent` %
    of their union in common; component_id is the smallest doc_id reachable by links.
    Null and empty texts, or texts of white space, have no shingles and link with nothing.
    Repeated rows stay repeated; a null doc_id is its own component, null.  Different texts
    with one doc_id link by their own shingles.  Columns other than doc_id and text are ignored.
    """
    signed = stored(signatures(docs, words, percent / 100), "signatures")
    # From here on, doc_id is the number of a class of equal sets, and its first row stands for it.
    classes = stored(signed.where("n_shingles > 0 and doc_id is not null").groupBy("digest")
                     .agg(F.min(F.struct("doc_id", "text_hash")).alias("first"))
                     .select("digest", F.monotonically_increasing_id().alias("number"),
                             F.col("first.doc_id").alias("first_id"), F.col("first.text_hash").alias("first_hash")),
                     "classes")
    first = (signed.join(classes, "digest").where("doc_id = first_id and text_hash = first_hash")
             .select(F.col("number").alias("doc_id"), "bands").dropDuplicates(["doc_id"]))
    buckets = first.select("doc_id", F.explode("bands").alias("bucket"))
    shared = (buckets.groupBy("bucket").agg(F.min("doc_id").alias("leader"),
                                            F.max("doc_id").alias("last")).where("leader < last"))
    buckets = stored(buckets.join(shared.select("bucket", "leader"), "bucket"), "buckets")
    members = (buckets.select(F.col("doc_id").alias("number")).distinct().join(classes, "number")
               .select("number", F.col("first_id").alias("doc_id"), F.col("first_hash").alias("text_hash")))
    sets = stored(_tokens(_identified(docs).join(members, ["doc_id", "text_hash"])
                          .select(F.col("number").alias("doc_id"), "text"), words).dropDuplicates(["doc_id"]), "sets")

    stars = stored(_links(buckets.where("doc_id <> leader")
                          .select(F.col("doc_id").alias("a"), F.col("leader").alias("b")).distinct(),
                          sets, percent), "links")
    groups = _groups(buckets)
    joined = components(stars)
    placed = stored(buckets.select("bucket", "doc_id").join(groups, "doc_id")
                    .join(joined.withColumnRenamed("id", "doc_id"), "doc_id", "left")
                    .select("bucket", "doc_id", "group_id",
                            F.coalesce("component", "doc_id").alias("component")), "placed")

    mixed = (placed.groupBy("bucket").agg(F.min("component").alias("low"),
                                          F.max("component").alias("high")).where("low < high"))
    mixed = placed.join(mixed.select("bucket"), "bucket")
    ranks = mixed.groupBy("bucket", "component").agg(F.count(F.lit(1)).alias("n"))
    ranked = mixed.join(ranks, ["bucket", "component"]).withColumn("rank", F.struct("n", "component"))
    largest = ranked.groupBy("bucket", F.col("group_id").alias("other")).agg(F.max("rank").alias("highest"))
    asked = stored(ranked.join(largest, "bucket").where("rank < highest")
                   .select(F.col("other").alias("group_id"), "doc_id", "component").distinct(), "asked")
    known = placed.select("group_id", "doc_id", "component").distinct()
    parts = asked.groupBy("group_id").agg(F.ceil(F.count(F.lit(1)) / ASKED_BY).alias("parts"))
    used = (known.join(parts, "group_id")
            .withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))))
    asked = asked.join(parts, "group_id").withColumn("part", F.pmod(F.xxhash64("doc_id"), "parts"))
    across = stored(_links_across(used.join(sets, "doc_id"), asked.join(sets, "doc_id"), percent), "links")
    found = (classes.join(components(stars.union(across)), F.col("number") == F.col("id"), "left")
             .select("digest", "first_id", F.coalesce("component", "number").alias("component")))
    lowest = found.groupBy("component").agg(F.min("first_id").alias("component_id"))
    by_digest = found.join(lowest, "component").select("digest", "component_id")
    own = F.when((F.col("n_shingles") > 0) & F.col("doc_id").isNotNull(), F.col("component_id")).otherwise(F.col("doc_id"))
    return (signed.select("doc_id", "n_shingles", "digest").join(by_digest, "digest", "left")
            .select("doc_id", "n_shingles", own.alias("component_id")))
