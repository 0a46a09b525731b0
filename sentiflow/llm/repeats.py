"""Remove passages that an earlier document already holds, found by suffix sorting.

A byte goes when it lies in a string of `LENGTH` bytes that also starts in a document with a
smaller doc_id.  Suffix sorting finds such strings, but the suffixes of a whole corpus don't
fit one task.  So strings are first given to tasks by their content:

1. Equal texts count as one, that of the smallest doc_id.
2. Every string of `LENGTH` bytes is keyed by the smallest hash among its runs of `GRAM`
   bytes.  Equal strings have equal keys, and neighbouring strings mostly share theirs.
3. Keys that only one text has are dropped; they can't belong to a repeated string.  For this
   test alone keys are shortened, which may let through a few too many.
4. For the other keys the strings themselves, joined where they overlap, are dealt out by key.
   Each task sorts their suffixes, and equal beginnings of neighbours are repeats.

A passage that very many documents share is settled early: of equal strings within a batch,
only those of its smallest doc_id travel on.  At the borders of such a passage the strings
differ in each document but have one key.  So the strings of common keys are cut into single
ones of `LENGTH` bytes, which are dealt out and compared by a 96-bit hash of the whole string.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from sentiflow.llm import wordhash
from sentiflow.llm.stored import stored
from sentiflow.llm.suffixes import DEPTH, same_as_previous, sorted_suffixes

LENGTH = 50
GRAM = 20
RANGE_BYTES = 16 << 20      # bytes of text per range of keys
SORT_BYTES = 2 << 20        # bytes whose suffixes are sorted together
COMMON = 200                # texts with one key, from which on its strings are dealt out singly
PACKED = -1                 # in place of a text's number: the row holds hashes of single strings
LAST_ID = 2 ** 63 - 1       # a null doc_id comes after all others


def string_keys(data: np.ndarray) -> np.ndarray:
    """For each string of `LENGTH` bytes in `data`, the smallest hash of its runs of `GRAM` bytes."""
    if len(data) < LENGTH:
        return np.zeros(0, np.uint64)
    words = np.lib.stride_tricks.sliding_window_view(data, 8)
    words = np.ascontiguousarray(words).view(np.uint64).ravel()
    n = len(data) - GRAM + 1
    low = wordhash.mix(words[:n] * wordhash.BASE ^ words[8:8 + n] * wordhash.INVERSE
                       ^ words[GRAM - 8:GRAM - 8 + n])
    # Minima of 2, 4, 8, 16 neighbours, and then of all runs of the string.
    span, width = LENGTH - GRAM + 1, 1
    while 2 * width <= span:
        low = np.minimum(low[:-width], low[width:])
        width *= 2
    return np.minimum(low[:len(data) - LENGTH + 1], low[span - width:])


def _short(keys: np.ndarray, ranges: int) -> np.ndarray:
    """The range of a key, and 32 more bits of it."""
    return (keys >> np.uint64(32)) % np.uint64(ranges) << np.uint64(32) | keys & np.uint64(0xFFFFFFFF)


def _text_keys(docs: DataFrame, ranges: int) -> DataFrame:
    """(range, text_ids, owners, keys): short keys of many texts, packed by range.

    Keys that several texts of a batch share are sent once, for all; `owners` are then left
    out and the row tells the texts their shared keys (range below 0).
    """
    schema = pa.schema([("range", pa.int32()), ("text_ids", pa.binary()), ("owners", pa.binary()),
                        ("keys", pa.binary())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, ids = batch.column("text").to_pylist(), np.array(batch.column("text_id"), np.int64)
            for part in wordhash.chunks(texts, 1 << 24):
                rows = []
                own, first = np.unique(ids[part], return_index=True)
                found = [np.unique(_short(string_keys(np.frombuffer(texts[part][i], np.uint8)), ranges))
                         for i in first]
                keys = np.concatenate(found)
                owners = np.repeat(np.arange(len(own), dtype=np.int32), [len(f) for f in found])
                order = np.argsort(keys, kind="stable")
                keys, owners = keys[order], owners[order]
                new = np.diff(keys, prepend=~keys[:1]) != 0
                shared = ~new | ~np.append(new[1:], True)[:len(new)]
                by_text = np.argsort(owners[shared], kind="stable")
                told, tellers = keys[shared][by_text], owners[shared][by_text]
                for k in np.split(np.arange(len(told)), np.flatnonzero(np.diff(tellers)) + 1):
                    if len(k):
                        rows.append((-1 - int(own[tellers[k[0]]]) % (1 << 16), own[tellers[k[0]]].tobytes(),
                                     b"", told[k].tobytes()))
                keys, owners = keys[new], owners[new]
                cuts = np.searchsorted(keys, np.arange(ranges + 1, dtype=np.uint64) << np.uint64(32))
                for r in range(ranges):
                    a, b = cuts[r], cuts[r + 1]
                    if b > a:
                        used, local = np.unique(owners[a:b], return_inverse=True)
                        rows.append((r, own[used].tobytes(), local.astype(np.uint16).tobytes() if
                                     len(used) < 1 << 16 else local.astype(np.uint32).tobytes(),
                                     keys[a:b].astype(np.uint32).tobytes()))
                yield pa.RecordBatch.from_pylist([dict(zip(schema.names, r)) for r in rows], schema=schema)

    return docs.mapInArrow(read, "range int, text_ids binary, owners binary, keys binary")


def _shared_keys(packed: DataFrame) -> DataFrame:
    """(text_id, key) for each text and each of its short keys that other texts have too."""
    def rows(ids: np.ndarray, keys: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(keys.view(np.int64))],
                                          ["text_id", "key"])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranges: dict[int, list] = {}
        for batch in batches:
            for r in batch.to_pylist():
                ids = np.frombuffer(r["text_ids"], np.int64)
                if r["range"] < 0:
                    keys = np.frombuffer(r["keys"], np.uint64)
                    yield rows(np.repeat(ids, len(keys)), keys)
                else:
                    keys = np.frombuffer(r["keys"], np.uint32)
                    kind = np.uint16 if len(r["owners"]) == 2 * len(keys) else np.uint32
                    ranges.setdefault(r["range"], []).append(
                        (keys, ids[np.frombuffer(r["owners"], kind)]))
        for r in list(ranges):
            keys, ids = (np.concatenate(c) for c in zip(*ranges.pop(r)))
            order = np.argsort(keys, kind="stable")
            keys, ids = keys[order], ids[order]
            starts = np.flatnonzero(np.diff(keys, prepend=~keys[:1]))
            several = np.minimum.reduceat(ids, starts) < np.maximum.reduceat(ids, starts)
            shared = np.repeat(several, np.diff(starts, append=len(keys)))
            yield rows(ids[shared], keys[shared].astype(np.uint64) | np.uint64(r) << np.uint64(32))

    return packed.repartition("range").mapInArrow(find, "text_id long, key long")


def _common_keys(texts: DataFrame, ranges: int) -> set[int]:
    """Short keys of very many texts.  The bound rises with the corpus, so that they stay few."""
    counts = texts.select(F.explode("keys").alias("key")).groupBy("key").agg(F.count(F.lit(1)).alias("n"))
    return {r.key for r in counts.where(F.col("n") > max(COMMON, ranges)).select("key").collect()}


def _single_strings(stretches: list[tuple[int, int, int, bytes]], ranges: int) -> Iterator[tuple]:
    """Rows of `_strings` for each string of `LENGTH` bytes in `stretches` (text_no, doc_id, start, string).

    A row holds the hashes of many strings, packed by range, and where these lie.
    """
    lowest: dict[bytes, int] = {}
    for _, doc_id, _, stretch in stretches:
        for i in range(len(stretch) - LENGTH + 1):
            string = stretch[i:i + LENGTH]
            if lowest.get(string, LAST_ID) >= doc_id:
                lowest[string] = doc_id
    digests, places = [], []
    for text_no, doc_id, start, stretch in stretches:
        known = 0   # strings just before this one that are known to be repeats
        for i in range(len(stretch) - LENGTH + 1):
            string = stretch[i:i + LENGTH]
            if lowest[string] < doc_id:
                known += 1
                continue
            if known:
                yield text_no, text_no, doc_id, start + i - known, None, known + LENGTH - 1
                known = 0
            digests.append(hashlib.blake2b(string, digest_size=16).digest())
            places.append((text_no, doc_id, start + i))
        if known:
            end = start + len(stretch)
            yield text_no, text_no, doc_id, end - known - LENGTH + 1, None, known + LENGTH - 1
    if digests:
        hashes, at = np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2), np.array(places, np.int64)
        long = np.column_stack([hashes[:, 0], at[:, 0], at[:, 1]])
        short = np.column_stack([hashes[:, 1], at[:, 2]]).astype(np.int32)   # half of the second hash will do
        dealt = hashes[:, 0] % ranges
        order = np.argsort(dealt, kind="stable")
        for part in np.split(order, np.flatnonzero(np.diff(dealt[order])) + 1):
            # By columns, as equal numbers side by side compress well.
            yield int(dealt[part[0]]), PACKED, 0, 0, long[part].T.tobytes() + short[part].T.tobytes(), None


def _strings(texts: DataFrame, ranges: int) -> DataFrame:
    """(key, text_no, doc_id, start, string, known): stretches of text whose strings have one shared key.

    A stretch that a smaller doc_id of the batch has as well is `known` to be a repeat.
    Of stretches with a common key, each single string is sent as a hash of its whole content,
    in rows numbered `PACKED`.
    """
    common = _common_keys(texts, ranges)
    schema = pa.schema([("key", pa.int64()), ("text_no", pa.int64()), ("doc_id", pa.int64()),
                        ("start", pa.int64()), ("string", pa.binary()), ("known", pa.int64())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, lowest = [], {}
            columns = (batch.column(c).to_pylist() for c in ("text_no", "doc_id", "text", "keys"))
            for text_no, doc_id, text, shared in zip(*columns):
                keys = string_keys(np.frombuffer(text, np.uint8))
                starts = np.flatnonzero(np.diff(keys, prepend=~keys[:1]))
                ends = np.append(starts[1:], len(keys)) + LENGTH - 1
                short = _short(keys[starts], ranges)
                hit = np.isin(short, np.array(shared, np.int64).view(np.uint64))
                for start, end, key in zip(starts[hit].tolist(), ends[hit].tolist(),
                                           short[hit].view(np.int64).tolist()):
                    string = text[start:end]
                    found.append((key, text_no, doc_id, start, string))
                    if lowest.get(string, LAST_ID) >= doc_id:
                        lowest[string] = doc_id
            # What is known needs no comparison, so any key will do that spreads it.
            rows = [(k, t, d, s, x, None) if d == lowest[x] else (t, t, d, s, None, len(x))
                    for k, t, d, s, x in found if d != lowest[x] or k not in common]
            rows += _single_strings([(t, d, s, x) for k, t, d, s, x in found if d == lowest[x] and k in common],
                                    ranges)
            for start in range(0, len(rows), 50_000):
                columns = zip(schema.names, zip(*rows[start:start + 50_000]))
                yield pa.RecordBatch.from_arrays([pa.array(c, schema.field(n).type) for n, c in columns],
                                                 schema=schema)

    return texts.mapInArrow(read, "key long, text_no long, doc_id long, start long, string binary, known long")


def repeated_strings(ids: np.ndarray, strings: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Which of `strings`, and at which offset, hold a string that a smaller id has too."""
    data = np.frombuffer(b"".join(strings) + bytes(DEPTH), np.uint8)
    lengths = np.array([len(s) for s in strings])
    begins = np.cumsum(lengths) - lengths
    owner = np.repeat(np.arange(len(strings)), lengths)
    wanted = np.zeros(len(data), bool)
    wanted[:len(owner)] = np.arange(len(owner)) <= (begins + lengths - LENGTH)[owner]
    order = sorted_suffixes(data, wanted)
    order = order[wanted[order]]
    groups = np.flatnonzero(~same_as_previous(data, order, LENGTH))
    held_by = ids[owner[order]]
    first = np.repeat(np.minimum.reduceat(held_by, groups), np.diff(groups, append=len(order)))
    at = order[held_by > first]
    return owner[at], at - begins[owner[at]]


def repeated_hashes(rows: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """text_no and start of those strings in packed rows that a smaller doc_id has too."""
    sizes = [len(r) // 32 for r in rows]
    one, texts, ids = np.concatenate([np.frombuffer(r, np.int64, 3 * n).reshape(3, n)
                                      for r, n in zip(rows, sizes)], axis=1)
    two, starts = np.concatenate([np.frombuffer(r, np.int32, 2 * n, 24 * n).reshape(2, n)
                                  for r, n in zip(rows, sizes)], axis=1).astype(np.int64)
    order = np.lexsort((two, one))
    one, two, ids = one[order], two[order], ids[order]
    new = (np.diff(one, prepend=~one[:1]) != 0) | (np.diff(two, prepend=~two[:1]) != 0)
    groups = np.flatnonzero(new)
    first = np.repeat(np.minimum.reduceat(ids, groups), np.diff(groups, append=len(ids)))
    at = order[ids > first]
    return texts[at], starts[at]


def _spans(strings: DataFrame) -> DataFrame:
    """(text_no, start, end) of repeated stretches; they may overlap."""
    schema = pa.schema([("text_no", pa.int64()), ("start", pa.int64()), ("end", pa.int64())])

    def spans(texts: np.ndarray, places: np.ndarray) -> pa.RecordBatch:
        """Strings that start side by side make up one span."""
        order = np.lexsort((places, texts))
        texts, places = texts[order], places[order]
        new = (np.diff(texts, prepend=0) != 0) | (np.diff(places, prepend=0) > LENGTH)
        new[:1] = True
        last = np.append(new[1:], True)[:len(new)]
        return pa.RecordBatch.from_arrays(
            [pa.array(texts[new]), pa.array(places[new]), pa.array(places[last] + LENGTH)], schema=schema)

    def compared(table: pa.Table) -> Iterator[pa.RecordBatch]:
        packed = pc.equal(table.column("text_no"), PACKED)
        single, table = table.filter(packed), table.filter(pc.invert(packed))
        for key in pc.unique(single.column("key")):
            rows = single.filter(pc.equal(single.column("key"), key)).column("string").to_pylist()
            yield spans(*repeated_hashes(rows))
        keys = table.column("key").to_numpy()
        sizes = np.cumsum(pc.binary_length(table.column("string")).to_numpy())
        at = 0
        while at < len(keys):   # strings of one key stay together
            end = np.searchsorted(sizes, sizes[at] + SORT_BYTES)
            end = int(np.searchsorted(keys, keys[min(end, len(keys) - 1)], "right"))
            part = table.slice(at, end - at)
            ids, starts = part.column("doc_id").to_numpy(), part.column("start").to_numpy()
            owner, offset = repeated_strings(ids, part.column("string").to_pylist())
            yield spans(part.column("text_no").to_numpy()[owner], starts[owner] + offset)
            at = end

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, size = [], 0
        for batch in batches:
            known = batch.filter(pc.is_null(batch.column("string")))
            ends = pc.add(known.column("start"), known.column("known"))
            yield pa.RecordBatch.from_arrays([known.column("text_no"), known.column("start"), ends],
                                             schema=schema)
            new = batch.filter(pc.is_valid(batch.column("string")))
            if not len(new):
                continue
            waiting.append(new)
            size += new.nbytes
            if size >= SORT_BYTES:      # the last key may go on in the next batch
                table = pa.Table.from_batches(waiting)
                done = int(np.searchsorted(table.column("key").to_numpy(), new.column("key")[-1].as_py()))
                yield from compared(table.slice(0, done))
                waiting = table.slice(done).to_batches()
                size = sum(b.nbytes for b in waiting)
        if waiting:
            yield from compared(pa.Table.from_batches(waiting))

    return (strings.repartition("key").sortWithinPartitions("key")
            .mapInArrow(find, "text_no long, start long, end long"))


def _without(text: bytes, flat: Iterable[int]) -> tuple[bytes, int]:
    """What is left of a text without its spans (start, end, start, end ..., ascending), and how many gaps that makes."""
    kept, at, n = [], 0, 0
    places = iter(flat)
    for start, end in zip(places, places):
        if start > at or not n:
            kept.append(text[at:start])
            n += 1
        at = max(at, end)
    return b"".join([*kept, text[at:]]), n


@F.pandas_udf(BinaryType())
def kept_text(text: pd.Series, spans: pd.Series) -> pd.Series:
    """The bytes of each text outside its spans; null where there are none to remove."""
    return pd.Series([None if s is None else _without(bytes(t), s.tolist())[0] for t, s in zip(text, spans)],
                     dtype=object)


kept_text = kept_text.asNondeterministic()   # or it would run again for every use of its result


def _cut(texts: DataFrame) -> DataFrame:
    """(digest, n_removed, n_spans, kept_sha256): texts (digest, text, spans) without their spans."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, spans in zip(batch.column("text").to_pylist(), batch.column("spans").to_pylist()):
                rest, n = _without(text, spans)
                rows.append((len(text) - len(rest), n, hashlib.sha256(rest).hexdigest()))
            removed, count, sums = zip(*rows) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column("digest"), pa.array(removed, pa.int64()), pa.array(count, pa.int64()),
                 pa.array(sums, pa.string())], ["digest", "n_removed", "n_spans", "kept_sha256"])
    return texts.mapInArrow(cut, "digest string, n_removed long, n_spans long, kept_sha256 string")


def find_repeats(docs: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Three tables: every document's text and place, the texts that may hold repeats, and the repeats.

    The first has (doc_id, place, n_bytes, digest, first_id), digest being the SHA-256 of the UTF-8
    text and first_id the smallest doc_id with that text; the second (text_no, digest, text); the
    third (text_no, spans), with start and end of each repeat in turn.  Equal rows have equal
    repeats.  In documents other than the first with a text of at least `LENGTH` bytes,
    everything is a repeat.  Null texts count as empty, and a null doc_id as the last one.
    """
    place = F.coalesce(F.col("doc_id").cast("long"), F.lit(LAST_ID))
    text = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    rows = docs.select(F.col("doc_id").cast("long"), place.alias("place"), text.alias("text"))
    digest = F.sha2("text", 256)
    whole = stored(rows.select("doc_id", "place", F.octet_length("text").cast("long").alias("n_bytes"),
                               digest.alias("digest")), "digests")
    first = whole.groupBy("digest").agg(F.min("place").alias("first_id"), F.max("n_bytes").alias("n_bytes"))
    total = whole.agg(F.coalesce(F.sum("n_bytes"), F.lit(0))).first()[0]
    ranges = 1 + total // RANGE_BYTES
    text_id = F.xxhash64("digest")

    packed = _text_keys(rows.where(F.octet_length("text") >= LENGTH)
                        .select(F.xxhash64(digest).alias("text_id"), "text"), ranges)
    shared = _shared_keys(packed).groupBy("text_id").agg(F.collect_list("key").alias("keys"))
    asked = (first.where(F.col("n_bytes") >= LENGTH).withColumn("text_id", text_id)
             .join(shared, "text_id").select(F.col("first_id").alias("place"), "digest", "keys"))
    texts = stored(rows.select("place", "text").join(asked, "place").where(digest == F.col("digest"))
                   .select(F.monotonically_increasing_id().alias("text_no"), "digest",
                           F.col("place").alias("doc_id"), "text", "keys"), "texts")
    # Different texts may have one doc_id, so spans belong to the number of a text.
    flat = F.flatten(F.transform(F.array_sort(F.collect_list(F.struct("start", "end"))),
                                 lambda s: F.array(s["start"], s["end"])))
    spans = _spans(_strings(texts, ranges)).groupBy("text_no").agg(flat.alias("spans"))
    return whole.join(first.select("digest", "first_id"), "digest"), texts.select("text_no", "digest", "text"), spans


def repeat_counts(docs: DataFrame) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept_sha256) of every document; see `find_repeats`."""
    whole, texts, spans = find_repeats(docs)
    cut = _cut(texts.join(spans, "text_no")).dropDuplicates(["digest"])
    copy = (F.col("place") > F.col("first_id")) & (F.col("n_bytes") >= LENGTH)
    return whole.join(cut, "digest", "left").select(
        "doc_id", "n_bytes",
        F.when(copy, F.col("n_bytes")).otherwise(F.coalesce("n_removed", F.lit(0))).alias("n_removed"),
        F.when(copy, F.lit(1)).otherwise(F.coalesce("n_spans", F.lit(0))).cast("long").alias("n_spans"),
        F.when(copy, F.lit(hashlib.sha256(b"").hexdigest()))
        .otherwise(F.coalesce("kept_sha256", "digest")).alias("kept_sha256"))
