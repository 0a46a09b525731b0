"""Find benchmark passages in documents by winnowed fingerprints.

Both sides are split into words and every run of `GRAM` words is hashed.  Of each window
of consecutive hashes only the smallest is kept as a fingerprint.  A passage of `WINDOW`
words that two texts share gives both the same window of hashes, and so the same
fingerprint: no shared passage of that length is missed.  Each fingerprint that a document
has in common with the benchmark is then extended to the full passages around it, which
are compared in full length.

The benchmark is brought to the documents in blocks of at most `BLOCK_BYTES` of text, so
memory stays bounded for a benchmark of any size; documents are never shuffled.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sentiflow.llm import wordhash
from sentiflow.llm.stored import stored

WINDOW = 10
GRAM = 5
BLOCK_BYTES = 32 << 20
WORD_BYTES = wordhash.table_of(bytes([*range(0x00, 0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)]))


def _words(texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray]:
    return wordhash.hash_words([(t or b"").lower() for t in texts], WORD_BYTES)


def winnow(grams: np.ndarray) -> np.ndarray:
    """Positions whose hash is the smallest of a window of `WINDOW - GRAM + 1` hashes."""
    span = WINDOW - GRAM + 1
    if len(grams) < span:
        return np.zeros(0, np.int64)
    least = np.lib.stride_tricks.sliding_window_view(grams, span).min(axis=1)
    padded = np.concatenate([np.zeros(span - 1, np.uint64), least, np.zeros(span - 1, np.uint64)])
    return np.flatnonzero(np.lib.stride_tricks.sliding_window_view(padded, span).max(axis=1) == grams)


class Passages:
    """Fingerprints and full passages of one block of benchmark items."""

    def __init__(self, items: list[tuple[str, bytes]]):
        prints, self.items = [], defaultdict(set)
        for item, text in items:
            words, _ = _words([text])
            length = min(WINDOW, len(words))
            if length == WINDOW:
                grams = wordhash.hash_runs(words, GRAM)
                prints.append(grams[winnow(grams)])
            if length:
                for run in wordhash.hash_runs(words, length).tolist():
                    self.items[length, run].add(item)
        self.prints = np.unique(np.concatenate([*prints, np.zeros(0, np.uint64)]))
        self.runs = {n: np.array(sorted(r for m, r in self.items if m == n), np.uint64)
                     for n in {n for n, _ in self.items}}

    def find(self, words: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """(first word, number of words, passage) of every passage in a run of words."""
        for length, known in self.runs.items():
            if length == WINDOW:
                grams = wordhash.hash_runs(words, GRAM)
                at = winnow(grams)
                at = at[np.isin(grams[at], self.prints)]
                at = np.unique(at[:, None] - np.arange(WINDOW - GRAM + 1))
                at = at[(at >= 0) & (at <= len(words) - length)]
                runs = np.zeros(len(at), np.uint64)
                if len(at):
                    runs = wordhash.hash_runs_at(words, at, length)
            else:  # a shorter item is one passage, too short for a window of hashes
                runs = wordhash.hash_runs(words, length)
                at = np.arange(len(runs))
            for k in np.flatnonzero(np.isin(runs, known)):
                yield int(at[k]), length, int(runs[k])


def _blocks(benchmark: DataFrame) -> Iterator[list[tuple[str, bytes]]]:
    block, size = [], 0
    for row in benchmark.select(F.col("item_id").cast("string"),
                                F.col("text").cast("binary")).where("text is not null").toLocalIterator():
        block.append((row[0], bytes(row[1])))
        size += len(row[1])
        if size >= BLOCK_BYTES:
            yield block
            block, size = [], 0
    yield block


def _occurrences(texts: list[bytes | None], passages: Passages
                 ) -> tuple[np.ndarray, list[tuple[int, int, int, int]]]:
    """Number of words of each text, and (text, first word, end, passage) of all passages in them."""
    counts, found = [np.zeros(0, np.int64)], []
    for part in wordhash.chunks(texts):
        words, first = _words(texts[part])
        counts.append(np.diff(first))
        for at, length, run in passages.find(words):
            row = int(np.searchsorted(first, at, "right")) - 1
            if at + length <= first[row + 1]:
                begin = at - int(first[row])
                found.append((part.start + row, begin, begin + length, run))
    return np.concatenate(counts), found


def _mark(docs: DataFrame, block: list[tuple[str, bytes]]) -> DataFrame:
    """`docs` (doc_id, text, n_words, spans, items) with the passages of `block` added."""
    sent = docs.sparkSession.sparkContext.broadcast(block)
    names = docs.columns

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        passages = Passages(sent.value)
        for batch in batches:
            spans, items = batch.column("spans").to_pylist(), batch.column("items").to_pylist()
            counts, found = _occurrences(batch.column("text").to_pylist(), passages)
            for row, start, end, run in found:
                if spans[row] and spans[row][-2] <= start <= spans[row][-1]:
                    spans[row][-1] = max(spans[row][-1], end)
                else:
                    spans[row] += [start, end]
                items[row].extend(passages.items[end - start, run])
            new = {"n_words": pa.array(counts, pa.int64()), "spans": pa.array(spans, pa.list_(pa.int64())),
                   "items": pa.array([list(set(i)) for i in items], pa.list_(pa.string()))}
            yield pa.RecordBatch.from_arrays([new.get(n, batch.column(n)) for n in names], names)

    return docs.mapInArrow(mark, docs.schema)


def without_benchmark(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Those rows of `docs`, with all columns, that hold no passage of the benchmark."""
    def drop(block: list[tuple[str, bytes]]) -> DataFrame:
        sent = docs.sparkSession.sparkContext.broadcast(block)

        def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            passages = Passages(sent.value)
            for batch in batches:
                texts = [t and t.encode() for t in batch.column("text").to_pylist()]
                clean = np.ones(len(texts), bool)
                clean[[row for row, *_ in _occurrences(texts, passages)[1]]] = False
                yield batch.filter(pa.array(clean))
        return docs.mapInArrow(keep, docs.schema)

    for n, block in enumerate(_blocks(benchmark)):
        docs = stored(docs, "clean") if n else docs
        docs = drop(block)
    return docs


def benchmark_hits(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(doc_id, n_words, n_hit, items) of every document of `docs`.

    Words are runs of letters and digits, A-Z as a-z; any non-ASCII character counts as a
    letter.  A passage is `WINDOW` consecutive words of an item, or a whole shorter item.
    `n_hit` counts the document's words inside any passage, `items` lists the distinct
    items whose passages occur (an item without an id adds a null).  Null texts have no
    words, and items without words match nothing.
    """
    state = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"),
                        F.lit(0).cast("long").alias("n_words"),
                        F.array().cast("array<long>").alias("spans"),
                        F.array().cast("array<string>").alias("items"))
    for n, block in enumerate(_blocks(benchmark)):
        state = _mark(stored(state, "hits") if n else state, block)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hit = []
            for flat in batch.column("spans").to_pylist():
                covered = total = 0
                for start, end in sorted(zip(flat[::2], flat[1::2])):
                    total += max(0, end - max(start, covered))
                    covered = max(covered, end)
                hit.append(total)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("n_words"), pa.array(hit, pa.int64()),
                 batch.column("items")], ["doc_id", "n_words", "n_hit", "items"])

    return (state.select("doc_id", "n_words", "spans", "items")
            .mapInArrow(add_up, "doc_id long, n_words long, n_hit long, items array<string>"))
