"""Exact ranked search by words: the best documents of a large collection for each query.

A document's score is the inner product of its vector (how much each term occurs, for its
length) and the query's (how rare each term is).  Documents are stored as sparse vectors over
the queries' terms.  Every task arranges its vectors in a ball tree: a node knows the mean of
its vectors and the distance of the farthest one, which bounds the score of all of them.  A
query opens the most promising node first and stops when no node can reach its k-th best
score.  Bounds are rounded up, and scores are sums of integers, so nothing is missed.

Only the best k documents of each task leave it.  Queries are answered in blocks of at most
`BLOCK_CELLS` query-term pairs, which bounds what is broadcast.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sentiflow.llm import wordhash
from sentiflow.llm.stored import stored

TOP = 50
LEAF = 48                 # documents in a leaf of the tree
MEANS = 1 << 24           # numbers that the means of a tree's nodes take: with more terms, leaves grow
BLOCK_CELLS = 1 << 22     # queries x distinct terms answered in one pass
LAST_ID = (1 << 63) - 1   # stands for a null doc_id, which ranks last among equal scores
SALTS = 64
# Letters, digits and everything outside ASCII; texts are lower-cased before.
WORD_BYTES = wordhash.table_of(bytes([*range(0x00, 0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)]))

VECTORS = "doc_id long, n long, terms array<int>, counts array<long>"
FOUND = "item long, doc_id long, score long, salt int"


def _words(texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray]:
    return wordhash.hash_words([(t or b"").lower() for t in texts], WORD_BYTES)


def _blocks(items: DataFrame) -> Iterator[list[tuple[int | None, np.ndarray]]]:
    """Queries as (item_id, distinct term hashes), in blocks of bounded size."""
    block, terms = [], 0
    for item_id, text in items.select(F.col("item_id").cast("long"), F.col("text").cast("binary")).toLocalIterator():
        words = np.unique(_words([text and bytes(text)])[0])
        if block and (len(block) + 1) * (terms + len(words)) > BLOCK_CELLS:
            yield block
            block, terms = [], 0
        block.append((item_id, words))
        terms += len(words)
    if block:
        yield block


def _vectors(docs: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """Every document's number of words and how often it has each term of the sorted vocabulary."""
    sent = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = sent.value
        for batch in batches:
            texts = batch.column("text").to_pylist()
            for part in wordhash.chunks(texts):
                words, first = _words(texts[part])
                at = np.minimum(np.searchsorted(known, words), len(known) - 1)
                hit = np.flatnonzero(known[at] == words)
                doc = np.searchsorted(first, hit, "right") - 1
                pairs, counts = np.unique(doc * len(known) + at[hit], return_counts=True)
                ends = pa.array(np.searchsorted(pairs // len(known), np.arange(len(first))), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id")[part.start:part.stop], pa.array(np.diff(first), pa.int64()),
                     pa.ListArray.from_arrays(ends, pa.array(pairs % len(known), pa.int32())),
                     pa.ListArray.from_arrays(ends, pa.array(counts, pa.int64()))],
                    ["doc_id", "n", "terms", "counts"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).mapInArrow(count, VECTORS)


class BallTree:
    """Sparse vectors (rows of `first`, `terms`, `values`) in nested balls.

    Rows are halved between two that lie far apart, down to `LEAF` of them.  Terms are
    scaled by the root of their weight, which leaves scores as they are and brings
    documents together that share rare terms.
    """

    def __init__(self, first: np.ndarray, terms: np.ndarray, values: np.ndarray, weights: np.ndarray):
        self.first, self.terms, self.values = first, terms, values
        self.scaled = values * np.sqrt(weights)[terms]
        self.squares = np.add.reduceat(self.scaled ** 2, first[:-1])
        self.n_terms = len(weights)
        self.leaf = max(LEAF, 4 * len(first) * self.n_terms // MEANS)
        self.rows, self.means, self.radii, self.children = [], [], [], []
        self._add(np.arange(len(first) - 1))

    def entries(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions of all entries of `rows`, and where each row starts among them."""
        sizes = self.first[rows + 1] - self.first[rows]
        starts = np.cumsum(sizes) - sizes
        return np.arange(sizes.sum()) + np.repeat(self.first[rows] - starts, sizes), starts

    def _distances(self, rows, at, starts, point: np.ndarray) -> np.ndarray:
        dots = np.add.reduceat(self.scaled[at] * point[self.terms[at]], starts)
        return np.sqrt(np.maximum(self.squares[rows] - 2 * dots + point @ point, 0))

    def _point(self, row: int) -> np.ndarray:
        point, part = np.zeros(self.n_terms), slice(self.first[row], self.first[row + 1])
        point[self.terms[part]] = self.scaled[part]
        return point

    def _add(self, rows: np.ndarray) -> int:
        node = len(self.rows)
        at, starts = self.entries(rows)
        mean = np.bincount(self.terms[at], self.scaled[at], self.n_terms) / len(rows)
        away = self._distances(rows, at, starts, mean)
        self.means.append(mean)
        # Distances come from differences of large squares: widen the ball by their rounding error.
        slack = 1e-6 * math.sqrt(float(self.squares[rows].max()) + float(mean @ mean))
        self.radii.append(float(away.max()) + slack)
        self.rows.append(rows)
        self.children.append(())
        if len(rows) > self.leaf:
            one = self._distances(rows, at, starts, self._point(rows[away.argmax()]))
            two = self._distances(rows, at, starts, self._point(rows[one.argmax()]))
            near = np.argsort(one - two, kind="stable")
            half = len(rows) // 2
            self.children[node] = (self._add(rows[near[:half]]), self._add(rows[near[half:]]))
            self.rows[node] = None
        return node

    def bounds(self, queries: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """No vector of a node scores more for a query: one row per node, one column per query."""
        scaled = queries * np.sqrt(weights)
        lengths = np.sqrt((scaled ** 2).sum(axis=1))
        return (np.array(self.means) @ scaled.T + np.outer(self.radii, lengths)) * (1 + 1e-9) + 1


def _search(tree: BallTree, ids: np.ndarray, query: np.ndarray, bounds: list[float], best: list, k: int) -> None:
    """Keep in the heap `best` the k largest (score, -doc_id) seen so far."""
    queue = [(-bounds[0], 0)]
    while queue:
        bound, node = heapq.heappop(queue)
        if len(best) == k and -bound < best[0][0]:
            return
        if tree.children[node]:
            for child in tree.children[node]:
                heapq.heappush(queue, (-bounds[child], child))
            continue
        rows = tree.rows[node]
        at, starts = tree.entries(rows)
        scores = np.add.reduceat(tree.values[at] * query[tree.terms[at]], starts)
        for row in np.flatnonzero(scores >= (best[0][0] if len(best) == k else 1)).tolist():
            found = (int(scores[row]), -int(ids[rows[row]]))
            if len(best) < k:
                heapq.heappush(best, found)
            elif found > best[0]:
                heapq.heapreplace(best, found)


def _best_of_tasks(vectors: DataFrame, queries: np.ndarray, weights: np.ndarray, n_docs: int, n_words: int,
                   k: int) -> DataFrame:
    """The best k documents of every task for each query."""
    sent = vectors.sparkSession.sparkContext.broadcast((queries, weights))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked, weight = sent.value
        exact = asked * weight
        best = [[] for _ in asked]
        for batch in batches:
            sizes = batch.column("terms").value_lengths().to_numpy()
            if not len(sizes):
                continue
            terms = batch.column("terms").flatten().to_numpy()
            tf = batch.column("counts").flatten().to_numpy()
            length = 50 + 50 * batch.column("n").to_numpy() * n_docs // n_words
            values = 10 ** 9 * tf // (1000 * tf + 20 * np.repeat(length, sizes))
            ids = batch.column("doc_id").fill_null(LAST_ID).to_numpy()
            tree = BallTree(np.concatenate([[0], np.cumsum(sizes)]), terms, values, weight)
            bounds = tree.bounds(asked, weight)
            for q, heap in enumerate(best):
                _search(tree, ids, exact[q], bounds[:, q].tolist(), heap, k)
        rows = [(q, -last, score) for q, heap in enumerate(best) for score, last in heap]
        items, docs, scores = (np.array(c, np.int64) for c in zip(*rows)) if rows else [np.zeros(0, np.int64)] * 3
        yield pa.RecordBatch.from_arrays(
            [pa.array(items), pa.array(docs, mask=docs == LAST_ID), pa.array(scores),
             pa.array((docs % SALTS).astype(np.int32))], ["item", "doc_id", "score", "salt"])

    return vectors.where(F.size("terms") > 0).mapInArrow(search, FOUND)


def _top(found: DataFrame, k: int, *group: str) -> DataFrame:
    order = Window.partitionBy(*group).orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def best_documents(docs: DataFrame, items: DataFrame, k: int = TOP) -> DataFrame:
    """(item_id, rank, doc_id, score) of the `k` best documents for each row of `items`.

    Terms are runs of letters and digits, A-Z as a-z; any non-ASCII character counts as a
    letter.  Only scores above 0 count; equal ones rank by doc_id, null ids last.  Null and
    empty texts have no terms: such documents are never found and such items find nothing.
    Rows that repeat an id are documents (or queries) of their own.
    """
    spark = docs.sparkSession
    results = spark.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    for block in _blocks(items):
        vocabulary = np.unique(np.concatenate([words for _, words in block]))
        if not len(vocabulary):
            continue
        vectors = stored(_vectors(docs, vocabulary), "vectors")
        n_docs, n_words = vectors.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
        df = np.zeros(len(vocabulary), np.int64)
        # One row per term of the block at most.
        for term, n in vectors.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
            df[term] = n
        weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * int(n) + 1))) for n in df], np.int64)
        queries = np.zeros((len(block), len(vocabulary)), np.int64)
        for q, (_, words) in enumerate(block):
            queries[q, np.searchsorted(vocabulary, words)] = 1
        found = _best_of_tasks(vectors, queries, weights, n_docs, n_words, k)
        best = _top(_top(found, k, "item", "salt"), k, "item")
        names = spark.createDataFrame([(q, item_id) for q, (item_id, _) in enumerate(block)], "item long, item_id long")
        results = results.unionByName(best.join(F.broadcast(names), "item").select(
            "item_id", F.col("rank").cast("int"), "doc_id", "score"))
    return results
